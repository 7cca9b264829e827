"""Helpers that several corpus operators use."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.session import shared_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# A side with at most this many rows is broadcast; beyond it joins shuffle.
BROADCAST_ROWS = 50_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Cuts the lineage: a lost executor costs a reread, not a recomputation, and
    row ids assigned before the write stay as they are.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/reelstats/llm/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def if_small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a written table for broadcasting if it has few enough rows.

    A larger one is returned as it is, and the join shuffles both sides.
    """
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def join_classes(rows: DataFrame, classes: DataFrame, keys: list[str], copies: str, total: int) -> DataFrame:
    """Give each of ``total`` rows the columns of its class, without one task for a class that many share.

    ``classes`` has one row per ``keys`` and the number of its rows in ``copies``.
    At most a thousand classes hold over a thousandth of all rows each; these are broadcast.
    """
    often = F.col(copies) * 1000 > total
    hot = F.broadcast(classes.filter(often))
    return rows.join(hot, keys).unionByName(rows.join(hot.select(keys), keys, "left_anti").join(classes.filter(~often), keys))


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only; every other character stays as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def connected(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Connected components: (node, component), the component being its smallest node.

    ``links`` may hold a pair in either order and more than once.  Each round hooks
    every node's larger neighbours to its smallest one, then its smaller neighbours
    likewise, which halves paths; the links left at the end are stars.  Rounds are
    written to the shared folder, so no lineage builds up and nothing but a count
    reaches the driver.  Minima are pre-aggregated before each shuffle and handed to the
    neighbours by ``join_classes``, so a node with very many of them doesn't load one task.
    """
    edges = written(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                    .filter("u > v").distinct(), "links")
    while True:
        number = edges.count()
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n")).select("u", F.least("u", "m").alias("m"), "n")
        large = (join_classes(edges.select(F.col("v").alias("u"), F.col("u").alias("v")), low, ["u"], "n", number)
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        floor = large.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
        stars = (join_classes(large, floor, ["u"], "n", number)
                 .select(F.explode(F.array(F.struct(F.col("u"), F.col("m").alias("v")),
                                           F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))
                         .alias("e")).select("e.*").filter("u > v").distinct())
        after = written(stars, "links")
        # Stars: every node has one smaller neighbour, which has none itself.
        done = after.join(after.select(F.col("u").alias("v")), "v", "left_semi").limit(1).count() == 0
        twice = after.groupBy("u").count().filter("count > 1").limit(1).count()
        edges = after
        if done and not twice:
            break
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
