"""Genre co-occurrence network: nodes, edges, shares, neighbours, rankings.

Nodes and edges come from one pass over the rated titles each: tags are
exploded (edges as the sorted tag pairs of each title, built with array
functions, not a self-join) and counted with partial aggregation, so a very
common tag costs one row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.titles import explode_genres


def genre_nodes(rated: DataFrame) -> DataFrame:
    """Per tag: number of rated titles and unweighted mean of their ratings."""
    return (explode_genres(rated.select("genres", "avgRating"))
            .groupBy(F.col("genre").alias("id"))
            .agg(F.count(F.lit(1)).alias("count"), F.avg("avgRating").alias("avgRating")))


def genre_pairs(genres: str = "genres") -> F.Column:
    """Array of (source, target) structs: every unordered pair of distinct tags.

    Tags are sorted by code point so source < target.  A one-tag title yields
    an empty array.
    """
    tags = F.array_sort(F.array_distinct(F.col(genres)))
    return F.flatten(F.transform(
        tags,
        lambda x, i: F.transform(F.slice(tags, i + 2, F.greatest(F.size(tags), F.lit(1))),
                                 lambda y: F.struct(x.alias("source"), y.alias("target")))))


def genre_edges(rated: DataFrame) -> DataFrame:
    """Number of rated titles per unordered tag pair: (source, target, value)."""
    return (rated.select(F.inline(genre_pairs("genres")))
            .groupBy("source", "target")
            .agg(F.count(F.lit(1)).alias("value")))


def genre_summary(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Headline figures of the network as one row.

    The largest edge value enters as a scalar subquery; empty inputs give the
    dashboard's fallbacks (1 for the maxima, 0 for ratings).
    """
    max_edge = edges.agg(F.max("value")).scalar()
    return nodes.agg(
        F.count(F.lit(1)).alias("totalGenres"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("totalMemberships"),
        F.coalesce(F.max("count"), F.lit(1)).cast("long").alias("maxNodeCount"),
        F.coalesce(max_edge, F.lit(1)).cast("long").alias("maxEdgeValue"),
        F.coalesce(F.min("avgRating"), F.lit(0.0)).alias("minGenreRating"),
        F.coalesce(F.max("avgRating"), F.lit(0.0)).alias("maxGenreRating"))


def edge_shares(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Share of each endpoint's titles carrying the other, and the overlap coefficient."""
    src = nodes.select(F.col("id").alias("source"), F.col("count").alias("sourceCount"))
    tgt = nodes.select(F.col("id").alias("target"), F.col("count").alias("targetCount"))
    joined = edges.join(src, "source").join(tgt, "target")
    s_frac = F.col("value") / F.col("sourceCount")
    t_frac = F.col("value") / F.col("targetCount")
    return joined.select("source", "target", "value", "sourceCount", "targetCount",
                         (s_frac * 100).alias("sourcePct"), (t_frac * 100).alias("targetPct"),
                         F.greatest(s_frac, t_frac).alias("strength"))


def genre_neighbors(edges: DataFrame, genre: str | None = None) -> DataFrame:
    """Each edge seen from both ends, weighted by that tag's heaviest edge.

    All tags at once, or only the rows of ``genre`` when one is given.
    """
    both = (edges.select(F.col("source").alias("genre"), F.col("target").alias("neighbor"), "value")
            .unionByName(edges.select(F.col("target").alias("genre"),
                                      F.col("source").alias("neighbor"), "value")))
    if genre is not None:
        both = both.where(F.col("genre") == genre)
    heaviest = F.max("value").over(Window.partitionBy("genre"))
    return both.select("genre", "neighbor", "value",
                       (F.col("value") / heaviest).alias("relativeStrength"))


def _ranked(df: DataFrame) -> DataFrame:
    """Number the rows of an already limited frame 1..k by its ``_order`` column."""
    return df.withColumn("rank", F.row_number().over(Window.orderBy("_order")).cast("int"))


def popular_genres(nodes: DataFrame, k: int = 3) -> DataFrame:
    """The k tags with the most titles, each as a percentage of the largest."""
    top = (nodes.orderBy(F.desc("count"), F.asc("id")).limit(k)
           .withColumn("_order", F.struct(-F.col("count"), F.col("id"))))
    ranked = _ranked(top)
    largest = F.max("count").over(Window.partitionBy())
    return ranked.select("rank", F.col("id").alias("genre"), "count",
                         (F.col("count") / largest * 100).alias("pctOfMax"))


def top_rated_genres(nodes: DataFrame, k: int = 3, lowest: bool = False) -> DataFrame:
    """The k tags rated highest (or lowest) on average; ties by tag name."""
    key = F.round("avgRating", 9)
    key = key if lowest else -key
    top = (nodes.where(F.col("avgRating").isNotNull())
           .withColumn("_order", F.struct(key, F.col("id")))
           .orderBy("_order").limit(k))
    return _ranked(top).select("rank", F.col("id").alias("genre"),
                                  F.col("avgRating").alias("rating"))
