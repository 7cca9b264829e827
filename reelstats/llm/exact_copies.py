"""Exact de-duplication that splits frequent texts from the rest.

Misra-Gries counting (Spark's ``freqItems``) names every digest that may hold more
than a given share of all rows.  Their true counts and winners fit in a small table
that is broadcast, so the copies of a very common text are settled where they are
read.  All other digests have small groups and take an ordinary shuffle.

Texts are equal when identical after lower-casing A to Z; a null text counts as
empty.  Of equal texts the row with the largest id stays; a null id is smaller than
any other, and of fully repeated rows one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.shared import lower_ascii, written

# Digests above this share of all rows are frequent: at most 1 / FREQUENT of them.
FREQUENT = 0.001


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text as binary."""
    return F.unhex(F.sha2(lower_ascii(F.coalesce(text, F.lit(""))).cast("binary"), 256))


def frequent_winners(rows: DataFrame, share: float = FREQUENT) -> DataFrame:
    """(digest, best, copies) of the digests with more than ``share`` of ``rows``.

    ``rows`` has the columns digest and rank; best is the largest rank.  The
    candidates are counted again exactly, and the result has at most 1 / share rows.
    """
    # As text, because freqItems doesn't recognise equal binary values.
    items = (rows.select(F.hex("digest").alias("name")).freqItems(["name"], share)
             .select(F.explode("name_freqItems").alias("name")))
    return (rows.join(F.broadcast(items), F.hex("digest") == F.col("name"), "left_semi")
            .groupBy("digest").agg(F.max("rank").alias("best"), F.count("*").alias("copies")))


def mark_exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      share: float = FREQUENT) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    An empty table gives no rows.
    """
    rows = written(docs.select(F.struct(F.col(doc_id).alias("id"),
                                        F.monotonically_increasing_id().alias("row")).alias("rank"),
                               text_digest(F.col(text)).alias("digest")), "digests")
    winners = F.broadcast(written(frequent_winners(rows, share), "winners"))
    common = rows.join(winners, "digest")
    others = rows.join(winners, "digest", "left_anti")
    rest = others.join(others.groupBy("digest").agg(F.max("rank").alias("best"), F.count("*").alias("copies")), "digest")
    return common.unionByName(rest).select(
        F.col("rank.id").alias("doc_id"), F.col("best.id").alias("keep_id"),
        F.col("copies").alias("group_size"), (F.col("rank") == F.col("best")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      share: float = FREQUENT) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Copies of frequent texts are removed before the shuffle; what is left is ranked
    within its digest.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.col(doc_id).alias("rank"),
                       text_digest(F.col(text)).alias("digest"))
    winners = F.broadcast(written(frequent_winners(rows.select("digest", "rank"), share), "winners"))
    left = (rows.join(winners.select("digest", "best", "copies"), "digest", "left")
            .filter(F.col("copies").isNull() | F.col("rank").eqNullSafe(F.col("best"))))
    first = Window.partitionBy("digest").orderBy(F.desc_nulls_last("rank"))
    return (left.select("doc", "digest", "rank", F.row_number().over(first).alias("place"))
            .filter("place = 1").select("doc.*"))
