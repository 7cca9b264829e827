"""Batches of votes merged into a stored table of monthly sums.

The table has one partition per batch, with the half-star sums and vote counts that the batch adds
to each title and month.  Reading adds them up, so existing months change and new ones appear.  A
batch has one row per title and month; merging it again writes the same rows, which count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import curation as C
from reelstats.session import work_path
from reelstats.sources.tables import fresh_name, read_input

# Votes before this instant form the stored table of the example; the others are merged into it.
SPLIT_EPOCH = 1420070400  # 2015-01-01T00:00:00Z


def batch_fingerprint(votes: DataFrame) -> str:
    """A name for a batch that depends on its rows alone, in whatever order they come."""
    row = votes.agg(F.count("*").alias("n"), F.sum(F.xxhash64(*votes.columns).cast("decimal(38,0)")).alias("h")).first()
    return f"votes-{row['n']}-{row['h']}"


def merge_votes(votes: DataFrame, links: DataFrame, path: str, batch: str | None = None) -> None:
    """Merge raw votes into the table at ``path``; unlinked votes are left out."""
    sums = C.pool_by_title(C.vote_month_sums(votes), links, how="inner")
    sums.write.mode("append").option("compression", "zstd").parquet(f"{path}/batch={batch or batch_fingerprint(votes)}")


def merged_ratings(spark: SparkSession, path: str) -> DataFrame:
    """The merged table: imdbId, date, rating and votes."""
    rows = spark.read.schema("imdbId bigint, date date, halves bigint, votes bigint, batch string").parquet(path)
    sums = (rows.dropDuplicates(["imdbId", "date", "batch"]).groupBy("imdbId", "date")
            .agg(F.sum("halves").alias("halves"), F.sum("votes").alias("votes")))
    return C.with_monthly_rating(sums).select("imdbId", "date", "rating", "votes")


def monthly_ratings_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the votes before 2015, then merge the later ones, twice to show that this changes nothing."""
    votes, links = (read_input(spark, tables_dir, name) for name in ("raw_ratings", "links"))
    path = f"{work_path(spark, 'monthly-upsert', tables_dir)}/{fresh_name()}"
    before = F.coalesce(F.col("timestamp") < SPLIT_EPOCH, F.lit(False))
    for part in (before, ~before, ~before):
        merge_votes(votes.where(part), links, path)
    return merged_ratings(spark, path)
