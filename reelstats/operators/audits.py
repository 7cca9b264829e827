"""Data-quality audits of the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions import epoch_to_timestamp, parse_title_id
from reelstats.operators.curation import valid_votes


def unlinked_votes(raw_ratings: DataFrame, links: DataFrame) -> DataFrame:
    """Vote-side ids with valid votes but no link, largest first.

    Votes are reduced per vote-side id (partial aggregation absorbs very
    popular ids) before the anti join with the links.  Columns: movieId, votes,
    first, last (vote times as timestamps).
    """
    per_id = (valid_votes(raw_ratings).groupBy("movieId")
              .agg(F.count(F.lit(1)).alias("votes"), F.min("timestamp").alias("t0"),
                   F.max("timestamp").alias("t1")))
    return (per_id.join(links.select("movieId"), "movieId", "left_anti")
            .select("movieId", "votes", epoch_to_timestamp("t0").alias("first"),
                    epoch_to_timestamp("t1").alias("last"))
            .orderBy(F.desc("votes"), "movieId"))


def links_without_titles(links: DataFrame, raw_titles: DataFrame) -> DataFrame:
    """Links whose catalogue id is missing from the dump or shared with another link.

    Columns: movieId, imdbId, missing, shared (links with that catalogue id).
    """
    ids = (raw_titles.select(parse_title_id("tconst").alias("imdbId")).distinct()
           .withColumn("_present", F.lit(True)))
    # Counted with partial aggregation and joined back rather than with a
    # window: the join can be broadcast or split by adaptive skew handling when
    # one catalogue id is shared by very many links; a window partition cannot.
    shared = links.groupBy("imdbId").agg(F.count(F.lit(1)).alias("shared"))
    flagged = (links.select("movieId", "imdbId").join(shared, "imdbId")
               .join(ids, "imdbId", "left")
               .select("movieId", "imdbId", F.col("_present").isNull().alias("missing"),
                       F.col("shared").cast("long").alias("shared")))
    return flagged.where(F.col("missing") | (F.col("shared") > 1))
