"""Per-title figures: mean monthly rating, the rated-title base table, page links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions import title_url


def title_means(ratings: DataFrame) -> DataFrame:
    """Mean monthly rating per title on the star scale: (imdbId, avgRating).

    Every month weighs the same regardless of its vote count: the sum of the
    monthly tenths divided by the number of months, then by ten.
    """
    return (ratings.groupBy("imdbId")
            .agg(F.sum(F.col("rating").cast("long")).alias("s"), F.count(F.lit(1)).alias("n"))
            .select("imdbId", (F.col("s") / F.col("n") / F.lit(10)).alias("avgRating")))


def rated_titles(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Titles with their mean monthly rating; titles without ratings drop.

    The ratings are reduced to one row per title before the join, so the join
    is between two title-sized tables keyed by id.
    """
    means = title_means(ratings).withColumnRenamed("imdbId", "id")
    return (titles.join(means, "id")
            .select("id", "title", "year", "runtimeMinutes", "genres", "avgRating"))


def explode_genres(df: DataFrame, col: str = "genres", alias: str = "genre") -> DataFrame:
    """One row per (row, tag): a title belongs to every tag it carries."""
    return df.select("*", F.explode(col).alias(alias))


def title_urls(titles: DataFrame) -> DataFrame:
    """Titles with their public catalogue page address: (id, title, url)."""
    return titles.select("id", "title", title_url("id").alias("url"))
