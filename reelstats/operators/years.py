"""Ratings by release year: headline figures, yearly means, best and worst
years, the early-versus-late trend and title rankings.

Functions with a ``by`` argument compute one result per group (for example per
genre) in the same plan; the yearly tables they reduce are bounded by the
number of release years per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.titles import explode_genres

# Anchors of the dashboard's year range: the range always spans at least
# these years, and an empty selection reports them as its bounds.
MIN_YEAR_ANCHOR = 2024
MAX_YEAR_ANCHOR = 1900


def rating_summary(rated: DataFrame) -> DataFrame:
    """How many titles, their mean rating and the anchored release-year range."""
    return rated.agg(
        F.count(F.lit(1)).alias("movieCount"),
        F.coalesce(F.avg("avgRating"), F.lit(0.0)).alias("avgRating"),
        F.least(F.min("year"), F.lit(MIN_YEAR_ANCHOR)).cast("int").alias("minYear"),
        F.greatest(F.max("year"), F.lit(MAX_YEAR_ANCHOR)).cast("int").alias("maxYear"))


def yearly_ratings(rated: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean title rating and title count per release year (null years left out)."""
    return (rated.where(F.col("year").isNotNull())
            .groupBy(*by, "year")
            .agg(F.avg("avgRating").alias("avgRating"), F.count(F.lit(1)).alias("titles")))


def best_worst_year(yearly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Years with the highest and lowest mean rating; the earliest wins a tie."""
    r = F.round("avgRating", 9)
    out = yearly.groupBy(*by).agg(
        F.min(F.struct(-r, F.col("year")))["year"].alias("highestRatedYear"),
        F.min(F.struct(r, F.col("year")))["year"].alias("lowestRatedYear"))
    if by:
        return out
    return out.select(F.coalesce("highestRatedYear", F.lit(MAX_YEAR_ANCHOR)).cast("int")
                      .alias("highestRatedYear"),
                      F.coalesce("lowestRatedYear", F.lit(MIN_YEAR_ANCHOR)).cast("int")
                      .alias("lowestRatedYear"))


def year_trend(yearly: DataFrame, by: Sequence[str] = (), min_years: int = 10,
               eps: float = 0.2) -> DataFrame:
    """Mean of the last third of yearly means minus that of the first third.

    With n years and k = floor(n / 3), the first and last k years each weigh
    one.  Fewer than ``min_years`` years give a null difference and 'stable'.
    """
    w = Window.partitionBy(*by).orderBy("year")
    n = F.count(F.lit(1)).over(Window.partitionBy(*by))
    pos = yearly.select(*by, "year", "avgRating", F.row_number().over(w).alias("pos"),
                        n.alias("n"))
    k = F.floor(F.col("n") / 3)
    agg = pos.groupBy(*by).agg(
        F.count(F.lit(1)).alias("years"),
        (F.avg(F.when(F.col("pos") > F.col("n") - k, F.col("avgRating")))
         - F.avg(F.when(F.col("pos") <= k, F.col("avgRating")))).alias("d"))
    diff = F.when(F.col("years") >= min_years, F.col("d"))
    trend = (F.when(diff > eps, F.lit("up")).when(diff < -eps, F.lit("down"))
             .otherwise(F.lit("stable")))
    return agg.select(*by, F.col("years").cast("long").alias("years"),
                      diff.alias("diff"), trend.alias("trend"))


def top_titles(rated: DataFrame, k: int = 3, lowest: bool = False) -> DataFrame:
    """The k highest (or lowest) rated titles, ties by ascending id."""
    key = F.col("avgRating") if lowest else -F.col("avgRating")
    top = (rated.withColumn("_order", F.struct(key, F.col("id")))
           .orderBy("_order").limit(k))
    return top.select(F.row_number().over(Window.orderBy("_order")).cast("int").alias("rank"),
                      "id", "title", "year", F.col("avgRating").alias("rating"))


def top_titles_by_genre(rated: DataFrame, k: int = 3) -> DataFrame:
    """The k highest-rated titles of every tag.

    Spark applies the row-number limit per map task before the shuffle
    (a partial window group limit), so a tag carried by a large share of all
    titles ships at most k rows per task.
    """
    w = Window.partitionBy("genre").orderBy(F.desc("avgRating"), F.asc("id"))
    return (explode_genres(rated)
            .select("genre", "id", "title", "avgRating", F.row_number().over(w).alias("rank"))
            .where(F.col("rank") <= k)
            .select("genre", F.col("rank").cast("int").alias("rank"), "id", "title",
                    F.col("avgRating").alias("rating")))


def yearly_figures(yearly: DataFrame, min_years: int = 10, eps: float = 0.2) -> DataFrame:
    """Best and worst year and the trend, from one pass over the yearly table.

    Same rules as ``best_worst_year`` and ``year_trend``; one row.
    """
    r = F.round("avgRating", 9)
    pos = yearly.select("year", "avgRating",
                        F.row_number().over(Window.orderBy("year")).alias("pos"),
                        F.count(F.lit(1)).over(Window.partitionBy()).alias("n"))
    k = F.floor(F.col("n") / 3)
    agg = pos.agg(
        F.min(F.struct(-r, F.col("year")))["year"].alias("hi"),
        F.min(F.struct(r, F.col("year")))["year"].alias("lo"),
        F.count(F.lit(1)).alias("years"),
        (F.avg(F.when(F.col("pos") > F.col("n") - k, F.col("avgRating")))
         - F.avg(F.when(F.col("pos") <= k, F.col("avgRating")))).alias("d"))
    diff = F.when(F.col("years") >= min_years, F.col("d"))
    trend = (F.when(diff > eps, F.lit("up")).when(diff < -eps, F.lit("down"))
             .otherwise(F.lit("stable")))
    return agg.select(
        F.coalesce("hi", F.lit(MAX_YEAR_ANCHOR)).cast("int").alias("highestRatedYear"),
        F.coalesce("lo", F.lit(MIN_YEAR_ANCHOR)).cast("int").alias("lowestRatedYear"),
        F.col("years").cast("long").alias("years"), diff.alias("diff"), trend.alias("trend"))


def year_selection_kpis(selected: DataFrame) -> DataFrame:
    """Year-panel figures of a selection in one row: summary, best and worst
    year and trend.

    The per-year figures come from the (release-year sized) yearly table as
    one struct, entering the summary through a single scalar subquery.
    """
    names = ["highestRatedYear", "lowestRatedYear", "years", "diff", "trend"]
    figures = yearly_figures(yearly_ratings(selected)).select(F.struct(*names)).scalar()
    return rating_summary(selected).select(
        "*", *[figures.getField(c).alias(c) for c in names])
