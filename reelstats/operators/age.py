"""Rating drift after release: deltas from the title mean placed by age.

The delta uses a window over each title's months (at most one row per month,
so no window partition grows with the vote count).  Age aggregates are keyed
by month of age, bounded by the span of ages, and use partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions import months_since_release, years_since_release


def rating_deltas(ratings: DataFrame) -> DataFrame:
    """Each monthly rating minus its title's mean over all its months (stars)."""
    w = Window.partitionBy("imdbId")
    mean = F.sum(F.col("rating").cast("long")).over(w) / F.count(F.lit(1)).over(w) / F.lit(10)
    return ratings.select("imdbId", "date", "rating",
                          (F.col("rating") / F.lit(10) - mean).alias("ratingDelta"))


def _placed(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    t = titles.select(F.col("id").alias("imdbId"), "year", "genres").where(
        F.col("year").isNotNull())
    return (rating_deltas(ratings).join(t, "imdbId")
            .withColumn("yearsSinceRelease", years_since_release("date", "year"))
            .withColumn("monthsSinceRelease", months_since_release("date", "year")))


def rating_age_facts(ratings: DataFrame, titles: DataFrame, max_years: int = 100) -> DataFrame:
    """Deltas placed by age since a January release; 0 <= years < max_years.

    The title mean inside the delta covers all its months, including months
    the age filter drops.
    """
    return (_placed(ratings, titles)
            .where((F.col("yearsSinceRelease") >= 0) & (F.col("yearsSinceRelease") < max_years))
            .select("imdbId", "date", "yearsSinceRelease", "monthsSinceRelease",
                    "ratingDelta", "genres"))


def votes_before_release(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Monthly ratings dated in a calendar year before the title's release year."""
    return (_placed(ratings, titles).where(F.col("yearsSinceRelease") < 0)
            .select("imdbId", "date", F.col("year").cast("int").alias("year"), "rating"))


def age_curve(facts: DataFrame, min_count: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Mean delta and row count per month of age, keeping ages with enough rows."""
    return (facts.groupBy(*by, "monthsSinceRelease")
            .agg(F.avg("ratingDelta").alias("avgRatingDelta"), F.count(F.lit(1)).alias("count"))
            .where(F.col("count") >= min_count))


def age_curve_window(curve: DataFrame, lo: int = 0, hi: int = 2, by: Sequence[str] = (),
                     yearly_from: int = 6) -> DataFrame:
    """Curve points from year ``lo`` to ``hi`` (months 12 lo..12 hi inclusive).

    Windows spanning ``yearly_from`` years or more merge into yearly buckets
    keyed 12 x floor(month / 12), averaged with count weights; the inclusive
    upper bound leaves only month 12 hi in the last bucket.
    """
    m = F.col("monthsSinceRelease")
    inside = curve.where((m >= 12 * lo) & (m <= 12 * hi))
    if hi - lo < yearly_from:
        return inside.select(*by, "monthsSinceRelease", "avgRatingDelta", "count")
    bucket = (F.floor(m / 12) * 12).cast("int")
    return (inside.groupBy(*by, bucket.alias("monthsSinceRelease"))
            .agg((F.sum(F.col("avgRatingDelta") * F.col("count")) / F.sum("count"))
                 .alias("avgRatingDelta"),
                 F.sum("count").cast("long").alias("count")))


def age_phase_stats(facts: DataFrame, by: Sequence[str] = (), early_max: int = 2,
                    late_after: int = 24, eps: float = 0.02) -> DataFrame:
    """Count, mean and population deviation of early and late deltas, with a trend.

    Early rows are ages up to ``early_max`` months, late rows beyond
    ``late_after``.  An empty phase gives zeros.  The trend reads the early mean
    only: 'up' above ``eps``, 'down' below ``-eps``, else 'neutral'.
    """
    m = F.col("monthsSinceRelease")
    d = F.col("ratingDelta")
    early, late = m <= early_max, m > late_after
    agg = facts.groupBy(*by).agg(
        F.count_if(early).alias("earlyCount"),
        F.coalesce(F.avg(F.when(early, d)), F.lit(0.0)).alias("earlyMean"),
        F.coalesce(F.stddev_pop(F.when(early, d)), F.lit(0.0)).alias("earlySd"),
        F.count_if(late).alias("lateCount"),
        F.coalesce(F.avg(F.when(late, d)), F.lit(0.0)).alias("lateMean"),
        F.coalesce(F.stddev_pop(F.when(late, d)), F.lit(0.0)).alias("lateSd"))
    trend = (F.when(F.col("earlyMean") > eps, F.lit("up"))
             .when(F.col("earlyMean") < -eps, F.lit("down")).otherwise(F.lit("neutral")))
    return agg.select(*by, F.col("earlyCount").cast("long").alias("earlyCount"), "earlyMean",
                      "earlySd", F.col("lateCount").cast("long").alias("lateCount"),
                      "lateMean", "lateSd", trend.alias("trend"))


def _peak_month(facts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Most frequent age per group, the smallest on a tie."""
    per_month = facts.groupBy(*by, "monthsSinceRelease").agg(F.count(F.lit(1)).alias("c"))
    return per_month.groupBy(*by).agg(
        F.min(F.struct(-F.col("c"), F.col("monthsSinceRelease")))["monthsSinceRelease"]
        .alias("peakMonth"))


def age_timing_stats(facts: DataFrame, by: Sequence[str] = (), approx: bool = False) -> DataFrame:
    """When ratings fall relative to release: counts, distinct titles, mean,
    median and most frequent age.

    The exact median keeps one counter per distinct age (bounded by the span of
    ages).  With ``approx`` the median and distinct count come from sketches.
    Without ``by`` an empty input gives one row of zeros.
    """
    m = F.col("monthsSinceRelease")
    if approx:
        distinct = F.approx_count_distinct("imdbId", 0.01)
        median = F.percentile_approx(m, 0.5, 10000).cast("double")
    else:
        distinct = F.count_distinct("imdbId")
        median = F.median(m)
    stats = facts.groupBy(*by).agg(F.count(F.lit(1)).alias("totalCount"),
                                   distinct.alias("uniqueMovies"),
                                   F.avg(m).alias("meanMonths"),
                                   median.alias("medianMonths"))
    peak = _peak_month(facts, by)
    if by:
        return (stats.join(peak, list(by))
                .select(*by, "totalCount", "uniqueMovies", "meanMonths", "medianMonths",
                        F.col("peakMonth").cast("int").alias("peakMonth")))
    return stats.select(
        F.col("totalCount").cast("long").alias("totalCount"),
        F.col("uniqueMovies").cast("long").alias("uniqueMovies"),
        F.coalesce("meanMonths", F.lit(0.0)).alias("meanMonths"),
        F.coalesce(F.col("medianMonths").cast("double"), F.lit(0.0)).alias("medianMonths"),
        F.coalesce(peak.select("peakMonth").scalar(), F.lit(0)).cast("int").alias("peakMonth"))
