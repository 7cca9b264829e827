"""Ratings by runtime: distribution figures, short/medium/long buckets, verdict."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Runtime categories in order from short to long, with their display labels.
SHORT_LABEL = "Short (<90m)"
MEDIUM_LABEL = "Medium (90-150m)"
LONG_LABEL = "Long (>150m)"
CATEGORY_LABELS = (SHORT_LABEL, MEDIUM_LABEL, LONG_LABEL)
# Shown as the best category when every category is empty (an em dash).
NO_CATEGORY = "—"


def valid_runtime(df: DataFrame, max_minutes: int = 600, col: str = "runtimeMinutes") -> DataFrame:
    """Rows with a plausible runtime: 0 < runtime <= max_minutes (nulls drop)."""
    c = F.col(col)
    return df.where((c > 0) & (c <= max_minutes))


def runtime_stats(rated: DataFrame, by: Sequence[str] = (), approx: bool = False) -> DataFrame:
    """Count, mean, median, min, max, range, population sd and coefficient of variation.

    ``rated`` should already hold plausible runtimes only.  The exact median
    keeps one counter per distinct runtime.  Without ``by`` an empty input
    gives one row of zeros.
    """
    r = F.col("runtimeMinutes")
    median = F.percentile_approx(r, 0.5, 10000).cast("double") if approx else F.median(r)
    agg = rated.groupBy(*by).agg(
        F.count(F.lit(1)).alias("count"), F.avg(r).alias("mean"), median.alias("median"),
        F.min(r).alias("min"), F.max(r).alias("max"), F.stddev_pop(r).alias("sd"))
    zero_d, zero_l = F.lit(0.0), F.lit(0).cast("long")
    return agg.select(
        *by,
        F.col("count").cast("long").alias("count"),
        F.coalesce("mean", zero_d).alias("mean"),
        F.coalesce(F.col("median").cast("double"), zero_d).alias("median"),
        F.coalesce("min", zero_l).alias("min"),
        F.coalesce("max", zero_l).alias("max"),
        F.coalesce(F.col("max") - F.col("min"), zero_l).alias("range"),
        F.coalesce("sd", zero_d).alias("sd"),
        F.coalesce(F.try_divide(F.col("sd"), F.col("mean")) * 100, zero_d).alias("cv"))


def category(col: str, short_below: int = 90, long_above: int = 150) -> F.Column:
    c = F.col(col)
    return (F.when(c < short_below, F.lit(1)).when(c <= long_above, F.lit(2))
            .otherwise(F.lit(3)))


def runtime_buckets(rated: DataFrame, by: Sequence[str] = (),
                    bounds: tuple[int, int] = (90, 150)) -> DataFrame:
    """Title count and mean rating per runtime category, empty categories kept.

    Every group gets all three categories: the fixed three-row label array is
    exploded next to each group, then the counts join on.
    """
    agg = (rated.withColumn("position", category("runtimeMinutes", *bounds))
           .groupBy(*by, "position")
           .agg(F.count(F.lit(1)).alias("count"), F.avg("avgRating").alias("avgRating")))
    labels = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(lbl).alias("category"))
                       for i, lbl in enumerate(CATEGORY_LABELS)])
    if by:
        groups = rated.select(*by).distinct()
    else:
        groups = rated.sparkSession.range(1).select()
    frame = groups.select(*by, F.inline(labels))
    return (frame.join(agg, [*by, "position"], "left")
            .select(*by, "category", F.col("position").cast("int").alias("position"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                    F.coalesce("avgRating", F.lit(0.0)).alias("avgRating")))


def runtime_verdict(buckets: DataFrame, by: Sequence[str] = (), eps: float = 0.1) -> DataFrame:
    """Best-rated non-empty category (shorter wins a tie) and long-minus-short verdict."""
    nonempty = F.col("count") > 0
    best = F.min(F.when(nonempty, F.struct(-F.round("avgRating", 9), F.col("position"),
                                           F.col("category"))))["category"]
    long_avg = F.max(F.when((F.col("position") == 3) & nonempty, F.col("avgRating")))
    short_avg = F.max(F.when((F.col("position") == 1) & nonempty, F.col("avgRating")))
    agg = buckets.groupBy(*by).agg(F.coalesce(best, F.lit(NO_CATEGORY)).alias("bestCategory"),
                                   (long_avg - short_avg).alias("diff"))
    corr = (F.when(F.col("diff") > eps, F.lit("positive"))
            .when(F.col("diff") < -eps, F.lit("negative")).otherwise(F.lit("neutral")))
    return agg.select(*by, "bestCategory", "diff", corr.alias("correlation"))
