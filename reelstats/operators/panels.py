"""The dashboard's three panels for every genre selection at once.

Titles are first summed up by their exact set of tags, which are few, and by release year,
runtime or age.  A selection's figures are the sums over all sets that contain it, so titles and
monthly ratings are read once, however many selections there are.  Means, deviations and medians
come from these sums and counts.

A set of n tags has 2^n - 1 selections, so the number of tags of a title should be small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.operators import runtime as R
from reelstats.operators import years as Y

SELECTION = ["selection"]


def tag_set(genres: str = "genres") -> Column:
    """A set of tags as text: in code-point order, joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(genres)), ",")


def selections_of(sets: DataFrame) -> DataFrame:
    """(tags, selection) for every non-empty choice of tags from each of the sets (tags)."""
    def with_tag(chosen: Column, tag: Column) -> Column:
        return F.concat(chosen, F.transform(chosen, lambda c: F.when(c == "", tag).otherwise(F.concat_ws(",", c, tag))))

    chosen = F.aggregate(F.split("tags", ","), F.array(F.lit("")), with_tag)
    return sets.select("tags", F.explode(chosen).alias("selection")).where("selection <> ''")


def moments(value: str, number: str) -> tuple[Column, Column]:
    """Mean and population deviation of a whole number that occurs ``number`` times."""
    n, total, squares = F.sum(number), F.sum(F.col(value) * F.col(number)), F.sum(F.col(value) ** 2 * F.col(number))
    return total / n, F.sqrt(F.greatest(F.lit(0.0), squares * n - total * total)) / n


def year_panel(rated: DataFrame, choices: DataFrame) -> DataFrame:
    cells = rated.groupBy("tags", "year").agg(F.count("*").alias("titles"), F.sum("avgRating").alias("ratings"))
    yearly = (cells.join(choices, "tags").groupBy("selection", "year")
              .agg(F.sum("titles").alias("titles"), F.sum("ratings").alias("ratings")))
    summary = yearly.groupBy("selection").agg(
        F.sum("titles").alias("movieCount"), (F.sum("ratings") / F.sum("titles")).alias("avgRating"),
        F.least(F.min("year"), F.lit(Y.MIN_YEAR_ANCHOR)).cast("int").alias("minYear"),
        F.greatest(F.max("year"), F.lit(Y.MAX_YEAR_ANCHOR)).cast("int").alias("maxYear"))
    means = yearly.where("year IS NOT NULL").select("selection", "year", (F.col("ratings") / F.col("titles")).alias("avgRating"))
    return (summary.join(Y.best_worst_year(means, SELECTION), SELECTION, "left").join(Y.year_trend(means, SELECTION), SELECTION, "left")
            .fillna({"highestRatedYear": Y.MAX_YEAR_ANCHOR, "lowestRatedYear": Y.MIN_YEAR_ANCHOR, "years": 0, "trend": "stable"}))


def runtime_panel(rated: DataFrame, choices: DataFrame) -> DataFrame:
    minutes = "runtimeMinutes"
    cells = (R.valid_runtime(rated).groupBy("tags", minutes)
             .agg(F.count("*").alias("titles"), F.sum("avgRating").alias("ratings")))
    counts = (cells.join(choices, "tags").groupBy("selection", minutes)
              .agg(F.sum("titles").alias("titles"), F.sum("ratings").alias("ratings")))
    mean, sd = moments(minutes, "titles")
    stats = counts.groupBy("selection").agg(
        F.sum("titles").alias("count"), mean.alias("mean"), F.percentile(minutes, 0.5, F.col("titles")).alias("median"),
        F.min(minutes).alias("min"), F.max(minutes).alias("max"), (F.max(minutes) - F.min(minutes)).alias("range"),
        sd.alias("sd"), (sd / mean * 100).alias("cv"))
    buckets = (counts.groupBy("selection", R.category(minutes).alias("position"))
               .agg(F.sum("titles").alias("count"), (F.sum("ratings") / F.sum("titles")).alias("avgRating"))
               .withColumn("category", F.element_at(F.array(*map(F.lit, R.CATEGORY_LABELS)), F.col("position"))))
    means = buckets.groupBy("selection").agg(*(
        F.coalesce(F.max(F.when(F.col("position") == n, F.col("avgRating"))), F.lit(0.0)).alias(f"avgRating{name}")
        for n, name in enumerate(("Short", "Medium", "Long"), 1)))
    return stats.join(means, "selection").join(R.runtime_verdict(buckets, SELECTION), "selection")


def age_panel(facts: DataFrame, choices: DataFrame) -> DataFrame:
    age, delta = "monthsSinceRelease", F.col("ratingDelta")
    cells = facts.groupBy("tags", age).agg(F.count("*").alias("rows"), F.sum(delta).alias("deltas"), F.sum(delta * delta).alias("squares"))
    counts = (cells.join(choices, "tags").groupBy("selection", age)
              .agg(*(F.sum(c).alias(c) for c in ("rows", "deltas", "squares"))))
    # A title has one set of tags, so titles counted by set add up.
    titles = (facts.groupBy("tags").agg(F.count_distinct("imdbId").alias("titles")).join(choices, "tags")
              .groupBy("selection").agg(F.sum("titles").alias("uniqueMovies")))

    def phase(name: str, inside: Column) -> list[Column]:
        n, total, squares = (F.sum(F.when(inside, F.col(c))) for c in ("rows", "deltas", "squares"))
        deviation = F.sqrt(F.greatest(F.lit(0.0), squares / n - (total / n) ** 2))
        return [F.coalesce(n, F.lit(0)).alias(f"{name}Count"), F.coalesce(total / n, F.lit(0.0)).alias(f"{name}Mean"),
                F.coalesce(deviation, F.lit(0.0)).alias(f"{name}Sd")]

    figures = counts.groupBy("selection").agg(
        *phase("early", F.col(age) <= 2), *phase("late", F.col(age) > 24), F.sum("rows").alias("totalCount"),
        moments(age, "rows")[0].alias("meanMonths"), F.percentile(age, 0.5, F.col("rows")).alias("medianMonths"),
        F.min(F.struct(-F.col("rows"), age))[age].cast("int").alias("peakMonth"))
    trend = F.when(F.col("earlyMean") > 0.02, "up").when(F.col("earlyMean") < -0.02, "down").otherwise("neutral")
    return figures.withColumn("trend", trend).join(titles, "selection")


RUNTIME_COLUMNS = ("count", "mean", "median", "min", "max", "range", "sd", "cv", "avgRatingShort", "avgRatingMedium",
                   "avgRatingLong", "bestCategory", "diff", "correlation")
AGE_COLUMNS = ("earlyCount", "earlyMean", "earlySd", "lateCount", "lateMean", "lateSd", "trend", "totalCount",
               "uniqueMovies", "meanMonths", "medianMonths", "peakMonth")
EMPTY = {"bestCategory": R.NO_CATEGORY, "correlation": "neutral", "trend": "neutral"}


def selection_panels(rated: DataFrame, facts: DataFrame) -> DataFrame:
    """One row with all panel figures for every selection that a rated title carries in full."""
    rated, facts = (df.withColumn("tags", tag_set()) for df in (rated, facts))
    choices = selections_of(rated.select("tags").distinct())
    panels = year_panel(rated, choices)
    years = [c for c in panels.columns if c != "selection"]
    for name, panel, columns in (("runtime", runtime_panel(rated, choices), RUNTIME_COLUMNS),
                                 ("age", age_panel(facts, choices), AGE_COLUMNS)):
        panels = panels.join(panel.select("selection", *(F.col(c).alias(f"{name}_{c}") for c in columns)), "selection", "left")
        panels = panels.fillna({f"{name}_{c}": EMPTY.get(c, 0) for c in columns if c != "diff"})
    return panels.select("selection", *years, *(f"runtime_{c}" for c in RUNTIME_COLUMNS), *(f"age_{c}" for c in AGE_COLUMNS))
