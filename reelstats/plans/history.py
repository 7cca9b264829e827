"""Curations of the past: the state at every year end, and runs as they replace each other.

Both start from the monthly sums that the curation job has written.  A month belongs to one year,
so the votes before a year's end are the months before it, and the votes aren't scanned again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import curation as C
from reelstats.plans.curation_job import clean_titles_report, monthly_ratings_report
from reelstats.session import work_path
from reelstats.sources.retention import open_latest, remove_replaced_runs
from reelstats.sources.tables import fresh_name, new_run_folder, publish_run, read_curated, write_parquet


def year_end_counts(monthly: DataFrame, titles: DataFrame, years: Sequence[int]) -> DataFrame:
    """(until, imdbId, months, tenths): every clean title's rated months up to the end of each of ``years``."""
    rated = monthly.join(titles.select(F.col("id").alias("imdbId")), "imdbId", "left_semi")
    yearly = rated.groupBy("imdbId", F.year("date").alias("year")).agg(
        F.count("*").alias("months"), F.sum(F.col("rating").cast("long")).alias("tenths"))
    later = F.filter(F.array(*map(F.lit, years)).cast("array<int>"), lambda y: y >= F.col("year"))
    return (yearly.select("imdbId", "months", "tenths", F.explode(later).alias("until"))
            .groupBy("until", "imdbId").agg(F.sum("months").alias("months"), F.sum("tenths").alias("tenths")))


def curate_year_ends(spark: SparkSession, monthly: DataFrame, titles: DataFrame, out_dir: str,
                     years: Sequence[int] | None = None, p: float = 0.75) -> None:
    """Write both curated tables and the figures for the end of each year under ``out_dir``.

    Without ``years`` these are all in which a vote falls.  Each call writes its years anew, and
    ``at_year_ends`` reads the latest version of each, so other years stay as they are.
    """
    if years is None:
        years = sorted(r[0] for r in monthly.select(F.year("date")).distinct().collect())  # one row a year
    if not years:
        return
    version = f"version={fresh_name()}"
    counts = year_end_counts(monthly, titles, years)
    thresholds = C.threshold_of_histogram(counts.groupBy("until", "months").agg(F.count("*").alias("freq")), p, "months", ["until"])
    write_parquet(counts.join(F.broadcast(thresholds), "until").where("months >= threshold"), f"{out_dir}/active/{version}")
    active = spark.read.parquet(f"{out_dir}/active/{version}")

    ratings = (monthly.select("imdbId", "date", "rating").join(active.select("imdbId", "until"), "imdbId")
               .where(F.year("date") <= F.col("until")))
    kept = titles.join(active.select(F.col("imdbId").alias("id"), "until"), "id")
    for name, table in (("ratings", ratings), ("titles", kept)):
        table.withColumnRenamed("until", "year_end").write.partitionBy("year_end").parquet(f"{out_dir}/{name}/{version}")
    figures = active.groupBy("until").agg(
        F.first("threshold").alias("threshold"), F.first("titles").alias("candidates"), F.count("*").alias("titles"),
        F.sum("months").alias("months"), F.avg(F.col("tenths") / F.col("months") / 10).alias("avgRating"))
    every = spark.createDataFrame([(y,) for y in years], "year int")
    zeros = {"candidates": 0, "titles": 0, "months": 0, "avgRating": 0.0}
    # Written last: versions without figures are never read.
    write_parquet(every.join(figures, F.col("year") == F.col("until"), "left").drop("until").fillna(zeros)
                  .select("year", "threshold", *zeros).coalesce(1), f"{out_dir}/figures/{version}")


def at_year_ends(spark: SparkSession, out_dir: str, table: str = "figures") -> DataFrame:
    """The latest version of each year's ``figures``, ``ratings`` or ``titles``; the last two have ``year_end``."""
    figures = spark.read.parquet(f"{out_dir}/figures")
    latest = figures.groupBy("year").agg(F.max("version").alias("version"))
    if table == "figures":
        return figures.join(latest, ["year", "version"], "left_semi").drop("version")
    return (spark.read.parquet(f"{out_dir}/{table}")
            .join(F.broadcast(latest.withColumnRenamed("year", "year_end")), ["year_end", "version"], "left_semi").drop("version"))


def backfill_curation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the activity filter and the curated tables stood at the end of every year with votes."""
    out_dir = f"{work_path(spark, 'year-ends', tables_dir)}/{fresh_name()}"
    monthly = monthly_ratings_report(spark, tables_dir)
    curate_year_ends(spark, monthly, clean_titles_report(spark, tables_dir), out_dir)
    if monthly.isEmpty():
        return spark.createDataFrame([], "year int, threshold bigint, candidates bigint, titles bigint, months bigint, avgRating double")
    return at_year_ends(spark, out_dir)


def publish_until(spark: SparkSession, tables_dir: str, root: str, end: dt.date | None) -> str:
    """Publish the curation of all votes before the month ``end``, or of all votes, under ``root``."""
    monthly = monthly_ratings_report(spark, tables_dir)
    curated = C.curate_from_monthly(monthly if end is None else monthly.where(F.col("date") < F.lit(end)),
                                    clean_titles_report(spark, tables_dir))
    run = new_run_folder(root)
    write_parquet(curated.ratings, f"{run}/ratings")
    write_parquet(curated.titles, f"{run}/titles")
    return publish_run(spark, root, run)


def remove_superseded_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three curations replace each other, a reader holds the first, and a clean-up follows.

    Returns for each run whether it is gone, still read or the latest, and the rows of its tables.
    """
    root = f"{work_path(spark, 'replaced-runs', tables_dir)}/{fresh_name()}"
    runs = [publish_until(spark, tables_dir, root, dt.date(2010, 1, 1))]
    with open_latest(spark, root) as held:
        runs += [publish_until(spark, tables_dir, root, end) for end in (dt.date(2015, 1, 1), None)]
        removed = remove_replaced_runs(spark, root)
        rows = []
        for number, run in enumerate(runs, 1):
            state = "removed" if run in removed else "read" if run == held else "latest"
            counts = [None, None] if run in removed else [table.count() for table in read_curated(spark, run)]
            rows.append((number, state, *counts))
    return spark.createDataFrame(rows, "run int, state string, ratings bigint, titles bigint")
