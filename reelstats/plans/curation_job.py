"""The batch curation job and the entry points that read its output.

``run_curation`` reads the three raw inputs with declared schemas, reduces and
quarantines the votes in one pass, writes the reduced monthly table (exact
half-star sums and counts) and derives both curated tables from it.  Writing
the reduced table once cuts the lineage of the vote-sized stage: everything
after it re-reads a compact table instead of recomputing from the votes if an
executor is lost.

Each run writes a fresh folder and is published only when complete, so a
rerun after a stop replaces the published tables as a whole.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import audits as AU
from reelstats.operators import curation as C
from reelstats.schemas import MONTHLY_STATE
from reelstats.session import work_path
from reelstats.sources.tables import (
    inputs_stamp,
    new_run_folder,
    publish_run,
    read_curated,
    read_input,
    read_parquet,
    write_parquet,
)

_done: dict[tuple[str, ...], str] = {}
_lock = threading.RLock()


def run_curation(spark: SparkSession, tables_dir: str, out_dir: str, p: float = 0.75) -> str:
    """Run the whole curation job from ``tables_dir`` and publish it under ``out_dir``.

    Each run writes into a fresh folder ``out_dir/runs/<run>`` and is published
    by one append to ``out_dir/_runs`` once every table is written, so readers
    (``latest_run``) see both curated tables of one complete run together and a
    rerun after a stop replaces the published output as a whole; nothing is
    overwritten or deleted.

    The vote table is read once: a single grouped aggregate both reduces valid
    votes per (vote-side id, month) and keeps rejected votes whole; it is
    written as ``votes_sorted`` (partitioned by kind).  From it the job writes
    ``quarantine`` (rejected votes with their reason), ``monthly_state`` (half-
    star sums and counts per title and month, unlinked votes under a null id),
    ``active`` (titles passing the activity threshold, computed once), then
    ``ratings`` and ``titles`` (the curated tables, both restricted to
    ``active``) and ``audit`` (row counts per stage).  Returns the run folder.
    """
    run = new_run_folder(out_dir)
    raw_ratings = read_input(spark, tables_dir, "raw_ratings")
    links = read_input(spark, tables_dir, "links")
    raw_titles = read_input(spark, tables_dir, "raw_titles")

    (C.sort_votes(raw_ratings).write.partitionBy("kind")
     .option("compression", "zstd").parquet(f"{run}/votes_sorted"))
    sorted_votes = spark.read.parquet(f"{run}/votes_sorted")
    write_parquet(C.sorted_rejected(sorted_votes), f"{run}/quarantine")
    write_parquet(C.pool_by_title(C.sorted_valid(sorted_votes), links), f"{run}/monthly_state")

    state = read_parquet(spark, f"{run}/monthly_state", MONTHLY_STATE)
    reduced = C.with_monthly_rating(state).select("imdbId", "date", "rating")
    clean = C.clean_titles(raw_titles)
    rec_ratings, rec_titles = C.reconcile(reduced, clean)
    counts = C.activity_counts(rec_ratings)
    write_parquet(C.most_active(counts, C.activity_threshold(counts, p)).select("imdbId", "count"),
                  f"{run}/active")
    active = spark.read.parquet(f"{run}/active").select("imdbId")
    write_parquet(rec_ratings.join(active, "imdbId", "left_semi"), f"{run}/ratings")
    write_parquet(clean.join(active.withColumnRenamed("imdbId", "id"), "id", "left_semi"),
                  f"{run}/titles")

    written_ratings, written_titles = read_curated(spark, run)
    audited = C.Curated(ratings=written_ratings, titles=written_titles, reduced_ratings=reduced,
                        clean_titles=clean, reconciled_ratings=rec_ratings,
                        reconciled_titles=rec_titles)
    write_parquet(C.curation_audit(audited).coalesce(1), f"{run}/audit")
    return publish_run(spark, out_dir, run)


def curated_dir(spark: SparkSession, tables_dir: str, p: float = 0.75) -> str:
    """Folder of the curated run for ``tables_dir``.

    The job runs once per application, and again whenever an input's files change.
    """
    root = work_path(spark, f"curated-p{p}", tables_dir)
    stamp = inputs_stamp(spark, tables_dir, ("raw_ratings", "links", "raw_titles"))
    key = (spark.sparkContext.applicationId, root, stamp)
    with _lock:
        if key not in _done:
            _done[key] = run_curation(spark, tables_dir, root, p)
        return _done[key]


def curated_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The curated (ratings, titles) tables of ``tables_dir``, read with declared schemas."""
    return read_curated(spark, curated_dir(spark, tables_dir))


def derived_table(spark: SparkSession, tables_dir: str, name: str,
                  build: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """A table derived from the curated tables, written beside them once per application.

    Analyses that share a base (title means, age facts) read it back instead
    of recomputing it from the monthly ratings every time.
    """
    out = f"{curated_dir(spark, tables_dir)}/derived/{name}"
    key = (spark.sparkContext.applicationId, out)
    with _lock:
        if key not in _done:
            ratings, titles = curated_tables(spark, tables_dir)
            _done[key] = write_parquet(build(titles, ratings), out)
    return spark.read.parquet(out)


# Entry points taking (spark, tables_dir) -------------------------------------

def curated_monthly_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the curation job and return its ratings table (imdbId, date, rating)."""
    ratings, _ = curated_tables(spark, tables_dir)
    return ratings


def curated_title_basics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the curation job and return its titles table."""
    _, titles = curated_tables(spark, tables_dir)
    return titles


def curation_audit_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of both curated tables at each stage of the job."""
    return spark.read.parquet(f"{curated_dir(spark, tables_dir)}/audit")


def monthly_ratings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean rating per catalogue id before catalogue filtering.

    Read from the sums that the curation job has written, so the votes aren't scanned again.
    """
    state = read_parquet(spark, f"{curated_dir(spark, tables_dir)}/monthly_state", MONTHLY_STATE)
    return C.with_monthly_rating(state).select("imdbId", "date", "rating", "votes")


def clean_titles_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned film entries of the catalogue dump."""
    return C.clean_titles(read_input(spark, tables_dir, "raw_titles"))


def _reconciled_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    titles = C.clean_titles(read_input(spark, tables_dir, "raw_titles"))
    ratings, _ = C.reconcile(monthly_ratings_report(spark, tables_dir), titles)
    return ratings


def activity_threshold_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact 75th-percentile rated-month count over reconciled titles."""
    return C.activity_threshold(C.activity_counts(_reconciled_ratings(spark, tables_dir)))


def approx_activity_threshold_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The activity threshold from an approximate percentile."""
    return C.approx_activity_threshold(C.activity_counts(_reconciled_ratings(spark, tables_dir)))


def most_active_titles_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles passing the activity threshold with their rated months."""
    return C.most_active_titles(_reconciled_ratings(spark, tables_dir))


def quarantined_votes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw votes the curation job rejected, with the reason, as it wrote them."""
    return spark.read.parquet(f"{curated_dir(spark, tables_dir)}/quarantine")


def unlinked_votes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vote-side ids with valid votes but no catalogue link."""
    return AU.unlinked_votes(read_input(spark, tables_dir, "raw_ratings"),
                             read_input(spark, tables_dir, "links"))


def links_without_titles_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links whose catalogue id is missing from the dump or shared."""
    return AU.links_without_titles(read_input(spark, tables_dir, "links"),
                                   read_input(spark, tables_dir, "raw_titles"))


def curation_changes(spark: SparkSession, tables_dir: str,
                     first_new_month: dt.date = dt.date(2015, 1, 1), p: float = 0.75) -> DataFrame:
    """What the votes from ``first_new_month`` on do to the curated titles.

    Both curations start from the monthly sums already written, so the votes aren't scanned again;
    each has its own activity threshold.
    """
    if first_new_month.day != 1:
        raise ValueError("first_new_month must be the first day of a month")
    monthly = monthly_ratings_report(spark, tables_dir)
    titles = clean_titles_report(spark, tables_dir)
    earlier = C.curate_from_monthly(monthly.where(F.col("date") < F.lit(first_new_month)), titles, p)
    later, _ = read_curated(spark, curated_dir(spark, tables_dir, p))
    return C.curation_changes(earlier.ratings, later, titles)


def lazy_curated(spark: SparkSession, tables_dir: str, p: float = 0.75) -> C.Curated:
    """The curation as one lazy plan over ``tables_dir``, without writing."""
    return C.curate(read_input(spark, tables_dir, "raw_ratings"),
                    read_input(spark, tables_dir, "links"),
                    read_input(spark, tables_dir, "raw_titles"), p)


__all__ = [
    "activity_threshold_report",
    "approx_activity_threshold_report",
    "clean_titles_report",
    "curated_dir",
    "curated_monthly_ratings",
    "curated_tables",
    "curated_title_basics",
    "derived_table",
    "curation_audit_table",
    "curation_changes",
    "lazy_curated",
    "links_without_titles_report",
    "unlinked_votes_report",
    "monthly_ratings_report",
    "most_active_titles_report",
    "quarantined_votes_report",
    "run_curation",
]
