"""Landing job: verify landed files, ingest drops and dumps, curate them.

``run_landing`` checks every landed file against the checksum manifest first,
records the verdicts, then ingests vote and link members of the zip drops and
the gzip catalogue dumps into typed Parquet tables, quarantining bad lines and
recording rejected files with their reason.  ``curate_landed`` then runs the
curation rules over the ingested rows of files that passed their check: a
failed file never reaches the curated tables.

All members are read in one decompression pass, persisted while its nine
outputs are written, so the Python pass over a file runs once; lost blocks are
recomputed from the landed files.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import curation as C
from reelstats.plans.curation_job import run_curation
from reelstats.session import work_path
from reelstats.sources import landed as L
from reelstats.sources.delimited import landed_text_lines, parse_text_lines
from reelstats.sources.tables import (
    inputs_stamp,
    latest_run,
    new_run_folder,
    publish_run,
    read_curated,
    read_input,
    write_parquet,
)

_done: dict[tuple[str, ...], str] = {}
_lock = threading.RLock()


class LandingCheckFailed(RuntimeError):
    """Raised in strict mode when a landed file fails its checksum."""


def _write_parsed(lines: DataFrame, parse, out_dir: str, name: str) -> None:
    rows, quarantine = parse(lines)
    write_parquet(rows, f"{out_dir}/{name}")
    write_parquet(quarantine, f"{out_dir}/{name}_quarantine")
    write_parquet(L.rejected_files(lines).withColumn("source", F.lit(name)),
                  f"{out_dir}/{name}_rejected")


def run_landing(spark: SparkSession, landed: DataFrame, manifest: DataFrame, out_dir: str,
                strict: bool = False) -> str:
    """Verify and ingest landed files into a new folder ``out_dir``.

    Writes ``checksums`` (one verdict per path), ``votes``, ``links`` and
    ``dump`` (typed rows with the source path), a ``*_quarantine`` table of
    rejected lines and a ``*_rejected`` table of rejected files for each.
    With ``strict``, any landed file failing its check stops the job before
    ingestion.
    """
    checks = L.verify_checksums(landed, manifest)
    write_parquet(checks.coalesce(1), f"{out_dir}/checksums")
    if strict:
        failed = (spark.read.parquet(f"{out_dir}/checksums")
                  .where(F.col("md5").isNotNull() & ~F.col("ok")).count())
        if failed:
            raise LandingCheckFailed(f"{failed} landed file(s) failed their checksum")
    return ingest_landed(landed, out_dir)


def ingest_landed(landed: DataFrame, out_dir: str) -> str:
    """Write the typed rows, rejected lines and rejected files of ``landed`` under ``out_dir``."""
    lines = L.landed_lines(landed, [L.VOTES, L.LINKS, L.DUMP]).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        _write_parsed(L.lines_of(lines, "votes"), L.parse_vote_lines, out_dir, "votes")
        _write_parsed(L.lines_of(lines, "links"), L.parse_link_lines, out_dir, "links")
        _write_parsed(L.lines_of(lines, "dump"), L.parse_title_lines, out_dir, "dump")
    finally:
        lines.unpersist()
    return out_dir


def curate_landed(votes: DataFrame, links: DataFrame, dump: DataFrame, checks: DataFrame,
                  p: float = 0.75) -> C.Curated:
    """Curation rules over ingested rows of files that passed their checksum.

    A vote maps to a catalogue id through the links of its own archive.  Votes
    are reduced per (archive, vote-side id, month) before that join, so a very
    popular id costs one row per month and task.  A catalogue row present in
    several dumps counts once when the rows agree.
    """
    passed = checks.where(F.col("ok")).select("path")
    votes = votes.join(passed, "path", "left_semi")
    links = links.join(passed, "path", "left_semi").select("path", "movieId", "imdbId").distinct()
    dump = dump.join(passed, "path", "left_semi").drop("path").distinct()
    per_archive = C.vote_month_sums(votes, ("path", "movieId"))
    monthly = (per_archive.join(links, ["path", "movieId"])
               .groupBy("imdbId", "date")
               .agg(F.sum("halves").alias("halves"), F.sum("votes").alias("votes")))
    return C.curate_from_monthly(C.with_monthly_rating(monthly), C.clean_titles(dump), p)


def _once(spark: SparkSession, job: str, tables_dir: str, names: Sequence[str],
          run_job: Callable[[str], object]) -> str:
    """Folder of ``job`` over the current files of its inputs, running it if they are new."""
    root = work_path(spark, job, tables_dir)
    key = (spark.sparkContext.applicationId, root, inputs_stamp(spark, tables_dir, names))
    with _lock:
        if key not in _done:
            run = new_run_folder(root)
            run_job(run)
            _done[key] = publish_run(spark, root, run)
        return _done[key]


def ingested_dir(spark: SparkSession, tables_dir: str) -> str:
    """Folder with the typed rows of all landed files, whatever their checksums say."""
    return _once(spark, "ingested", tables_dir, ["landed_files"],
                 lambda run: ingest_landed(read_input(spark, tables_dir, "landed_files"), run))


def run_landed_curation(spark: SparkSession, tables_dir: str, p: float = 0.75) -> str:
    """Curate the landed files of ``tables_dir`` that pass their checksum; returns the run folder.

    Runs once per application, and again whenever the inputs' files change.
    """
    rows = ingested_dir(spark, tables_dir)

    def curate(run: str) -> None:
        checks = L.verify_checksums(read_input(spark, tables_dir, "landed_files"),
                                    read_input(spark, tables_dir, "file_manifest"))
        read = spark.read.parquet
        write_parquet(checks, f"{run}/checksums")
        curated = curate_landed(read(f"{rows}/votes"), read(f"{rows}/links"), read(f"{rows}/dump"),
                                read(f"{run}/checksums"), p)
        write_parquet(curated.ratings.select("imdbId", "date", "rating"), f"{run}/curated/ratings")
        write_parquet(curated.titles, f"{run}/curated/titles")

    return _once(spark, f"landing-p{p}", tables_dir, ["landed_files", "file_manifest"], curate)


# Entry points taking (spark, tables_dir) -------------------------------------

def ingest_archive_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed vote rows of every landed zip drop."""
    return spark.read.parquet(f"{ingested_dir(spark, tables_dir)}/votes")


def ingest_archive_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed link rows of every landed zip drop."""
    return spark.read.parquet(f"{ingested_dir(spark, tables_dir)}/links")


def ingest_title_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed catalogue rows of every landed gzip dump."""
    return spark.read.parquet(f"{ingested_dir(spark, tables_dir)}/dump")


def verify_landed_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksum verdict of every landed or listed file."""
    return L.verify_checksums(read_input(spark, tables_dir, "landed_files"),
                              read_input(spark, tables_dir, "file_manifest"))


def curate_landed_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated monthly ratings built from the landed drops and dumps."""
    ratings, _ = read_curated(spark, f"{run_landed_curation(spark, tables_dir)}/curated")
    return ratings


def delimited_drop_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every landed plain-text vote drop and title dump.

    The files are parsed once; ``text_rejected`` of the run holds the lines and files left out,
    with path and reason.
    """
    def ingest(run: str) -> None:
        parsed = parse_text_lines(landed_text_lines(read_input(spark, tables_dir, "landed_text")))
        write_parquet(parsed, f"{run}/text_lines")
        rejected = spark.read.parquet(f"{run}/text_lines").where(F.col("reason").isNotNull())
        write_parquet(rejected.select("path", "line", "reason"), f"{run}/text_rejected")

    run = _once(spark, "text-drops", tables_dir, ["landed_text"], ingest)
    lines = spark.read.parquet(f"{run}/text_lines")
    return lines.where(F.col("reason").isNull()).drop("place", "line", "reason")


def refresh_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all landed catalogue dumps to the stored catalogue; returns the changed film entries.

    The refreshed catalogue is written as table ``raw_titles.parquet`` of the job's latest run.
    """
    stored = read_input(spark, tables_dir, "raw_titles")

    def refresh(run: str) -> None:
        landed = read_input(spark, tables_dir, "landed_files")
        entries, _ = L.parse_title_lines(L.landed_lines(landed, [L.DUMP]), numbered=True)
        dated = entries.withColumnRenamed("line_no", "place").join(landed.select("path", "modificationTime"), "path")
        write_parquet(C.refreshed_by_key(stored, dated, "tconst"), f"{run}/raw_titles.parquet")

    run = _once(spark, "catalogue", tables_dir, ["raw_titles", "landed_files"], refresh)
    return C.catalogue_changes(C.clean_titles(stored),
                               C.clean_titles(read_input(spark, run, "raw_titles")))


def run_refresh(spark: SparkSession, stored_dir: str, landing_dir: str, out_dir: str, p: float = 0.75) -> str:
    """Bring stored votes, links and catalogue up to date with all landed files, then curate them.

    ``stored_dir`` has the three tables, ``landing_dir`` the landed files and their manifest.  The
    new run under ``out_dir`` holds the three refreshed tables, so it can be the next refresh's
    ``stored_dir``; ``applied.parquet`` lists the files that are in them, which aren't applied
    again.  ``rejected`` has the lines and files left out; the curation is published in ``curated``.
    """
    run = new_run_folder(out_dir)
    files, texts = (read_input(spark, landing_dir, name) for name in ("landed_files", "landed_text"))
    checks = L.verify_checksums(files, read_input(spark, landing_dir, "file_manifest"))
    write_parquet(checks, f"{run}/checksums")
    failed = spark.read.parquet(f"{run}/checksums").where("NOT ok AND md5 IS NOT NULL").select("path")
    applied = read_applied(spark, stored_dir)
    fresh = lambda landed: landed.join(failed.unionByName(applied), "path", "left_anti")
    files, texts = fresh(files), fresh(texts)
    dates = files.select("path", "modificationTime").unionByName(texts.select("path", "modificationTime"))

    write_parquet(L.landed_lines(files, [L.VOTES, L.LINKS, L.DUMP]), f"{run}/lines")
    lines = spark.read.parquet(f"{run}/lines")
    votes, bad_votes = L.parse_vote_lines(L.lines_of(lines, "votes"))
    entries, bad_entries = L.parse_title_lines(L.lines_of(lines, "dump"), numbered=True)
    is_links = F.col("path").endswith("links.csv")
    write_parquet(parse_text_lines(landed_text_lines(texts.where(~is_links))), f"{run}/text_lines")
    typed = spark.read.parquet(f"{run}/text_lines")
    accepted = typed.where("reason IS NULL")
    link_lines = landed_text_lines(texts.where(is_links))
    error = F.when(~F.col("header").eqNullSafe(F.lit(L.LINKS_HEADER)), "bad_header")
    plain_links = link_lines.where("first = (header IS DISTINCT FROM '%s')" % L.LINKS_HEADER).select(
        "path", F.lit(None).cast("string").alias("member"), F.col("place.row").alias("line_no"), "line", error.alias("error"))
    all_links = L.lines_of(lines, "links").drop("source").unionByName(plain_links)
    links, bad_links = L.parse_link_lines(all_links, numbered=True)

    def refresh(name: str, landed: DataFrame, key: str) -> None:
        stored = read_input(spark, stored_dir, name)
        write_parquet(C.refreshed_by_key(stored, landed.join(dates, "path"), key), f"{run}/{name}.parquet")

    stored_votes = read_input(spark, stored_dir, "raw_ratings")
    text_votes = accepted.where(F.col("path").endswith(".csv"))
    write_parquet(stored_votes.unionByName(votes.select(*stored_votes.columns)).unionByName(text_votes.select(*stored_votes.columns)),
                  f"{run}/raw_ratings.parquet")
    refresh("links", links.withColumnRenamed("line_no", "place"), "movieId")
    columns = [name for name, _ in L.TITLE_COLUMNS]
    text_entries = accepted.where(F.col("path").endswith(".tsv")).select("path", F.col("place.row").alias("place"), *columns)
    refresh("raw_titles", entries.withColumnRenamed("line_no", "place").unionByName(text_entries), "tconst")

    rejected = [bad.select("path", "line", "reason") for bad in (bad_votes, bad_entries, bad_links, typed.where("reason IS NOT NULL"))]
    rejected += [L.rejected_files(df).select("path", F.lit(None).cast("string").alias("line"), "reason") for df in (lines, plain_links)]
    rejected.append(failed.select("path", F.lit(None).cast("string").alias("line"), F.lit("checksum").alias("reason")))
    write_parquet(reduce(DataFrame.unionByName, rejected), f"{run}/rejected")
    write_parquet(applied.unionByName(dates.select("path")).distinct(), f"{run}/applied.parquet")
    run_curation(spark, run, f"{run}/curated", p)
    return publish_run(spark, out_dir, run)


def read_applied(spark: SparkSession, stored_dir: str) -> DataFrame:
    """(path) of the landed files that the tables in ``stored_dir`` already hold."""
    try:
        return spark.read.schema("path string").parquet(f"{stored_dir}/applied.parquet")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "path string")


def refresh_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated monthly ratings after everything that landed was added to the stored tables."""
    run = run_refresh(spark, tables_dir, tables_dir, work_path(spark, "refresh", tables_dir))
    return read_curated(spark, latest_run(spark, f"{run}/curated"))[0]
