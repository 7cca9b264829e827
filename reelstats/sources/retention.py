"""Removing published runs that a newer one has replaced, while readers may still hold some.

A reader takes a lease before it opens the latest run and gives it back afterwards.  A clean-up
first withdraws the runs that were replaced, then looks for leases, and deletes what nobody holds.
A reader whose run was withdrawn before its lease was seen simply takes the next one, so neither
can miss the other.  The latest run is never touched; a clean-up that stops halfway is completed by
the next one.

Only runs that this application made itself are deleted; ``replaced_runs`` names the others.
"""

from __future__ import annotations

import contextlib
import time
import uuid
from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.sources.tables import RUN_LOG, latest_run, made_here

LEASES = "reader string, folder string, until double"
WITHDRAWN = "folder string"


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _add(spark: SparkSession, path: str, schema: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


@contextlib.contextmanager
def open_latest(spark: SparkSession, root: str, hours: float = 24) -> Iterator[str]:
    """The latest run under ``root``, which no clean-up removes until the block ends or ``hours`` have passed."""
    reader = uuid.uuid4().hex
    while True:
        folder = latest_run(spark, root)
        if folder is None:
            raise FileNotFoundError(f"nothing is published under {root}")
        _add(spark, f"{root}/_leases", LEASES, [(reader, folder, time.time() + 3600 * hours)])
        if _read(spark, f"{root}/_withdrawn", WITHDRAWN).where(F.col("folder") == folder).isEmpty():
            break
    try:
        yield folder
    finally:
        _add(spark, f"{root}/_leases", LEASES, [(reader, folder, 0.0)])


def held_runs(spark: SparkSession, root: str) -> DataFrame:
    """(folder) of all runs that a reader holds."""
    leases = _read(spark, f"{root}/_leases", LEASES).groupBy("reader", "folder").agg(
        F.min("until").alias("until"))  # giving a lease back ends it at time 0
    return leases.where(F.col("until") > time.time()).select("folder").distinct()


def replaced_runs(spark: SparkSession, root: str) -> DataFrame:
    """(folder) of all published runs but the latest."""
    runs = _read(spark, f"{root}/_runs", RUN_LOG)
    return runs.where(F.col("folder") != (latest_run(spark, root) or "")).select("folder").distinct()


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this application has made, on whatever file system it is."""
    if not made_here(folder):
        raise ValueError(f"{folder} wasn't made by this application")
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def remove_replaced_runs(spark: SparkSession, root: str) -> list[str]:
    """Delete the replaced runs that nobody reads; returns those that it removed.

    Their number is that of the runs since the application started, so the list is short.
    """
    candidates = [r.folder for r in replaced_runs(spark, root).collect() if made_here(r.folder)]
    if not candidates:
        return []
    _add(spark, f"{root}/_withdrawn", WITHDRAWN, [(folder,) for folder in candidates])
    held = {r.folder for r in held_runs(spark, root).collect()}
    free = [folder for folder in candidates if folder not in held]
    for folder in free:
        remove_folder(spark, folder)
    return free
