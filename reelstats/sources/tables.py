"""Parquet sources and sinks of the workload's tables."""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.types import StructType

from reelstats.schemas import INPUT_SCHEMAS, RATINGS, TITLES


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw input table ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet table, with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_curated(spark: SparkSession, curated_dir: str) -> tuple[DataFrame, DataFrame]:
    """The curated (ratings, titles) tables written by the curation job."""
    base = curated_dir.rstrip("/")
    return (read_parquet(spark, f"{base}/ratings", RATINGS),
            read_parquet(spark, f"{base}/titles", TITLES))


def write_parquet(df: DataFrame, path: str, row_group_rows: int = 1_000_000,
                  statistics: bool = True, mode: str = "errorifexists") -> str:
    """Write a zstd Parquet table to a new folder ``path``.

    Jobs write every output into a fresh folder and publish it (see
    ``publish_run``), so by default an existing folder is an error rather than
    something to delete.  ``row_group_rows`` caps the rows per row group;
    column statistics stay on so that later scans can skip row groups.
    """
    (df.write.mode(mode)
       .option("compression", "zstd")
       .option("parquet.block.row.count.limit", str(row_group_rows))
       .option("parquet.column.statistics.enabled", "true" if statistics else "false")
       .parquet(path))
    return path


def stream_input(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the table ``<folder>/<name>.parquet`` as an unbounded stream.

    Exactly what ``read_input`` reads is streamed, be it one file or a folder of
    part files; new part files in the folder are picked up.  Each file is read
    once.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # File streams take a single file only through a pattern; this one matches the name alone.
    return reader.parquet(f"{folder.rstrip('/')}/[{name[0]}]{name[1:]}.parquet")


def input_files(spark: SparkSession, folder: str, names: Sequence[str]) -> DataFrame:
    """path, length and modificationTime of all files of the named raw inputs."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .load([f"{folder.rstrip('/')}/{name}.parquet" for name in names]).select("path", "length", "modificationTime"))


def inputs_stamp(spark: SparkSession, folder: str, names: Sequence[str]) -> str:
    """A text that changes whenever files of the named raw inputs are replaced, added or removed.

    Only names, sizes and times of the files are looked at, not their content.
    """
    files = input_files(spark, folder, names)
    row = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{row[0]}-{row[1]}"


RUN_LOG = T.StructType([
    T.StructField("folder", T.StringType()),
    T.StructField("published", T.LongType()),
])


def fresh_name() -> str:
    """A new folder name that sorts by creation time and never repeats."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


_made: set[str] = set()


def new_run_folder(root: str) -> str:
    """A fresh folder for one run of a job writing under ``root``."""
    folder = f"{root.rstrip('/')}/runs/{fresh_name()}"
    _made.add(folder)
    return folder


def made_here(folder: str) -> bool:
    """Whether this application has made the run folder itself."""
    return folder in _made


def publish_run(spark: SparkSession, root: str, folder: str) -> str:
    """Publish a completed run: append it to ``root``'s run log.

    Readers always take the latest published run, so all tables of one run
    become visible together and a stopped run is never read.
    """
    entry = spark.createDataFrame([(folder, time.time_ns())], RUN_LOG)
    entry.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/_runs")
    return folder


def latest_run(spark: SparkSession, root: str) -> str | None:
    """Folder of the latest published run under ``root``, or None."""
    try:
        runs = spark.read.schema(RUN_LOG).parquet(f"{root.rstrip('/')}/_runs")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = runs.agg(F.max(F.struct("published", "folder")).alias("r")).first()["r"]
    return row["folder"] if row else None


def resumable_run(spark: SparkSession, root: str, folder: str, growing: Sequence[str], fixed: Sequence[str]) -> str:
    """The latest run under ``root`` if it may go on with the inputs in ``folder``, else a new one.

    The ``growing`` inputs may have new files, but those that the run knows must be unchanged.
    The ``fixed`` inputs must be as they were.
    """
    now, still = input_files(spark, folder, growing), input_files(spark, folder, fixed)
    run = latest_run(spark, root)
    if run:
        known = spark.read.parquet(f"{run}/inputs")
        changed = (known.join(now.unionByName(still), known.columns, "left_anti")
                   .unionByName(still.join(known, known.columns, "left_anti")))
        if changed.isEmpty():
            now.join(known, known.columns, "left_anti").write.mode("append").parquet(f"{run}/inputs")
            return run
    run = new_run_folder(root)
    now.unionByName(still).write.parquet(f"{run}/inputs")
    return publish_run(spark, root, run)
