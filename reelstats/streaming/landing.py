"""Landed files checked and ingested as a stream, each once.

The input is any stream of (path, modificationTime, length, content) rows, such as
``stream_landing_folder``.  Every output is written by Spark's own file sink, which neither loses
nor repeats rows across restarts:

* ``verdicts``: the checksum verdict of every file, with the content of failed ones,
* ``lines``: the lines of the vote members of archives that passed,
* ``votes``: accepted votes, and ``rejected``: bad lines and unusable archives, with the reason.

The last two read ``lines`` as a stream, so an archive is opened once for its votes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.schemas import LANDED_FILES
from reelstats.session import work_path
from reelstats.sources import landed as L
from reelstats.sources.tables import read_input, resumable_run, stream_input


def run_landing_stream(spark: SparkSession, files: DataFrame, manifest: DataFrame, out_dir: str) -> None:
    """Check and ingest what the stream ``files`` has to offer into the tables of ``out_dir``."""
    def write(**tables: DataFrame) -> None:
        queries = [rows.writeStream.format("parquet").option("path", f"{out_dir}/{name}")
                   .option("checkpointLocation", f"{out_dir}/progress/{name}").trigger(availableNow=True).start()
                   for name, rows in tables.items()]
        for query in queries:
            query.awaitTermination()

    expected = manifest.select("path", F.lower("md5").alias("expected"))
    checked = (files.select("path", "content", F.md5("content").alias("md5")).join(expected, "path", "left")
               .withColumn("ok", F.coalesce(F.col("expected") == F.col("md5"), F.lit(True))))
    write(verdicts=checked.select("path", "md5", "expected", "ok", F.when(~F.col("ok"), F.col("content")).alias("content")),
          lines=L.landed_lines(checked.where("ok"), [L.VOTES]))
    lines = spark.readStream.schema(f"{L.LINE_SCHEMA}, source string").parquet(f"{out_dir}/lines")
    votes, bad = L.parse_vote_lines(lines)
    unusable = L.rejected_files(lines).select("path", F.lit(None).cast("long").alias("line_no"), F.col("member").alias("line"), "reason")
    write(votes=votes, rejected=bad.unionByName(unusable))


def stream_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Files appearing anywhere under ``folder``, as a stream of landed-file rows.

    Paths are made relative to ``folder`` so they match the manifest.
    """
    base = folder.rstrip("/")
    files = (spark.readStream.format("binaryFile").schema(LANDED_FILES)
             .option("recursiveFileLookup", "true").load(base))
    return files.withColumn("path", F.substring_index(F.col("path"), base + "/", -1))


def stream_landing_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes of the landed archives that passed their check, ingested as a stream.

    A new stream starts if files that were read have been replaced or removed, or the manifest changed.
    """
    run = resumable_run(spark, work_path(spark, "landing-stream", tables_dir), tables_dir, ["landed_files"], ["file_manifest"])
    run_landing_stream(spark, stream_input(spark, tables_dir, "landed_files"),
                       read_input(spark, tables_dir, "file_manifest"), run)
    return spark.read.parquet(f"{run}/votes")
