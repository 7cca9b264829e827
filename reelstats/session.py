"""Session settings and the shared work folder.

Jobs that persist intermediate tables or streaming progress write them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), never to a
machine-local temporary folder, so that lost executors or a restarted
application find them again.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading
import zipfile

from pyspark.sql import SparkSession

# Session-level SQL settings the jobs are tuned for.  They are all runtime
# settings, so they can be applied to a session the caller already owns.
RECOMMENDED_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended runtime settings to an existing session."""
    for key, value in RECOMMENDED_SQL_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "reelstats",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in RECOMMENDED_SQL_CONF.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh folder is created and registered
    as the checkpoint folder, since on one machine a local folder is shared by
    every executor.  On a cluster the setting is required.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    base = tempfile.mkdtemp(prefix="reelstats-")
    spark.sparkContext.setCheckpointDir(base)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


# Runtime setting naming the run whose work folders a job uses; runs with
# different names never see each other's persisted tables or stream progress.
RUN_NAME_CONF = "reelstats.run"

# Version of the on-disk layout of work folders.  Persisted tables and stream
# checkpoints written under another layout are never read.
WORK_LAYOUT = "layout-4"


def work_path(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over given inputs, under the shared folder.

    The same job over the same inputs (within one run name) always lands in
    the same folder, so a rerun after a stop publishes a new complete run
    there, or resumes its stream, instead of starting over elsewhere.
    """
    key = hashlib.sha1("\x00".join(os.path.abspath(p) if "://" not in p else p
                                   for p in inputs).encode()).hexdigest()[:16]
    run = spark.conf.get(RUN_NAME_CONF, "default")
    return f"{shared_dir(spark)}/reelstats/{WORK_LAYOUT}/{run}/{job}/{key}"


_shipped: set[str] = set()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Operators that run Python on executors (landed-file decompression, trend
    solves) call this once per application: the package is zipped on
    the driver and added with ``addPyFile``, as ``--py-files`` would.
    """
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped:
            return
        package = os.path.dirname(os.path.abspath(__file__))
        root = os.path.dirname(package)
        archive = os.path.join(tempfile.mkdtemp(prefix="reelstats-pkg-"), "reelstats.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
            for folder, _, files in os.walk(package):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(folder, name)
                        z.write(full, os.path.relpath(full, root))
        sc.addPyFile(archive)
        _shipped.add(sc.applicationId)
