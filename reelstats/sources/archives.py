"""Landed archives read from where they lie, as a Spark data source.

Every wanted member of an archive is a partition of its own, opened by the task that reads it and
decompressed a block at a time, so archives and members may be of any size.  Rows are those of
``landed_lines``: path, member, line_no, line, error and source.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from reelstats.session import ship_package
from reelstats.sources.landed import DUMP, LINE_SCHEMA, LINKS, SUFFIXES, VOTES, MemberSpec, member_lines

SOURCES = {spec.source: spec for spec in (VOTES, LINKS, DUMP)}


class Member(InputPartition):
    """A wanted member of the file at ``place``, which the manifest knows as ``path``."""

    def __init__(self, place: str, path: str, spec: MemberSpec):
        self.place, self.path, self.spec = place, path, spec


class ArchiveReader(DataSourceReader):
    def __init__(self, folder: str, sources: list[str]):
        self.folder, self.sources = folder, sources

    def partitions(self) -> list[Member]:
        """Names only; no archive is opened here."""
        store, base = fs.FileSystem.from_uri(self.folder)
        found = store.get_file_info(fs.FileSelector(base, recursive=True))
        return [Member(f.path, f.path.removeprefix(base).strip("/"), SOURCES[source]) for f in found if f.is_file
                for source in self.sources if f.path.endswith(SUFFIXES[SOURCES[source].kind])]

    def read(self, partition: Member) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.folder)
        with store.open_input_file(partition.place) as file:
            yield from member_lines(file, partition.path, partition.spec)


class Archives(DataSource):
    """``spark.read.format("landed_archives")`` with the folder as path, and ``sources`` such as "votes,links"."""

    @classmethod
    def name(cls) -> str:
        return "landed_archives"

    def schema(self) -> str:
        return f"{LINE_SCHEMA}, source string"

    def reader(self, schema) -> DataSourceReader:
        return ArchiveReader(self.options["path"], self.options.get("sources", "votes,links,dump").split(","))


def read_archives(spark: SparkSession, folder: str, sources: str = "votes,links,dump") -> DataFrame:
    """Lines of all archives and dumps anywhere under ``folder``, given as a URI or an absolute path."""
    ship_package(spark)
    spark.dataSource.register(Archives)
    return spark.read.format("landed_archives").option("sources", sources).load(folder)


def file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """(path, md5) of all files under ``folder``, read a block at a time."""
    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        for frame in frames:
            sums = []
            for path in frame["path"]:
                with store.open_input_file(f"{base}/{path}") as file:
                    sums.append(hashlib.file_digest(file, "md5").hexdigest())
            yield frame.assign(md5=sums)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return (files.select(F.substring_index("path", folder.rstrip("/") + "/", -1).alias("path"))
            .repartition(spark.sparkContext.defaultParallelism).mapInPandas(digest, "path string, md5 string"))
