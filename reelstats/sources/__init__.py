"""Readers and writers: Parquet tables, landed archives and dumps, checksums."""

from reelstats.sources.delimited import read_catalogue_dump, read_delimited
from reelstats.sources.tables import (
    latest_run,
    new_run_folder,
    publish_run,
    read_curated,
    read_input,
    read_parquet,
    stream_input,
    write_parquet,
)

__all__ = ["latest_run", "new_run_folder", "publish_run", "read_catalogue_dump", "read_curated",
           "read_delimited", "read_input", "read_parquet", "stream_input", "write_parquet"]
