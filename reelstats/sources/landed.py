"""Landed raw files: zip vote drops and gzip catalogue dumps, with checksums.

Landed files arrive as rows of (path, modificationTime, length, content) — the
shape of Spark's ``binaryFile`` source, so a landing folder can be read with
``spark.read.format("binaryFile")`` or streamed with ``readStream``.

Only decompression runs in Python: ``mapInArrow`` opens each archive or dump
inside the executor task that holds it, checks the member header and yields
its lines in bounded Arrow batches.  Splitting fields, typing, validation and
everything after run as Spark expressions.
"""

from __future__ import annotations

import gzip
import io
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.session import ship_package

# Expected header lines of the landed members.
VOTES_HEADER = "userId,movieId,rating,timestamp"
LINKS_HEADER = "movieId,imdbId,tmdbId"
TITLES_HEADER = "\t".join(["tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
                           "startYear", "endYear", "runtimeMinutes", "genres"])
NULL_TOKEN = "\\N"

LINE_FIELDS = pa.schema([
    ("path", pa.string()), ("member", pa.string()), ("line_no", pa.int64()),
    ("line", pa.string()), ("error", pa.string()),
])
LINE_SCHEMA = "path string, member string, line_no bigint, line string, error string"

# Text that is split into lines at a time.
BLOCK_BYTES = 1 << 21

# How the paths of each kind of landed file end.
SUFFIXES = {"zip": ".zip", "gzip": ".tsv.gz"}

# Spark's patterns: \z is the very end, while $ would also match before a last line break.
INTEGER = r"^[+-]?[0-9]+\z"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# What damaged, encrypted or unknown compressed data can raise.
UNREADABLE = (zipfile.BadZipFile, zlib.error, OSError, EOFError, ValueError, RuntimeError)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    cols = list(zip(*rows)) if rows else [[] for _ in LINE_FIELDS]
    return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(cols, LINE_FIELDS)],
                                      schema=LINE_FIELDS)


def line_blocks(stream) -> Iterator[list[str]]:
    """The lines of a binary stream, a bounded number of bytes at a time."""
    while block := stream.read(BLOCK_BYTES):
        block += stream.readline()  # up to the end of its last line
        yield block.removesuffix(b"\n").decode("utf-8", "replace").split("\n")


def _lines(stream, path: str, member: str, header: str) -> Iterator[pa.RecordBatch]:
    """Yield the lines after an exact header in blocks, or one rejection row."""
    first = stream.readline().removesuffix(b"\n").decode("utf-8", "replace")
    if first != header:
        yield _batch([(path, member, 0, first, "bad_header")])
        return
    done = 0
    for lines in line_blocks(stream):
        number = len(lines)
        yield pa.RecordBatch.from_arrays(
            [pa.repeat(path, number), pa.repeat(member, number), pa.array(range(done + 1, done + number + 1), pa.int64()),
             pa.array(lines, pa.string()), pa.nulls(number, pa.string())], schema=LINE_FIELDS)
        done += number


def _check_whole(stream) -> None:
    """Read to the end, so that damage anywhere shows before the first line is used."""
    while stream.read(1 << 20):
        pass


def _zip_member_lines(file: BinaryIO, path: str, member: str,
                      header: str) -> Iterator[pa.RecordBatch]:
    try:
        archive = zipfile.ZipFile(file)
        infos = archive.infolist()
    except UNREADABLE as exc:
        yield _batch([(path, None, None, None, f"not_a_zip: {type(exc).__name__}")])
        return
    chosen = next((i for i in infos if member in i.filename), None)
    if chosen is None:
        yield _batch([(path, None, None, None, "missing_member")])
        return
    try:
        with archive.open(chosen) as stream:
            _check_whole(stream)
    except UNREADABLE as exc:
        yield _batch([(path, chosen.filename, None, None, f"unreadable_member: {type(exc).__name__}")])
        return
    with archive.open(chosen) as stream:
        yield from _lines(stream, path, chosen.filename, header)


def _gzip_lines(file: BinaryIO, path: str, header: str) -> Iterator[pa.RecordBatch]:
    try:
        with gzip.GzipFile(fileobj=file) as stream:
            _check_whole(stream)
    except UNREADABLE as exc:
        yield _batch([(path, None, None, None, f"unreadable_gzip: {type(exc).__name__}")])
        return
    file.seek(0)
    with gzip.GzipFile(fileobj=file) as stream:
        yield from _lines(stream, path, path, header)


@dataclass(frozen=True)
class MemberSpec:
    """Which lines to read from landed files: a name for the output, the file
    kind (``"zip"`` member or whole ``"gzip"`` file), the exact header and, for
    zips, a text the member name must contain."""

    source: str
    kind: str
    header: str
    member: str = ""


VOTES = MemberSpec("votes", "zip", VOTES_HEADER, "ratings.csv")
LINKS = MemberSpec("links", "zip", LINKS_HEADER, "links.csv")
DUMP = MemberSpec("dump", "gzip", TITLES_HEADER)


def member_lines(file: BinaryIO, path: str, spec: MemberSpec) -> Iterator[pa.RecordBatch]:
    """Lines of one member of an open file, with the name of its source."""
    read = (_zip_member_lines(file, path, spec.member, spec.header) if spec.kind == "zip"
            else _gzip_lines(file, path, spec.header))
    for batch in read:
        yield _with_source(batch, spec.source)


def _with_source(batch: pa.RecordBatch, source: str) -> pa.RecordBatch:
    tag = pa.array([source] * batch.num_rows, pa.string())
    return pa.RecordBatch.from_arrays(batch.columns + [tag], schema=LINE_FIELDS.append(
        pa.field("source", pa.string())))


def landed_lines(landed: DataFrame, specs: Sequence[MemberSpec]) -> DataFrame:
    """Lines of landed files in one decompression pass, for several members.

    Columns: path, member, line_no, line, error, source.  A zip is opened once
    and every requested member read from it; a gzip file is decompressed once.
    A file that cannot be read, lacks a member or has another header gives one
    row with ``error`` set for that source; accepted members give one row per
    line after the header.
    """
    specs = list(specs)

    def wanted(path: str) -> list[MemberSpec]:
        return [s for s in specs if path.endswith(SUFFIXES[s.kind])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path")
            contents = batch.column("content")
            for i in range(batch.num_rows):
                path = paths[i].as_py()
                todo = wanted(path)
                if not todo:
                    continue
                content = contents[i].as_py() or b""
                for spec in todo:
                    yield from member_lines(io.BytesIO(content), path, spec)

    suffixes = {SUFFIXES[s.kind] for s in specs}
    cond = None
    for suffix in suffixes:
        c = F.col("path").endswith(suffix)
        cond = c if cond is None else cond | c
    files = landed.where(cond).select("path", "content")
    ship_package(landed.sparkSession)
    return files.mapInArrow(run, LINE_SCHEMA + ", source string")


def lines_of(lines: DataFrame, source: str) -> DataFrame:
    """The lines of one source from ``landed_lines``."""
    return lines.where(F.col("source") == source)


def read_zip_member(landed: DataFrame, member: str, schema: T.StructType,
                    header: str | None = None) -> DataFrame:
    """Rows of one CSV member of every landed zip, typed by ``schema``: path plus its columns.

    The first member whose name contains ``member`` is read; the header must
    be ``header`` (by default the schema's column names joined by commas), or
    the archive gives no rows.  Lines are parsed by Spark's CSV parser;
    fields that do not fit the schema become null.
    """
    header = header if header is not None else ",".join(schema.fieldNames())
    lines = lines_of(landed_lines(landed, [MemberSpec("member", "zip", header, member)]),
                     "member")
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    body = lines.where(F.col("error").isNull() & (F.col("line") != ""))
    return body.select("path", F.from_csv(F.col("line"), ddl).alias("_row")).select(
        "path", "_row.*")


def _field(parts: Column, i: int) -> Column:
    return F.element_at(parts, i + 1)


def _as_long(c: Column) -> Column:
    return F.when(c.rlike(INTEGER), c.try_cast("long"))


def _as_double(c: Column) -> Column:
    return F.when(c.rlike(DECIMAL), c.try_cast("double"))


def parse_vote_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed votes and quarantined lines from vote-member lines.

    A line is accepted when it has exactly four comma-separated fields: three
    integers and a decimal rating.  Returns (votes, quarantine) where votes
    are (path, userId, movieId, rating, timestamp) and quarantine rows are
    (path, line_no, line, reason).
    """
    body = lines.where(F.col("error").isNull() & (F.col("line") != ""))
    parts = F.split(F.col("line"), ",", -1)
    typed = body.select("path", "line_no", "line", F.size(parts).alias("n"),
                        _as_long(_field(parts, 0)).alias("userId"),
                        _as_long(_field(parts, 1)).alias("movieId"),
                        _as_double(_field(parts, 2)).alias("rating"),
                        _as_long(_field(parts, 3)).alias("timestamp"))
    ok = ((F.col("n") == 4) & F.col("userId").isNotNull() & F.col("movieId").isNotNull()
          & F.col("rating").isNotNull() & F.col("timestamp").isNotNull())
    votes = typed.where(ok).select("path", "userId", "movieId", "rating", "timestamp")
    reason = F.when(F.col("n") != 4, F.lit("field_count")).otherwise(F.lit("bad_value"))
    quarantine = typed.where(~ok).select("path", "line_no", "line", reason.alias("reason"))
    return votes, quarantine


def parse_link_lines(lines: DataFrame, numbered: bool = False) -> tuple[DataFrame, DataFrame]:
    """Typed links (path, movieId, imdbId, tmdbId) and quarantined lines.

    Ids may carry leading zeros; an empty third field is a null tmdbId.  With
    ``numbered``, links also carry their ``line_no``.
    """
    body = lines.where(F.col("error").isNull() & (F.col("line") != ""))
    parts = F.split(F.col("line"), ",", -1)
    tmdb = _field(parts, 2)
    typed = body.select("path", "line_no", "line", F.size(parts).alias("n"),
                        _as_long(_field(parts, 0)).alias("movieId"),
                        _as_long(_field(parts, 1)).alias("imdbId"),
                        tmdb.alias("_tmdb"), _as_long(tmdb).alias("tmdbId"))
    ok = ((F.col("n") == 3) & F.col("movieId").isNotNull() & F.col("imdbId").isNotNull()
          & ((F.col("_tmdb") == "") | F.col("tmdbId").isNotNull()))
    place = ["path", "line_no"] if numbered else ["path"]
    links = typed.where(ok).select(*place, "movieId", "imdbId", "tmdbId")
    reason = F.when(F.col("n") != 3, F.lit("field_count")).otherwise(F.lit("bad_value"))
    quarantine = typed.where(~ok).select("path", "line_no", "line", reason.alias("reason"))
    return links, quarantine


TITLE_COLUMNS: Sequence[tuple[str, str]] = (
    ("tconst", "string"), ("titleType", "string"), ("primaryTitle", "string"),
    ("originalTitle", "string"), ("isAdult", "long"), ("startYear", "long"),
    ("endYear", "long"), ("runtimeMinutes", "long"), ("genres", "string"),
)


def parse_title_lines(lines: DataFrame, numbered: bool = False) -> tuple[DataFrame, DataFrame]:
    """Typed catalogue rows (path plus the nine dump columns) and quarantined lines.

    Fields split on tabs; quotes are ordinary text and the exact field ``\\N``
    is null.  Lines without exactly nine fields go to the quarantine.  With
    ``numbered``, rows also carry their ``line_no``.
    """
    body = lines.where(F.col("error").isNull() & (F.col("line") != ""))
    parts = F.split(F.col("line"), "\t", -1)
    cols = []
    for i, (name, kind) in enumerate(TITLE_COLUMNS):
        raw = _field(parts, i)
        value = F.when(raw != F.lit(NULL_TOKEN), raw)
        if kind == "long":
            value = _as_long(value)
        cols.append(value.alias(name))
    typed = body.select("path", "line_no", "line", F.size(parts).alias("n"), *cols)
    ok = F.col("n") == len(TITLE_COLUMNS)
    place = ["path", "line_no"] if numbered else ["path"]
    titles = typed.where(ok).select(*place, *[name for name, _ in TITLE_COLUMNS])
    quarantine = typed.where(~ok).select("path", "line_no", "line",
                                         F.lit("field_count").alias("reason"))
    return titles, quarantine


def rejected_files(lines: DataFrame) -> DataFrame:
    """Files (or members) rejected whole, with the reason: (path, member, reason)."""
    return lines.where(F.col("error").isNotNull()).select("path", "member",
                                                          F.col("error").alias("reason"))


def verify_checksums(landed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Landed files against the expected checksums: (path, md5, expected, ok).

    Hex digits compare case-insensitively.  A landed file with no expected
    value passes; a listed file that never landed fails.
    """
    return compare_checksums(landed.select("path", F.md5("content").alias("md5")), manifest)


def compare_checksums(actual: DataFrame, manifest: DataFrame) -> DataFrame:
    """The same from the checksums (path, md5) of the landed files."""
    expected = manifest.select("path", F.lower("md5").alias("expected"))
    both = actual.join(expected, "path", "full_outer")
    ok = F.col("md5").isNotNull() & (F.col("expected").isNull()
                                     | (F.col("expected") == F.col("md5")))
    return both.select("path", "md5", "expected", F.coalesce(ok, F.lit(False)).alias("ok"))
