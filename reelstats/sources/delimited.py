"""Delimited text sources: vote CSV drops and tab-separated catalogue dumps.

Files on disk use Spark's CSV reader with a declared schema and a header that must
match it (``enforceSchema`` off), failing fast on malformed rows.  Spark's
``nullValue`` takes a single token, so for several null tokens the columns are
read as text, the tokens turned into nulls, and then cast to the declared
types.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.schemas import RAW_RATINGS, RAW_TITLES
from reelstats.session import ship_package
from reelstats.sources.landed import line_blocks

# The catalogue dump writes missing values as this two-character token.
DUMP_NULL = "\\N"


def read_delimited(spark: SparkSession, paths: str | Sequence[str],
                   schema: T.StructType | None = None, sep: str = ",", quote: str = '"',
                   null_values: str | Sequence[str] | None = None) -> DataFrame:
    """Delimited text with a header to one table.

    ``quote=""`` turns quoting off, so quote characters are ordinary text.
    Without a schema the column types are inferred (only sensible for small
    files); with one, the header must name its columns in order.
    """
    tokens = [null_values] if isinstance(null_values, str) else list(null_values or [])
    reader = (spark.read.option("header", "true").option("sep", sep).option("quote", quote)
              .option("mode", "FAILFAST").option("enforceSchema", "false"))
    if schema is None:
        reader = reader.option("inferSchema", "true")
        if len(tokens) == 1:
            reader = reader.option("nullValue", tokens[0])
        return reader.csv(paths)
    if len(tokens) <= 1:
        if tokens:
            reader = reader.option("nullValue", tokens[0])
        return reader.schema(schema).csv(paths)
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = reader.schema(text_schema).csv(paths)
    return raw.select(*[
        F.when(~F.col(f.name).isin(tokens), F.col(f.name)).cast(f.dataType).alias(f.name)
        for f in schema.fields])


def read_catalogue_dump(spark: SparkSession, paths: str | Sequence[str],
                        partitions: int | None = None) -> DataFrame:
    """Gzipped tab-separated catalogue dump, no quoting, ``\\N`` for null.

    A gzip file cannot be split, so each file is read by one task; the rows are
    then spread over ``partitions`` (by default the session's parallelism).
    """
    df = read_delimited(spark, paths, RAW_TITLES, sep="\t", quote="", null_values=DUMP_NULL)
    n = partitions or spark.sparkContext.defaultParallelism
    return df.repartition(n)


# Null tokens of plain-text files, and how their numbers are written.
VOTE_NULLS = ("", "NA", "NULL")
TITLE_NULLS = ("", DUMP_NULL)
WHOLE = r"^-?[0-9]+\z"
DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


LINES = "path string, header string, first boolean, place struct<block: bigint, row: bigint>, line string"


def landed_text_lines(landed: DataFrame) -> DataFrame:
    """Lines of landed plain-text drops (``.csv``, ``.tsv``), a bounded number of bytes at a time.

    ``landed`` has a file's ``path`` and ``content`` in each row.  Columns: path, header (the first
    line that isn't empty), first (whether this is it), place (rises within a file) and line.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                header, done = None, 0
                for lines in line_blocks(io.BytesIO(content.as_py() or b"")):
                    at = -1
                    if header is None:
                        at, header = next(((k, line) for k, line in enumerate(lines) if line.strip("\r")), (-1, None))
                    number, first = len(lines), np.zeros(len(lines), bool)
                    first[at] = at >= 0
                    yield as_batch(path, header, pa.array(first), np.arange(done, done + number), lines)
                    done += number
                if header is None:
                    yield as_batch(path, None, pa.array([True]), np.zeros(1, np.int64), [None])

    def as_batch(path: str, header: str | None, first: pa.Array, rows: np.ndarray, lines: list) -> pa.RecordBatch:
        place = pa.StructArray.from_arrays([pa.array(np.zeros_like(rows)), pa.array(rows)], ["block", "row"])
        columns = [pa.repeat(pa.scalar(value, pa.string()), len(rows)) for value in (path, header)]
        return pa.RecordBatch.from_arrays([*columns, first, place, pa.array(lines, pa.string())],
                                          names=["path", "header", "first", "place", "line"])

    ship_package(landed.sparkSession)
    return landed.where(F.col("path").rlike(r"[.][ct]sv\z")).select("path", "content").mapInArrow(read, LINES)


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The same from files anywhere under ``folder``; several tasks share a large one.

    Paths are relative to the folder.  The first part of every file is read twice, for its header;
    files without any line don't appear.
    """
    base = folder.rstrip("/") + "/"
    files = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").option("pathGlobFilter", "*.[ct]sv").text(base)
             .select(F.substring_index("_metadata.file_path", base, -1).alias("path"), F.struct(
                 F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row")).alias("place"),
                 F.col("value").alias("line")).where(~F.col("line").isin("", "\r")))
    headers = files.groupBy("path").agg(F.min(F.struct("place", "line")).alias("top"))
    return files.join(headers, "path").select("path", F.col("top.line").alias("header"), (F.col("place") == F.col("top.place")).alias("first"),
                                              "place", "line")


def parse_text_lines(lines: DataFrame) -> DataFrame:
    """Lines of vote drops (``.csv``) and title dumps (``.tsv``), typed and judged.

    The header names the columns in any order.  Vote fields may stand in double quotes; in dumps
    quotes are text.  Columns: path, place, line, reason, then all vote and title columns, null
    where the file has no such column.  ``reason`` is null for an accepted line; a file with other
    columns than expected gives one row without a line.
    """
    votes = F.col("path").endswith(".csv")
    sep = F.when(votes, ",").otherwise("\t")

    def fields(line: F.Column) -> F.Column:
        plain = F.split(line, sep)
        bare = F.transform(plain, lambda f: F.regexp_replace(f, r'^"(.*)"\z', "$1"))
        return F.when(votes, bare).otherwise(plain)

    def names(schema: T.StructType) -> F.Column:
        return F.array(*[F.lit(n) for n in sorted(schema.fieldNames())])

    def whole(column: str) -> F.Column:
        return F.regexp_replace(column, "\r\\z", "")

    expected = F.when(votes, names(RAW_RATINGS)).otherwise(names(RAW_TITLES))
    known = F.coalesce(F.sort_array("header") == expected, F.lit(False))
    split = (lines.select("path", fields(whole("header")).alias("header"), "first", "place", whole("line").alias("line"))
             .withColumn("known", known).where((F.col("first") != F.col("known")) & ((F.col("line") != "") | F.col("first")))
             .withColumn("line", F.when(F.col("known"), F.col("line"))).withColumn("fields", fields(F.col("line"))))

    texts, typed, unfit = [], [], F.lit(False)
    for schema, nulls in ((RAW_RATINGS, VOTE_NULLS), (RAW_TITLES, TITLE_NULLS)):
        for f in schema.fields:
            text = F.get("fields", (F.array_position("header", f.name) - 1).cast("int"))
            texts.append(F.when(~text.isin(*nulls), text).alias(f.name))
            value = F.col(f.name)
            if f.dataType != T.StringType():
                pattern = DECIMAL if f.dataType == T.DoubleType() else WHOLE
                value = F.when(value.rlike(pattern), value.try_cast(f.dataType))
                unfit = unfit | (F.col(f.name).isNotNull() & value.isNull())
            typed.append(value.alias(f.name))
    reason = (F.when(~F.col("known"), "unexpected_columns")
              .when(F.size("fields") != F.size("header"), "field_count")
              .when(unfit, "bad_value"))
    return (split.select("path", "place", "line", "known", "fields", "header", *texts)
            .select("path", "place", "line", reason.alias("reason"), *typed))
