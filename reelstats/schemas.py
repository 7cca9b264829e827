"""Declared schemas of the raw inputs and the curated tables.

Inputs are always read with these schemas, never inferred, so a changed column
type fails the read instead of silently changing results.
"""

from pyspark.sql import types as T

RAW_RATINGS = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

LINKS = T.StructType([
    T.StructField("movieId", T.LongType()),
    T.StructField("imdbId", T.LongType()),
    T.StructField("tmdbId", T.LongType()),
])

RAW_TITLES = T.StructType([
    T.StructField("tconst", T.StringType()),
    T.StructField("titleType", T.StringType()),
    T.StructField("primaryTitle", T.StringType()),
    T.StructField("originalTitle", T.StringType()),
    T.StructField("isAdult", T.LongType()),
    T.StructField("startYear", T.LongType()),
    T.StructField("endYear", T.LongType()),
    T.StructField("runtimeMinutes", T.LongType()),
    T.StructField("genres", T.StringType()),
])

LANDED_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

FILE_MANIFEST = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("md5", T.StringType()),
])

# Curated monthly ratings: one row per (title, month), rating in tenths of a star.
RATINGS = T.StructType([
    T.StructField("imdbId", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("rating", T.ShortType()),
])

# Curated titles: cleaned catalogue entries that kept at least one monthly rating.
TITLES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("runtimeMinutes", T.LongType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
])

# Running monthly aggregate kept by incremental jobs: exact vote sums in half
# stars, so means stay exact however many batches are merged.
MONTHLY_STATE = T.StructType([
    T.StructField("imdbId", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("halves", T.LongType()),
    T.StructField("votes", T.LongType()),
])

INPUT_SCHEMAS = {
    "raw_ratings": RAW_RATINGS,
    "links": LINKS,
    "raw_titles": RAW_TITLES,
    "landed_files": LANDED_FILES,
    "file_manifest": FILE_MANIFEST,
    "landed_text": LANDED_FILES,
}
