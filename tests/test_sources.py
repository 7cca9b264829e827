"""Delimited readers and the Parquet sink, round-tripped through a fresh folder.

The rows are made up for the test.
"""

import gzip

import pytest
from pyspark.sql import types as T

from reelstats.schemas import RAW_RATINGS
from reelstats.sources import read_catalogue_dump, read_delimited, read_parquet, write_parquet

DUMP = ("tconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear\t"
        "runtimeMinutes\tgenres\n"
        "tt0000100\tmovie\t\"Open quote\t\"Open quote\t0\t1999\t\\N\t95\tDrama,Comedy\n"
        "tt0000101\tmovie\tPlain \tPlain\t0\t\\N\t\\N\t\\N\t\\N\n")


def test_catalogue_dump(spark, scratch):
    path = f"{scratch}/title.basics.tsv.gz"
    with open(path, "wb") as f:
        f.write(gzip.compress(DUMP.encode()))
    rows = {r["tconst"]: r.asDict() for r in read_catalogue_dump(spark, path, 2).collect()}
    assert rows["tt0000100"]["primaryTitle"] == '"Open quote'
    assert rows["tt0000100"]["runtimeMinutes"] == 95
    assert rows["tt0000101"]["primaryTitle"] == "Plain "
    assert rows["tt0000101"]["startYear"] is None and rows["tt0000101"]["genres"] is None


def test_several_null_tokens(spark, scratch):
    path = f"{scratch}/ratings.csv"
    with open(path, "w") as f:
        f.write("userId,movieId,rating,timestamp\n1,2,3.5,100\n1,3,NA,\n2,3,,101\n")
    df = read_delimited(spark, path, RAW_RATINGS, null_values=["NA", ""])
    got = {(r.movieId, r.rating, r.timestamp) for r in df.collect()}
    assert got == {(2, 3.5, 100), (3, None, 101), (3, None, None)}


def test_header_must_match_schema(spark, scratch):
    path = f"{scratch}/ratings.csv"
    with open(path, "w") as f:
        f.write("movieId,userId,rating,timestamp\n1,2,3.5,100\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_delimited(spark, path, RAW_RATINGS).collect()


def test_parquet_round_trip(spark, scratch):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
    df = spark.createDataFrame([(1, "a"), (2, None)], schema)
    write_parquet(df, f"{scratch}/t", row_group_rows=1)
    assert sorted(tuple(r) for r in read_parquet(spark, f"{scratch}/t", schema).collect()) == [
        (1, "a"), (2, None)]
    # An existing folder is never replaced unless the caller asks for it.
    with pytest.raises(Exception, match="(?i)already exists"):
        write_parquet(df, f"{scratch}/t")
