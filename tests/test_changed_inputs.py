"""Inputs that are damaged, replaced, stored in folders or named alike."""

import gzip
import io
import os
import shutil
import zipfile

import pytest
from pyspark.sql import functions as F

from reelstats.plans import curation_job, dashboard, landing_job
from reelstats.sources import landed as L
from reelstats.sources.tables import read_input, stream_input
from reelstats.streaming.merges import monthly_ratings_upsert


def streamed_rows(spark, folder, out):
    (stream_input(spark, folder, "raw_ratings").writeStream.format("parquet").option("path", f"{out}/rows")
     .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    return spark.read.parquet(f"{out}/rows").count()


@pytest.mark.parametrize("scheme", ["", "file://"])
@pytest.mark.parametrize("stored", ["file", "folder"])
def test_streams_read_exactly_the_table(spark, sf001, scratch, scheme, stored):
    votes = read_input(spark, sf001, "raw_ratings").limit(500)
    table, folder = f"{scratch}/in/raw_ratings.parquet", f"{scheme}{scratch}/in"
    os.mkdir(f"{scratch}/in")
    if stored == "folder":
        votes.repartition(3).write.parquet(table)
    else:
        votes.coalesce(1).write.parquet(f"{scratch}/one")
        shutil.copy(next(f"{scratch}/one/{f}" for f in os.listdir(f"{scratch}/one") if f.startswith("part")), table)
    votes.coalesce(1).write.parquet(f"{scratch}/in/raw_ratings_backup.parquet")
    assert streamed_rows(spark, folder, f"{scratch}/out") == 500
    if stored == "folder":  # a new part file is picked up, the old ones aren't read again
        votes.limit(7).write.mode("append").parquet(table)
        assert streamed_rows(spark, folder, f"{scratch}/out") == 507


def damaged_files(lines):
    """Invented vote drops and dumps, whole and with a fault near the end."""
    votes = "\n".join([L.VOTES_HEADER, *(f"{n},{n % 97},3.5,{10 ** 9 + n * 7919}" for n in range(lines))]).encode()
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("drop/ratings.csv", votes)
    good = buffer.getvalue()
    bad = bytearray(good)
    bad[-200] ^= 0xFF
    dump = gzip.compress("\n".join([L.TITLES_HEADER, *(f"tt{n:07}\tmovie\ta\ta\t0\t1999\t\\N\t90\tDrama"
                                                        for n in range(lines))]).encode())
    return {"good.zip": good, "bad.zip": bytes(bad), "good.tsv.gz": dump, "short.tsv.gz": dump[:-100], "other.gz": dump}


@pytest.mark.parametrize("lines", [20_000, 300_000])
def test_damaged_files_give_no_rows(spark, lines):
    files = spark.createDataFrame(list(damaged_files(lines).items()), "path string, content binary")
    read = L.landed_lines(files, [L.VOTES, L.DUMP]).groupBy("path").agg(
        F.count(F.when(F.col("error").isNull(), 1)).alias("rows"), F.count("error").alias("errors"))
    assert {r.path: (r.rows, r.errors) for r in read.collect()} == {
        "good.zip": (lines, 0), "bad.zip": (0, 1), "good.tsv.gz": (lines, 0), "short.tsv.gz": (0, 1)}


def test_a_carriage_return_is_no_part_of_a_number(spark):
    lines = spark.createDataFrame([("a", 1, "1,2,3.5,100\r", None), ("a", 2, "1,2,3.5,100", None)],
                                  "path string, line_no long, line string, error string")
    votes, rejected = L.parse_vote_lines(lines)
    assert votes.count() == 1 and [r.line_no for r in rejected.collect()] == [1]


def test_replaced_votes_change_every_result(spark, sf001, scratch):
    folders = [f"{scratch}/changing", f"{scratch}/fresh"]
    for folder in folders:
        os.mkdir(folder)
        for name in ("links", "raw_titles"):
            shutil.copy(f"{sf001}/{name}.parquet", folder)
    votes = read_input(spark, sf001, "raw_ratings")
    votes.write.parquet(f"{folders[0]}/raw_ratings.parquet")
    queries = (curation_job.curation_audit_table, dashboard.genre_nodes, monthly_ratings_upsert)
    before = [sorted(map(str, query(spark, folders[0]).collect())) for query in queries]
    for folder in folders:
        votes.filter("userId % 3 = 0").write.mode("overwrite").parquet(f"{folder}/raw_ratings.parquet")
    changed, fresh = ([sorted(map(str, query(spark, folder).collect())) for query in queries] for folder in folders)
    assert changed == fresh and all(a != b for a, b in zip(before, changed))


def test_landed_files_alone_can_be_ingested(spark, sf001, scratch):
    shutil.copy(f"{sf001}/landed_files.parquet", scratch)
    for query in (landing_job.ingest_archive_votes, landing_job.ingest_archive_links, landing_job.ingest_title_dump):
        assert query(spark, scratch).count() > 0
