"""Ingestion of landed archives and dumps, built in memory for the test.

All archive contents, votes and checksums below are made up for the test.
"""

import gzip
import hashlib
import io
import os
import zipfile
from datetime import datetime, timezone

import pytest

from reelstats.sources import landed as L
from reelstats.plans import landing_job as LJ


def make_zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members:
            z.writestr(name, text)
    return buf.getvalue()


GOOD_VOTES = ("userId,movieId,rating,timestamp\n"
              "1,10,4.5,946684800\n"
              "2,10,3.0,946684800\n"
              "2,10,3.0,946684800\n"
              "3,11,NA,946684800\n"
              "4,11,4.0\n"
              "5,11,4.0,946684800,extra\n"
              "\n"
              "6,12,2.5,951868800\n")
GOOD_LINKS = "movieId,imdbId,tmdbId\n10,0000100,7\n11,0000101,\n12,0000102,9\n"
DUMP = ("tconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear\t"
        "runtimeMinutes\tgenres\n"
        "tt0000100\tmovie\t\"Quoted\t\"Quoted\t0\t1999\t\\N\t95\tDrama,Comedy\n"
        "tt0000101\tmovie\tPlain\tPlain\t0\t\\N\t\\N\t\\N\tDrama\n"
        "tt0000102\ttvMovie\tThird\tThird\t0\t1998\t\\N\t120\tAction\n"
        "tt0000103\tmovie\tshort line\n")


@pytest.fixture(scope="module")
def landed(spark):
    files = {
        "in/a.zip": make_zip([("d/README.txt", "notes"), ("d/links.csv", GOOD_LINKS),
                              ("d/ratings.csv", GOOD_VOTES)]),
        "in/b.zip": make_zip([("e/ratings.csv", "movieId,userId,rating,timestamp\n1,2,3.0,4\n"),
                              ("e/links.csv", GOOD_LINKS)]),
        "in/c.zip": make_zip([("f/links.csv", GOOD_LINKS)]),
        "in/d.zip": make_zip([("g/ratings.csv", GOOD_VOTES)])[:40],
        "in/title.basics.tsv.gz": gzip.compress(DUMP.encode()),
    }
    when = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = [(p, when, len(c), bytearray(c)) for p, c in files.items()]
    df = spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, "
                                     "content binary")
    return df, files


def test_vote_member(spark, landed):
    df, _ = landed
    votes, quarantine = L.parse_vote_lines(L.landed_lines(df, [L.VOTES]))
    got = sorted(tuple(r) for r in votes.collect())
    assert got == [("in/a.zip", 1, 10, 4.5, 946684800), ("in/a.zip", 2, 10, 3.0, 946684800),
                   ("in/a.zip", 2, 10, 3.0, 946684800), ("in/a.zip", 6, 12, 2.5, 951868800)]
    reasons = sorted(r["reason"] for r in quarantine.collect())
    assert reasons == ["bad_value", "field_count", "field_count"]


def test_rejected_archives(spark, landed):
    df, _ = landed
    lines = L.landed_lines(df, [L.VOTES])
    got = {r["path"]: r["reason"] for r in L.rejected_files(lines).collect()}
    assert got["in/b.zip"] == "bad_header"
    assert got["in/c.zip"] == "missing_member"
    assert got["in/d.zip"].startswith("not_a_zip")
    assert "in/a.zip" not in got


def test_one_pass_reads_every_member(spark, landed):
    df, _ = landed
    lines = L.landed_lines(df, [L.VOTES, L.LINKS, L.DUMP])
    counts = {r["source"]: r["count"] for r in lines.groupBy("source").count().collect()}
    assert set(counts) == {"votes", "links", "dump"}
    votes, _ = L.parse_vote_lines(L.lines_of(lines, "votes"))
    assert votes.count() == 4


def test_link_member(spark, landed):
    df, _ = landed
    links, _ = L.parse_link_lines(L.landed_lines(df, [L.LINKS]))
    got = sorted(tuple(r) for r in links.where("path = 'in/a.zip'").collect())
    assert got == [("in/a.zip", 10, 100, 7), ("in/a.zip", 11, 101, None), ("in/a.zip", 12, 102, 9)]
    assert links.count() == 9


def test_title_dump(spark, landed):
    df, _ = landed
    titles, quarantine = L.parse_title_lines(L.landed_lines(df, [L.DUMP]))
    got = {r["tconst"]: r.asDict() for r in titles.collect()}
    assert got["tt0000100"]["primaryTitle"] == '"Quoted'
    assert got["tt0000101"]["startYear"] is None and got["tt0000101"]["runtimeMinutes"] is None
    assert got["tt0000102"]["runtimeMinutes"] == 120
    assert [r["line"] for r in quarantine.collect()] == ["tt0000103\tmovie\tshort line"]


def test_checksums(spark, landed):
    df, files = landed
    md5 = {p: hashlib.md5(c).hexdigest() for p, c in files.items()}
    manifest = spark.createDataFrame(
        [("in/a.zip", md5["in/a.zip"].upper()), ("in/b.zip", "0" * 32),
         ("in/missing.zip", "1" * 32)], "path string, md5 string")
    got = {r["path"]: (r["md5"], r["expected"], r["ok"])
           for r in L.verify_checksums(df, manifest).collect()}
    assert got["in/a.zip"] == (md5["in/a.zip"], md5["in/a.zip"], True)
    assert got["in/b.zip"][2] is False
    assert got["in/missing.zip"] == (None, "1" * 32, False)
    assert got["in/c.zip"] == (md5["in/c.zip"], None, True)


def test_landed_curation_skips_failed_files(spark, landed, scratch):
    df, files = landed
    manifest = spark.createDataFrame([("in/a.zip", "f" * 32)], "path string, md5 string")
    out = LJ.run_landing(spark, df, manifest, scratch)
    read = spark.read.parquet
    curated = LJ.curate_landed(read(f"{out}/votes"), read(f"{out}/links"), read(f"{out}/dump"),
                               read(f"{out}/checksums"))
    assert curated.ratings.count() == 0
    with pytest.raises(LJ.LandingCheckFailed):
        LJ.run_landing(spark, df, manifest, scratch + "/strict", strict=True)


def test_landed_curation(spark, landed, scratch):
    df, files = landed
    manifest = spark.createDataFrame([], "path string, md5 string")
    out = LJ.run_landing(spark, df, manifest, scratch)
    read = spark.read.parquet
    curated = LJ.curate_landed(read(f"{out}/votes"), read(f"{out}/links"), read(f"{out}/dump"),
                               read(f"{out}/checksums"))
    got = sorted((r["imdbId"], str(r["date"]), r["rating"]) for r in curated.ratings.collect())
    # Title 100: 4.5, 3.0, 3.0 in January 2000 -> floor(35) = 35; title 102: 2.5 in March.
    # Each title has one month, so the threshold is 1 and both stay.
    assert got == [(100, "2000-01-01", 35), (102, "2000-03-01", 25)]
    assert sorted(r["id"] for r in curated.titles.collect()) == [100, 102]


def test_landing_stream_over_a_folder(spark, landed, scratch):
    from reelstats.streaming.landing import run_landing_stream, stream_landing_folder

    _, files = landed
    folder = f"{scratch}/landing"
    for path, content in files.items():
        target = f"{folder}/{path}"
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as f:
            f.write(content)
    stream = stream_landing_folder(spark, folder)
    manifest = spark.createDataFrame([], "path string, md5 string")
    run_landing_stream(spark, stream, manifest, f"{scratch}/out")
    votes = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/out/votes").collect())
    assert votes == [("in/a.zip", 1, 10, 4.5, 946684800), ("in/a.zip", 2, 10, 3.0, 946684800),
                     ("in/a.zip", 2, 10, 3.0, 946684800), ("in/a.zip", 6, 12, 2.5, 951868800)]


def test_generic_member_reader(spark, landed):
    from reelstats.schemas import LINKS

    df, _ = landed
    links = L.read_zip_member(df, "links.csv", LINKS)
    got = sorted(tuple(r) for r in links.where("path = 'in/a.zip'").collect())
    assert got == [("in/a.zip", 10, 100, 7), ("in/a.zip", 11, 101, None), ("in/a.zip", 12, 102, 9)]
    assert links.columns == ["path", "movieId", "imdbId", "tmdbId"]


@pytest.mark.parametrize("size", [1, 7, 1 << 20])
@pytest.mark.parametrize("end", [b"", b"\n", b"\n\n"])
def test_blocks_keep_every_line(monkeypatch, size, end):
    monkeypatch.setattr(L, "BLOCK_BYTES", size)
    # Made-up text with blank lines, carriage returns, other line separators and damaged characters.
    body = "a,b\n\né\r\nx y\x0b\n".encode() + b"\xff\xc3\n\xe2\x82\nlast" + end
    rows = [row for batch in L._lines(io.BytesIO(b"head\n" + body), "p", "m", "head") for row in batch.to_pylist()]
    truth = list(io.TextIOWrapper(io.BytesIO(body), "utf-8", "replace", newline="\n"))
    assert [r["line"] for r in rows] == [line.removesuffix("\n") for line in truth]
    assert [r["line_no"] for r in rows] == list(range(1, len(truth) + 1))
    assert {(r["path"], r["member"], r["error"]) for r in rows} == {("p", "m", None)}
