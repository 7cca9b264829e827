"""Reports of changed tables, plain-text drops, selection trends and joint publication."""

import datetime as dt
import gzip
import io
import os
import re
import shutil
import zipfile

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import duckdb_rows, normalise
from reelstats.operators import curation as C
from reelstats.plans import curation_job, dashboard, landing_job, publication
from reelstats.plans.curation_sql import CLEAN_TITLES_SQL, CURATED_MONTHLY_RATINGS_SQL
from reelstats.schemas import RAW_RATINGS, RAW_TITLES
from reelstats.sources.delimited import landed_text_lines, parse_text_lines, read_text_lines
from reelstats.sources.landed import LINKS_HEADER, TITLES_HEADER, VOTES_HEADER
from reelstats.sources.tables import INPUT_SCHEMAS, latest_run, read_curated, read_input


def curated(folder):
    kept = {}
    for title, date, rating in duckdb_rows(CURATED_MONTHLY_RATINGS_SQL, folder)[1]:
        kept.setdefault(title, {})[date] = rating
    return kept


def test_changes_equal_two_separate_curations(spark, sf001, scratch):
    for name in ("links", "raw_titles", "landed_files", "file_manifest"):
        shutil.copy(f"{sf001}/{name}.parquet", scratch)
    cut = int(dt.datetime(2015, 1, 1, tzinfo=dt.timezone.utc).timestamp())
    duckdb.sql(f"""COPY (SELECT * FROM '{sf001}/raw_ratings.parquet' WHERE "timestamp" < {cut})
                   TO '{scratch}/raw_ratings.parquet'""")
    before, after = curated(scratch), curated(sf001)
    names = {r[0]: r[1] for r in duckdb_rows(CLEAN_TITLES_SQL, sf001)[1]}
    expected = {}
    for i in before.keys() | after.keys():
        b, a = before.get(i, {}), after.get(i, {})
        if a != b:
            expected[i] = (names[i], "entered" if not b else "changed" if a else "left", len(b), len(a),
                           *[sum(s.values()) / len(s) / 10 if s else None for s in (b, a)])
    got = {r[0]: tuple(r[1:]) for r in curation_job.curation_changes(spark, sf001).collect()}
    assert len(got) > 0 and got.keys() == expected.keys()
    for i in got:
        assert got[i][:4] == expected[i][:4]
        assert got[i][4:] == pytest.approx(expected[i][4:])


def test_equal_curations_have_no_changes(spark, sf001):
    ratings, titles = curation_job.curated_tables(spark, sf001)
    assert C.curation_changes(ratings, ratings, titles).count() == 0


def parse_by_hand(path, content):
    """Accepted rows of one file, as dictionaries."""
    votes = path.endswith(".csv")
    schema, sep = (RAW_RATINGS, ",") if votes else (RAW_TITLES, "\t")
    nulls = {"", "NA", "NULL"} if votes else {"", "\\N"}
    lines = [line for line in re.split("\r?\n", content.decode()) if line]

    def split(line):
        parts = line.split(sep)
        return [p[1:-1] if votes and len(p) > 1 and p[0] == p[-1] == '"' else p for p in parts]

    if not lines or sorted(split(lines[0])) != sorted(schema.fieldNames()):
        return
    for line in lines[1:]:
        parts = split(line)
        if len(parts) != len(schema):
            continue
        row = {n: None if v in nulls else v for n, v in zip(split(lines[0]), parts)}
        for f in schema.fields:
            kind = f.dataType.simpleString()
            if kind == "string" or row[f.name] is None:
                continue
            if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?" if kind == "double" else "-?[0-9]+", row[f.name]):
                break
            row[f.name] = float(row[f.name]) if kind == "double" else int(row[f.name])
        else:
            yield {"path": path, **row}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_text_drops_equal_parsing_by_hand(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    files = duckdb.sql(f"SELECT path, content FROM '{tables}/landed_text.parquet'").fetchall()
    expected = [row for path, content in files if path and content for row in parse_by_hand(path, content)]
    got = [{k: v for k, v in r.asDict().items() if v is not None}
           for r in landing_job.delimited_drop_ingest(spark, tables).collect()]
    expected = [{k: v for k, v in row.items() if v is not None} for row in expected]
    assert sorted(map(repr, map(sorted, (r.items() for r in got)))) == \
        sorted(map(repr, map(sorted, (r.items() for r in expected))))


def test_text_drops_keep_reasons(spark):
    # Made-up files, partly damaged on purpose.
    files = [("a.csv", b'"rating","userId","movieId","timestamp"\r\n"4.5","1","2","NA"\r\n1,2\r\nn/a,1,1,1\r\n'),
             ("b.csv", b"movieId,imdbId,tmdbId\n1,2,3\n"), ("empty.csv", b""), ("c.txt", b"x\n"),
             ("header.csv", b"userId,movieId,rating,timestamp")]
    rows = parse_text_lines(landed_text_lines(spark.createDataFrame(files, "path string, content binary"))).collect()
    assert sorted((r["path"], r["reason"] or "") for r in rows) == [
        ("a.csv", ""), ("a.csv", "bad_value"), ("a.csv", "field_count"),
        ("b.csv", "unexpected_columns"), ("empty.csv", "unexpected_columns")]
    good = next(r for r in rows if r["reason"] is None)
    assert (good["userId"], good["movieId"], good["rating"], good["timestamp"]) == (1, 2, 4.5, None)


def test_a_large_file_is_read_by_several_tasks(spark, sf001, scratch):
    landed = read_input(spark, sf001, "landed_text").where("path LIKE '%.csv' OR path LIKE '%.tsv'")
    for r in landed.collect():
        os.makedirs(os.path.dirname(f"{scratch}/{r.path}"), exist_ok=True)
        with open(f"{scratch}/{r.path}", "wb") as file:
            file.write(bytes(r.content))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    spark.conf.set("spark.sql.files.openCostInBytes", "1000")
    try:
        lines = read_text_lines(spark, scratch)
        largest = max(landed.collect(), key=lambda r: len(r.content))
        parts = lines.where(F.col("path") == largest.path).select("place.block").distinct().count()
        got = parse_text_lines(lines).drop("place").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert parts > 2 and normalise(got) == normalise(parse_text_lines(landed_text_lines(landed)).drop("place").collect())


def test_refresh_takes_the_last_landed_entry(spark, scratch):
    def entry(tconst, title, genres="Drama", year=2000):
        return (tconst, "movie", title, title, 0, year, None, 90, genres)

    def dump(*entries):
        lines = ["\t".join("\\N" if v is None else str(v) for v in e) for e in entries]
        return gzip.compress("\n".join([TITLES_HEADER, *lines, ""]).encode())

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")

    write("raw_titles", [entry("tt1", "One"), entry("tt2", "Two"), entry("tt3", "Three"),
                         entry("tt4", "Four", "Drama,Comedy")], RAW_TITLES)
    old, new = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    landed = [("a.tsv.gz", new, 0, dump(entry("tt1", "Uno"), entry("tt1", "Eins"), entry("tt5", "Five"))),
              ("b.tsv.gz", old, 0, dump(entry("tt1", "Old"), entry("tt2", "Two", None),
                                        entry("tt4", "Four", "Comedy,Drama")))]
    write("landed_files", landed, "path string, modificationTime timestamp, length long, content binary")
    got = landing_job.refresh_catalogue(spark, scratch).collect()
    assert sorted((r["id"], r["change"], r["title"]) for r in got) == [
        (1, "changed", "Eins"), (2, "removed", None), (5, "added", "Five")]


def test_all_datasets_are_published_from_one_curation(spark, sf001):
    counts = {r["dataset"]: r["rows"] for r in publication.publish_dashboard(spark, sf001).collect()}
    assert counts.keys() == publication.DATASETS.keys() and len(counts) == 25
    assert counts["curate_title_basics"] == counts["rated_titles"] > 0
    assert counts["genre_edges"] == dashboard.genre_edges(spark, sf001).count()


def test_selection_trends_match_numpy(spark, sf001):
    titles = [r for r in dashboard.rated_titles(spark, sf001).collect()
              if {"Drama", "Romance"} <= set(r["genres"])]
    got = {(r["chart"], r["x"]): r["fitted"] for r in dashboard.selection_trend_lines(spark, sf001).collect()}
    expected = {}
    for chart, col, lo, hi in (("year", "year", 1970, 2015), ("runtime", "runtimeMinutes", 60, 180)):
        points = [(r[col], r["avgRating"]) for r in titles if r[col] is not None and lo <= r[col] <= hi]
        x, y = np.array(points, dtype=float).T
        fit = np.polynomial.Polynomial.fit(x, y, min(4, len(set(x)) - 1))
        expected.update({(chart, int(v)): fit(v) for v in set(x)})
    assert got == pytest.approx(expected, abs=1e-7)


def test_selection_smoothing_matches_weighted_least_squares(spark, sf001):
    curve = sorted(map(tuple, dashboard.age_curve_for_selection(spark, sf001, hi=2).collect()))
    x, y = np.array([r[:2] for r in curve], dtype=float).T
    k, robust = max(2, len(x) // 4), np.ones(len(x))
    for _ in range(3):
        fitted = []
        for i in range(len(x)):
            near = np.argsort(abs(x - x[i]), kind="stable")[:k]
            d = abs(x[near] - x[i])
            w = np.sqrt((1 - (d / d.max()) ** 3) ** 3 * robust[near])
            line = np.stack([np.ones(k), x[near] - x[i]], axis=1)
            fitted.append(np.linalg.lstsq(line * w[:, None], y[near] * w, rcond=None)[0][0])
        r = abs(y - fitted)
        if np.median(r) < 1e-12:
            break
        u = r / (6 * np.median(r))
        robust = np.where(u < 1, (1 - u ** 2) ** 2, 1e-12)
    got = sorted(map(tuple, dashboard.selection_age_loess(spark, sf001).collect()))
    assert [g[0] for g in got] == list(x)
    assert [g[1] for g in got] == pytest.approx(fitted, abs=1e-8)


def refreshed_by_hand(rows, landed, key):
    """Stored rows by key, with the last landed one (time, path, line, row) in place of each."""
    rows = {r[key]: r for r in rows}
    for _, _, _, row in sorted(landed, key=lambda e: e[:3]):
        rows[row[key]] = row
    return sorted(rows.values())


def test_refresh_of_all_tables(spark, scratch):
    """Made-up archives and text files, one of them damaged, bring all three tables up to date."""
    old, new = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)

    def drop(votes, links):
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            archive.writestr("d/ratings.csv", "\n".join([VOTES_HEADER, *votes]))
            archive.writestr("d/links.csv", "\n".join([LINKS_HEADER, *links]))
        return buffer.getvalue()

    title = lambda k, name: (f"tt{k}", "movie", name, name, 0, 2000, None, 90, "Drama")
    line = lambda *entry: "\t".join("\\N" if v is None else str(v) for v in entry)
    dump = gzip.compress("\n".join([TITLES_HEADER, line(*title(1, "Uno")), line(*title(1, "Eins"))]).encode())
    tables = {
        "raw_ratings": [(1, 10, 4.0, 10 ** 9)], "links": [(10, 1, None), (11, 2, 5)], "raw_titles": [title(1, "One"), title(2, "Two")],
        "landed_files": [("a.zip", new, 0, drop(["2,10,3.0,1000000000", "2,10,3.0,1000000000", "x"], ["12,0000002,"])),
                         ("bad.zip", new, 0, drop(["3,10,0.5,1000000000"], ["10,9,"])), ("t.tsv.gz", old, 0, dump)],
        "file_manifest": [("bad.zip", "0" * 32)],
        "landed_text": [("b/links.csv", old, 0, b"movieId,imdbId,tmdbId\n12,1,\n13,1,7\n"),
                        ("c.csv", new, 0, b'movieId,userId,timestamp,rating\n12,5,NA,2.5\n13,5,1100000000,"1"\n'),
                        ("d.tsv", old, 0, "\n".join([TITLES_HEADER, line(*title(3, "Three")), line(*title(1, "Un"))]).encode())]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, INPUT_SCHEMAS[name]).write.parquet(f"{scratch}/in/{name}.parquet")
    run = landing_job.run_refresh(spark, f"{scratch}/in", f"{scratch}/in", f"{scratch}/out")
    stored = lambda name, folder: sorted(map(tuple, read_input(spark, folder, name).collect()), key=str)
    assert stored("raw_ratings", run) == sorted([(1, 10, 4.0, 10 ** 9), (2, 10, 3.0, 10 ** 9), (2, 10, 3.0, 10 ** 9),
                                                 (5, 12, 2.5, None), (5, 13, 1.0, 1100000000)], key=str)
    assert stored("links", run) == sorted(refreshed_by_hand(tables["links"], [
        (new, "a.zip", 1, (12, 2, None)), (old, "b/links.csv", 1, (12, 1, None)), (old, "b/links.csv", 2, (13, 1, 7))], 0), key=str)
    assert [r[2] for r in stored("raw_titles", run)] == ["Eins", "Two", "Three"]
    ratings, kept = read_curated(spark, latest_run(spark, f"{run}/curated"))
    assert ratings.count() == 2 and [r.title for r in kept.collect()] == ["Eins"]
    assert {(r.path, r.reason) for r in spark.read.parquet(f"{run}/rejected").collect()} == {("a.zip", "field_count"), ("bad.zip", "checksum")}
    again = landing_job.run_refresh(spark, run, f"{scratch}/in", f"{scratch}/out")
    for name in ("raw_ratings", "links", "raw_titles"):
        assert stored(name, again) == stored(name, run)


def test_refresh_without_files_is_the_plain_curation(spark, sf001, scratch):
    for name in ("raw_ratings", "links", "raw_titles"):
        shutil.copy(f"{sf001}/{name}.parquet", scratch)
    for name in ("landed_files", "file_manifest", "landed_text"):
        spark.createDataFrame([], INPUT_SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    assert normalise(landing_job.refresh_ratings(spark, scratch).collect()) == normalise(
        curation_job.curated_monthly_ratings(spark, sf001).collect())
