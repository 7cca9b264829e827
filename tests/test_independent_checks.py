"""Queries without reference SQL, checked on the given tables against NumPy or plain Python."""

import gzip
import io
import os
import re
import zipfile
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from loess import loess_series
from reelstats.operators import age as A
from reelstats.plans import dashboard as dash
from reelstats.plans import landing_job as LJ

INT = re.compile(r"^[+-]?[0-9]+$")


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def numpy_fit(x, y):
    x = np.asarray(x, float)
    degree = min(4, len(set(x)) - 1)
    return np.polynomial.Polynomial.fit(x, np.asarray(y, float), degree)


def test_year_trend_matches_numpy(spark, folder):
    pts = dash.rated(spark, folder).where("year IS NOT NULL").select("year", "avgRating").collect()
    fit = numpy_fit([p.year for p in pts], [p.avgRating for p in pts])
    got = {r.year: r.fitted for r in dash.year_poly_trend(spark, folder).collect()}
    assert set(got) == {p.year for p in pts}
    assert max(abs(v - fit(k)) for k, v in got.items()) < 1e-8


def test_runtime_trend_by_genre_matches_numpy(spark, folder):
    rows = dash.rated(spark, folder).where("runtimeMinutes BETWEEN 60 AND 180").collect()
    per = defaultdict(list)
    for r in rows:
        for g in r.genres:
            per[g].append((r.runtimeMinutes, r.avgRating))
    got = defaultdict(dict)
    for r in dash.runtime_poly_trend_by_genre(spark, folder).collect():
        got[r.genre][r.runtimeMinutes] = r.fitted
    assert set(got) == set(per)
    for g, pts in per.items():
        fit = numpy_fit(*zip(*pts))
        assert max(abs(v - fit(k)) for k, v in got[g].items()) < 1e-7, g


def test_age_loess_matches_series(spark, folder):
    curve = A.age_curve_window(A.age_curve(dash.facts(spark, folder)), 0, 2).collect()
    curve.sort(key=lambda r: r.monthsSinceRelease)
    x = np.array([r.monthsSinceRelease for r in curve], float)
    y = np.array([r.avgRatingDelta for r in curve])
    expected = dict(zip(x.astype(int), loess_series(x, y)))
    got = {r.monthsSinceRelease: r.fitted for r in dash.age_loess_trend(spark, folder).collect()}
    assert got.keys() == expected.keys() and len(got) > 0
    assert max(abs(got[k] - expected[k]) for k in got) < 1e-12


def python_links_and_dump(folder):
    links, dump = Counter(), Counter()
    for f in pq.read_table(f"{folder}/landed_files.parquet").to_pylist():
        if f["path"].endswith(".zip"):
            try:
                z = zipfile.ZipFile(io.BytesIO(f["content"]))
                info = next((i for i in z.infolist() if "links.csv" in i.filename), None)
            except zipfile.BadZipFile:
                continue
            if info is None:
                continue
            lines = z.read(info).decode().split("\n")
            if lines[0] != "movieId,imdbId,tmdbId":
                continue
            for line in lines[1:]:
                p = line.split(",")
                if line and len(p) == 3 and INT.match(p[0]) and INT.match(p[1]) and (
                        p[2] == "" or INT.match(p[2])):
                    links[(f["path"], int(p[0]), int(p[1]), int(p[2]) if p[2] else None)] += 1
        elif f["path"].endswith(".tsv.gz"):
            for line in gzip.decompress(f["content"]).decode().split("\n")[1:]:
                p = line.split("\t")
                if len(p) == 9:
                    v = [None if x == "\\N" else x for x in p]
                    for i in (4, 5, 6, 7):
                        v[i] = int(v[i]) if v[i] is not None else None
                    dump[(f["path"], *v)] += 1
    return links, dump


def test_link_and_dump_ingestion_match_python(spark, folder):
    links, dump = python_links_and_dump(folder)
    assert Counter(tuple(r) for r in LJ.ingest_archive_links(spark, folder).collect()) == links
    assert Counter(tuple(r) for r in LJ.ingest_title_dump(spark, folder).collect()) == dump
