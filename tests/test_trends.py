"""Polynomial and LOESS fits against independent NumPy calculations."""

import numpy as np
import pytest

from loess import loess_series
from reelstats.operators.trends import loess_trend, poly_trend


def test_exact_quartic_is_reproduced(spark):
    years = np.arange(1900, 2024)
    t = (years - 1961.5) / 61.5
    y = 2.75 + 0.8 * t - 0.5 * t ** 2 + 0.3 * t ** 3 - 0.4 * t ** 4
    assert y.min() >= 0.5 and y.max() <= 5
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(years, y)], "year int, r double")
    got = {r["year"]: r["fitted"] for r in poly_trend(df, "year", "r").collect()}
    assert max(abs(got[int(a)] - b) for a, b in zip(years, y)) < 1e-9


def test_matches_numpy_least_squares(spark):
    rng = np.random.default_rng(7)
    x = rng.integers(60, 181, size=400)
    y = rng.uniform(0.5, 5, size=400)
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(x, y)], "m long, r double")
    got = {r["m"]: r["fitted"] for r in poly_trend(df, "m", "r").collect()}
    ref = np.polynomial.Polynomial.fit(x.astype(float), y, 4)
    assert set(got) == set(int(v) for v in x)
    assert max(abs(got[k] - ref(k)) for k in got) < 1e-9


def test_few_distinct_x_interpolate_means(spark):
    pts = [(2000, 3.0), (2000, 4.0), (2001, 2.5), (2003, 5.0), (2003, 4.0)]
    df = spark.createDataFrame(pts, "year int, r double")
    got = {r["year"]: r["fitted"] for r in poly_trend(df, "year", "r").collect()}
    assert got == pytest.approx({2000: 3.5, 2001: 2.5, 2003: 4.5}, abs=1e-9)
    one = spark.createDataFrame([(1999, 3.0), (1999, 4.0)], "year int, r double")
    assert poly_trend(one, "year", "r").first()["fitted"] == pytest.approx(3.5)


def test_groups_fit_independently(spark):
    rng = np.random.default_rng(3)
    rows, expected = [], {}
    for g in ("a", "b"):
        x = rng.integers(1950, 2020, size=120)
        y = rng.uniform(1, 5, size=120)
        rows += [(g, int(a), float(b)) for a, b in zip(x, y)]
        fit = np.polynomial.Polynomial.fit(x.astype(float), y, 4)
        expected.update({(g, int(a)): fit(a) for a in set(x)})
    df = spark.createDataFrame(rows, "g string, year int, r double")
    got = {(r["g"], r["year"]): r["fitted"] for r in poly_trend(df, "year", "r", by=["g"]).collect()}
    assert got.keys() == expected.keys()
    assert max(abs(got[k] - expected[k]) for k in got) < 1e-9


def smoothed(spark, series, **options):
    """Values fitted by ``loess_trend`` for {name: (x, y)}, each in the order of its x."""
    rows = [(name, float(a), float(b)) for name, (x, y) in series.items() for a, b in zip(x, y)]
    df = spark.createDataFrame(rows, "name string, at double, value double")
    got = {(r["name"], r["at"]): r["fitted"] for r in loess_trend(df, "at", "value", by=["name"], **options).collect()}
    assert len(got) == len(rows)
    return {name: np.array([got[name, float(a)] for a in x]) for name, (x, _) in series.items()}


def test_loess_reproduces_a_line(spark):
    x = np.arange(25, dtype=float)
    y = 0.3 - 0.02 * x
    assert np.max(np.abs(smoothed(spark, {"line": (x, y)})["line"] - y)) < 1e-9


def test_loess_resists_an_outlier(spark):
    x = np.arange(40, dtype=float)
    clean = 0.01 * x + 0.002 * np.sin(1.3 * x)
    y = clean.copy()
    y[20] += 5
    mask = np.ones(40, bool)
    mask[20] = False
    plain = smoothed(spark, {"s": (x, y)}, robust_iters=0)["s"]
    robust = smoothed(spark, {"s": (x, y)})["s"]
    assert np.max(np.abs(plain[mask] - clean[mask])) > 0.5
    assert np.max(np.abs(robust[mask] - clean[mask])) < 0.01


@pytest.mark.parametrize("bandwidth", [0.1, 0.25, 0.6, 1.0])
def test_loess_matches_plain_loops(spark, bandwidth):
    rng = np.random.default_rng(11)
    series = {"one": (np.array([3.0]), np.array([0.2])), "two": (np.array([1.0, 4.0]), np.array([1.0, 2.0])),
              "flat": (np.arange(12.0), np.full(12, 2.5))}
    for n in (3, 9, 30, 120):  # uneven gaps, with many neighbours equally far on both sides
        x = np.sort(rng.choice(3 * n, n, replace=False)).astype(float)
        y = np.sin(x / 9) + rng.normal(0, 0.2, n)
        y[n // 2] += 4
        series[f"n{n}"] = (x, y)
    got = smoothed(spark, series, bandwidth=bandwidth)
    for name, (x, y) in series.items():
        assert np.max(np.abs(got[name] - loess_series(x, y, bandwidth))) < 1e-9, name


def test_loess_without_groups_leaves_out_missing_values(spark):
    df = spark.createDataFrame([(1, 0.5), (2, 0.7), (None, 9.0), (3, None), (4, 0.1)], "m int, d double")
    got = loess_trend(df, "m", "d")
    assert got.schema["m"].dataType.typeName() == "integer"
    assert {r["m"]: r["fitted"] for r in got.collect()} == pytest.approx({1: 0.5, 2: 0.7, 4: 0.1})
    assert loess_trend(df.limit(0), "m", "d").count() == 0
