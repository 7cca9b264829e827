"""Nearest-point lookup against a brute-force search."""

import math

import numpy as np

from reelstats.operators.proximity import nearest_point, probe_grid


def brute(probes, points, sx, sy, radius):
    best = {}
    for key, px, py in probes:
        cands = [(math.hypot(sx * (x - px), sy * (y - py)), i) for i, x, y in points]
        cands = [c for c in cands if c[0] < radius]
        if cands:
            best[key] = min(cands)
    return best


def test_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    points = [(i, float(rng.integers(1960, 2020)), float(rng.uniform(0.5, 5))) for i in range(300)]
    # Repeated positions make ties that must go to the smaller id.
    points += [(1000 + i, x, y) for i, x, y in points[:20]]
    pts = spark.createDataFrame(points, "id long, year double, avgRating double")
    probes = probe_grid(spark, range(1950, 2026), [1, 2, 3, 4, 5], "py", "ps").selectExpr(
        "py", "ps", "py + 0.5 AS px")
    got = {(r["py"], r["ps"]): (r["distance"], r["id"]) for r in
           nearest_point(probes, pts, ["py", "ps"], "px", "ps", "year", "avgRating",
                         (10.0, 60.0), 30.0).collect()}
    probe_rows = [((y, s), y + 0.5, s) for y in range(1950, 2026) for s in range(1, 6)]
    expected = brute(probe_rows, points, 10.0, 60.0, 30.0)
    assert got.keys() == expected.keys()
    for k in got:
        assert got[k][1] == expected[k][1]
        assert abs(got[k][0] - expected[k][0]) < 1e-9


def test_radius_is_strict(spark):
    pts = spark.createDataFrame([(1, 29.9, 0.0), (2, -30.0, 0.0)], "id long, x double, y double")
    probes = spark.createDataFrame([(0, 0.0, 0.0)], "k int, px double, py double")
    got = nearest_point(probes, pts, ["k"], "px", "py", "x", "y").collect()
    assert [(r["id"], round(r["distance"], 6)) for r in got] == [(1, 29.9)]
    far = spark.createDataFrame([(2, 30.0, 0.0)], "id long, x double, y double")
    assert nearest_point(probes, far, ["k"], "px", "py", "x", "y").count() == 0
