import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstats.llm import vector_search
from reelstats.llm.vector_search import MTree, search_top_k, usable


def brute(rows, ask, k):
    """The best other rows of each asking row of (id, vector); asking ids are unique."""
    out = {}
    for at, (q, own) in enumerate(rows):
        if ask(q):
            scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for k, (i, v) in enumerate(rows) if k != at and len(v) == len(own))
            out[q] = [(i, -s) for s, i in scores[:k]]
    return out


@pytest.mark.parametrize("blocks", [(1000, 1000), (7, 60)])
def test_matches_brute_force(spark, blocks):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 6)) * 100
    vectors = {n: np.floor(centres[n % 5] + rng.normal(size=6) * 20).astype(int).tolist() for n in range(400)}
    vectors |= {n: [5, 5, 5, 5, 5, 5] for n in range(400, 700)}  # a third are the same
    vectors |= {700: [1, 2], 701: [3, -4], 710: [0, 0], 720: [9] * 6, 730: [1] * 7}
    rows = [*vectors.items(), (1, vectors[1]), (1, vectors[20]), (2, vectors[30])]  # some ids occur again
    df = spark.createDataFrame([*rows, (None, [1] * 6), (740, None), (750, [])], "vec_id long, vector array<long>").repartition(3)
    found = {}
    for r in search_top_k(df, F.col("vec_id") % 10 == 0, 5, *blocks).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    assert found == {q: best for q, best in brute(rows, lambda i: i % 10 == 0, 5).items() if best}
    assert search_top_k(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_far_blocks_are_skipped(spark, monkeypatch):
    routed, route = [], vector_search.route_queries
    monkeypatch.setattr(vector_search, "route_queries", lambda *a: routed.append(route(*a)) or routed[-1])
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(20, 8)) * 1000
    rows = [(n, (centres[n % 20] + rng.normal(size=8)).astype(int).tolist()) for n in range(2000)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = search_top_k(df, F.col("vec_id") % 40 == 0, 5, 1000, 50).collect()
    assert {q: [v for v, _ in best] for q, best in brute(rows, lambda i: i % 40 == 0, 5).items()} == {
        q: [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] for q in range(0, 2000, 40)}
    first, others = (df.count() for df in routed)
    assert first == 50 and others < 0.5 * 50 * 39  # of 40 blocks


def test_tree_skips_far_pages():
    rng = np.random.default_rng(5)
    points = np.repeat(rng.normal(size=(20, 8)) * 1000, 200, axis=0) + rng.normal(size=(4000, 8))
    tree, opened = MTree(np.arange(4000), points.astype(int)), []
    tree.vectors = type("Counted", (np.ndarray,), {"__getitem__": lambda s, k: (opened.append(np.size(k)),
                                                   np.ndarray.__getitem__(s, k))[1]})(tree.vectors.shape, buffer=tree.vectors)
    tree.best(-1, points[0].astype(int), 5)
    assert sum(opened) < 2000


def test_low_scores_are_found():
    """A query that points away from all vectors still has its best ones, though their scores are negative."""
    rng = np.random.default_rng(1)
    vectors = np.abs(rng.normal(size=(1000, 6)) * 256).astype(int)
    tree = MTree(np.arange(1000), vectors)
    for query in (-vectors[5], np.zeros(6, int), vectors[5] - vectors[6]):
        expected = sorted(((int(score), -n) for n, score in enumerate(vectors @ query)), reverse=True)[:5]
        assert tree.best(-1, query, 5) == expected
        assert tree.best(-1, query, 5, expected[2][0]) == [e for e in expected if e[0] >= expected[2][0]]


def test_usable_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [math.nan]), (5, [-math.inf]), (6, [])]
    df = spark.createDataFrame(rows, "id long, v array<float>")
    assert [r.id for r in df.filter(usable(F.col("v"))).orderBy("id").collect()] == [1, 6]
