"""Vector codes against a plain full search in whole numbers."""

import hashlib

import numpy as np
import pytest

from reelstats.llm.queries import compressed_vectors
from reelstats.llm.vector_codes import bounded_search, full_search, rounded_down

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_codes(vectors, rounds=4):
    """(codes, errors, codebooks) of {id: vector} without any bounds."""
    points = np.floor(np.array([vectors[k] for k in sorted(vectors)], np.float32).astype(float) * 1024).astype(np.int64)
    points = points.reshape(len(points), 4, -1)
    books = points[:256].copy()
    for turn in range(rounds + 1):
        distances = ((points[:, None] - books[None]) ** 2).sum(axis=3)
        codes = distances.argmin(axis=1)
        if turn < rounds:
            for part in range(4):
                for entry in range(len(books)):
                    mine = points[codes[:, part] == entry, part]
                    if len(mine):
                        books[entry, part] = mine.sum(axis=0) // len(mine)
    return codes, distances.min(axis=1).sum(axis=1), books.transpose(1, 0, 2)


@pytest.mark.parametrize("number", [1, 40, 900])
def test_codes_equal_a_full_search(spark, scratch, number):
    rng = np.random.default_rng(number)
    centres = rng.normal(size=(12, 8))
    vectors = {k: (centres[k % 12] + rng.normal(size=8) * (0.01 if k % 3 else 1)).tolist() for k in range(number)}
    for k in range(0, number, 7):
        vectors[k] = vectors[k % 5]  # equal vectors, so that ties occur
    labels = {k: None if k % 4 == 0 else k % 3 for k in vectors}
    rows = [(k, vectors[k], labels[k]) for k in vectors]
    rows += [(10 ** 6, None, 1), (10 ** 6 + 1, [1.0, None] * 4, 1), (-5, [float("nan")] * 8, 1), (-6, [float("inf")] * 8, None)]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{scratch}/embeddings.parquet")
    codes, errors, books = plain_codes(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    got = {r.vec_id: tuple(r)[1:] for r in compressed_vectors(spark, scratch).collect()}
    by_label = {}
    for k, error in zip(sorted(vectors), errors):
        by_label[labels[k]] = by_label.get(labels[k], 0) + int(error)
    assert got == {k: ("".join(f"{c:02x}" for c in code), int(error), by_label[labels[k]], digest)
                   for k, code, error in zip(sorted(vectors), codes, errors)}


def test_bounds_never_lose_the_nearest_entry():
    rng = np.random.default_rng(3)
    points, book = rng.integers(-50, 50, (500, 3)).astype(float), rng.integers(-50, 50, (60, 3)).astype(float)
    own, near, bounds = full_search(points, book, 5)
    spared = 0
    for _ in range(12):
        before, book = book, book + rng.integers(-2, 3, book.shape)
        moved = np.sqrt(((book - before) ** 2).sum(axis=1))
        own, near, bounds, looked = bounded_search(points, book, own, near, rounded_down(bounds).astype(float), moved)
        spared += (looked <= 5).sum()
        assert (own == ((points[:, None] - book) ** 2).sum(axis=2).argmin(axis=1)).all()
    assert spared > 1000  # most parts don't see the whole codebook


def test_no_vectors(spark, scratch):
    spark.createDataFrame([(1, None, 1)], SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    assert compressed_vectors(spark, scratch).count() == 0
