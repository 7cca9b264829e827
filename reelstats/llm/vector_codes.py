"""Compressing vectors to one byte a part by product quantisation.

A vector is cut into equal parts, and each part position has a codebook of up to 256 entries.
Rounds of assignment and update (Lloyd's method) move the entries to the middle of their parts.

Finding the nearest entry uses Drake and Hamerly's adaptive bounds.  Beside its own entry, each
part keeps its b next entries with rising lower bounds of their distance, and one outer bound for
all others.  When entries move, the bounds shrink by as much.  A part whose own entry is nearer
than every bound stays; one that only some of the b may beat is compared with these; only the
rest see the whole codebook.  How many of the b were needed sets b for the next round.  Bounds are
rounded down, and whatever they leave open is decided by exact whole numbers, so the codes are
those of a full search.

Components become whole numbers, floor(scale * x).  Vectors that are null, hold a null or
non-finite component, or have another length than the vector with the smallest id take no part,
nor do those whose length isn't a multiple of the parts.  Distances are exact for components below
2^24 in size after scaling; larger ones are set to that limit.  With fewer vectors than entries
the codebook is smaller.  Of rows with one id the order of the vectors decides which come first.
An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.shared import if_small, written
from reelstats.llm.vector_search import usable
from reelstats.session import ship_package

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
LIMIT = 2 ** 24
NEAR = 8                 # next entries that a part keeps at first; at most twice as many later
CHUNK = 4096             # vectors compared at a time
MARGIN = 1e-3            # far above the rounding of distances between whole numbers


def squared(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances; whole numbers below 2^53 stay exact as doubles."""
    return (points ** 2).sum(axis=-1)[:, None] - 2 * points @ entries.T + (entries ** 2).sum(axis=-1)


def full_search(points: np.ndarray, book: np.ndarray, near: int) -> tuple[np.ndarray, ...]:
    """(own, near, bounds): the nearest entry, the next ones, and distances of these and of the first beyond."""
    distances = squared(points, book)
    order = np.argsort(distances, axis=1, kind="stable")[:, :near + 2]
    away = np.sqrt(np.take_along_axis(distances, order, axis=1))
    if order.shape[1] < near + 2:  # the codebook is smaller than that
        missing = near + 2 - order.shape[1]
        order = np.pad(order, ((0, 0), (0, missing)), mode="edge")
        away = np.pad(away, ((0, 0), (0, missing)), constant_values=np.inf)
    return order[:, 0], order[:, 1:-1], away[:, 1:]


def bounded_search(points: np.ndarray, book: np.ndarray, own: np.ndarray, near: np.ndarray, bounds: np.ndarray,
                   moved: np.ndarray) -> tuple[np.ndarray, ...]:
    """(own, near, bounds, open) from the last round's result after entries ``moved``.

    ``open`` tells how many of the next entries each part had to look at.
    """
    away = np.sqrt(((points - book[own]) ** 2).sum(axis=1))
    bounds = rising(bounds - np.c_[moved[near], np.full(len(near), moved.max())])
    open_ = (bounds <= away[:, None] + MARGIN).sum(axis=1)  # entries that may be nearer, or as near
    some = np.flatnonzero((open_ > 0) & (open_ <= near.shape[1]))
    every = np.flatnonzero(open_ > near.shape[1])
    own, near = own.copy(), near.copy()
    if len(some):
        depth = open_[some].max()
        rivals = np.c_[own[some], near[some, :depth]]
        exact = ((points[some, None] - book[rivals]) ** 2).sum(axis=2)
        order = np.lexsort((rivals, exact))
        rivals, exact = np.take_along_axis(rivals, order, axis=1), np.take_along_axis(exact, order, axis=1)
        own[some], near[some, :depth], bounds[some, :depth] = rivals[:, 0], rivals[:, 1:], np.sqrt(exact[:, 1:])
    if len(every):
        own[every], near[every], bounds[every] = full_search(points[every], book, near.shape[1])
    return own, near, bounds, open_


def rising(bounds: np.ndarray) -> np.ndarray:
    """Each bound also holds for all later ones."""
    return np.minimum.accumulate(bounds[:, ::-1], axis=1)[:, ::-1]


def resized(near: np.ndarray, bounds: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """``number`` next entries a part; those left out fall under the outer bound."""
    more = max(0, number - near.shape[1])
    return (np.pad(near, ((0, 0), (0, more)), mode="edge")[:, :number],
            np.pad(rising(bounds), ((0, 0), (0, more)), mode="edge")[:, :number + 1])


def rounded_down(bounds: np.ndarray) -> np.ndarray:
    """As 16-bit numbers that are never larger."""
    short = np.minimum(bounds, 65504).astype("<f2")
    return np.where(short > bounds, np.nextafter(short, np.float16(-np.inf)), short).astype("<f2")


def assign_parts(rows: DataFrame, books: np.ndarray, moved: np.ndarray | None, near: int) -> DataFrame:
    """The nearest entries of all parts, and the bounds for the next round.

    ``rows`` has vec_id, label and vector, and after the first round the last result;
    ``near`` next entries are kept.
    """
    parts, _, width = books.shape

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), CHUNK):
                rows = frame.iloc[start:start + CHUNK]
                points = np.stack(rows["vector"].to_list()).astype(float).reshape(len(rows), parts, width)
                if moved is not None:
                    own, others, bounds = (np.frombuffer(b"".join(rows[c]), kind).reshape(len(rows), parts, -1) for c, kind in (
                        ("codes", np.uint8), ("near", np.uint8), ("bounds", "<f2")))
                out = [np.zeros((len(rows), parts, *shape), kind) for shape, kind in (
                    ((), np.uint8), ((near,), np.uint8), ((near + 1,), "<f2"), ((), np.uint8))]
                error = np.zeros(len(rows))
                for p, book in enumerate(books):
                    if moved is None:
                        best, next_, least = full_search(points[:, p], book, near)
                        open_ = np.zeros(len(rows), int)
                    else:
                        best, next_, least, open_ = bounded_search(
                            points[:, p], book, own[:, p, 0].astype(int), others[:, p].astype(int),
                            bounds[:, p].astype(float), moved[p])
                        next_, least = resized(next_, least, near)
                    for held, new in zip(out, (best, next_, rounded_down(least), np.minimum(open_, 255))):
                        held[:, p] = new
                    error += ((points[:, p] - book[best]) ** 2).sum(axis=1)
                result = rows[["vec_id", "label", "vector"]].copy()
                for name, held in zip(("codes", "near", "bounds", "open"), out):
                    result[name] = [one.tobytes() for one in held]
                yield result.assign(error=error.astype(np.int64))

    kept = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("vec_id", "label", "vector"))
    return rows.mapInPandas(assign, f"{kept}, codes binary, near binary, bounds binary, open binary, error long")


def part_sums(assigned: DataFrame, parts: int, entries: int, width: int) -> DataFrame:
    """(part, entry, number, sums) over all rows; under part -1, how many parts looked at ``entry`` next entries."""
    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, looked = np.zeros((parts * entries, width + 1), np.int64), np.zeros(256, np.int64)
        for frame in frames:
            if len(frame):
                points = np.stack(frame["vector"].to_list()).astype(np.int64).reshape(-1, width)
                codes = np.frombuffer(b"".join(frame["codes"]), np.uint8).reshape(-1, parts)
                np.add.at(sums, (codes + np.arange(parts) * entries).ravel(), np.c_[points, np.ones(len(points), np.int64)])
                looked += np.bincount(np.frombuffer(b"".join(frame["open"]), np.uint8), minlength=256)
        used, opened = np.flatnonzero(sums[:, -1]), np.flatnonzero(looked)
        if len(used):
            yield pd.DataFrame({"part": np.r_[used // entries, np.full(len(opened), -1)], "entry": np.r_[used % entries, opened],
                                "number": np.r_[sums[used, -1], looked[opened]],
                                "sums": [*sums[used, :-1], *np.zeros((len(opened), width), np.int64)]})

    found = assigned.select("vector", "codes", "open").mapInPandas(add, "part long, entry long, number long, sums array<long>")
    return found.groupBy("part", "entry").agg(F.sum("number").alias("number"),
                                              F.array(*(F.sum(F.get("sums", F.lit(k))) for k in range(width))).alias("sums"))


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and vector in whole numbers of the rows that take part, whatever their length."""
    whole = F.transform("embedding", lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LIMIT)), F.lit(-LIMIT)).cast("int"))
    return vectors.filter(usable(F.col("embedding"))).select("vec_id", "label", whole.alias("vector"))


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                     scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, codes, error) for vectors (vec_id, label, embedding), and the codebooks.

    ``codes`` has one byte a part; ``error`` is the squared distance to the entries.  The
    codebooks are an array by part, entry and component.
    """
    ship_package(vectors.sparkSession)
    rows = whole_vectors(vectors, scale).filter((F.size("vector") > 0) & (F.size("vector") % parts == 0))
    first = [r.vector for r in rows.orderBy("vec_id", "vector").limit(entries).collect()]
    length = len(first[0]) if first else parts
    rows = rows.filter(F.size("vector") == length)
    if any(len(v) != length for v in first):
        first = [r.vector for r in rows.orderBy("vec_id", "vector").limit(entries).collect()]
    books = np.array(first, np.int64).reshape(len(first), parts, length // parts).transpose(1, 0, 2)
    if not first:
        return rows.select("vec_id", "label", F.lit(b"").alias("codes"), F.lit(0).cast("long").alias("error")), books
    moved, near = None, NEAR
    for _ in range(rounds):
        rows = written(assign_parts(rows, books.astype(float), moved, near), "codes")
        before, books, looked = books, books.copy(), {}
        for r in part_sums(rows, *books.shape).collect():
            if r.part < 0:
                looked[r.entry] = r.number
            else:
                books[r.part, r.entry] = [total // r.number for total in r.sums]
        moved = np.sqrt(((books - before) ** 2).sum(axis=2))
        near = enough(looked, near)
    final = assign_parts(rows, books.astype(float), moved, near).select("vec_id", "label", "codes", "error")
    return written(final, "codes"), books


def enough(looked: dict[int, int], near: int) -> int:
    """How many next entries spare nearly all parts a full search, by what the last round looked at."""
    among = {depth: number for depth, number in looked.items() if depth}
    if not among:
        return near  # the first round looks at all entries
    left = 0.02 * sum(looked.values())
    for depth in sorted(among, reverse=True):
        left -= among[depth]
        if left < 0:
            return min(max(2, depth), 2 * NEAR)
    return 2


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def with_label_errors(coded: DataFrame) -> DataFrame:
    """Add label_error, the error of all vectors with the same label; null is a label, too."""
    sums = written(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(if_small(sums), F.col("label").eqNullSafe(F.col("of")), "left").drop("of")
