"""Exact top-k search by inner product over M-trees.

Vectors go to the block of their nearest pivot, and each block gets an M-tree: pages of metric
entries with a covering radius and the distance to the parent entry.  Trees are built once and
stored.  A query searches its nearest block first.  What it finds there tells how far away a
vector may be to enter its list, and only blocks whose pivot and radius reach that far are searched
afterwards.  Inside a block it opens the nearest page first and skips entries and vectors whose
stored distances show, by the triangle inequality, that they can't enter.

The inner product isn't a metric, so candidates get one more coordinate that gives them all
the same length; the nearest is then the one with the largest product.

Vectors that are null, or hold a null or non-finite component, take no part, and vectors only
meet others of the same length.  Every row counts for itself: rows that share an id are found, and
ask, one by one.  Scores are exact while below 2^53.  Without candidates a query has no rows.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.shared import written
from reelstats.session import ship_package

PAGE = 256               # smaller pages skip little more and cost more calls
QUERY_BLOCK = 16_384
CANDIDATE_BLOCK = 4_096
PIVOTS = 4_096           # blocks with too many vectors for one tree get several
FOUND = "row long, query_id long, vec_id long, score long"


@dataclass
class Page:
    """Entries of a node: centres and radii of its child pages, or single vectors."""

    members: np.ndarray              # rows of the points: the centres, or the vectors of a leaf
    to_parent: np.ndarray            # distance of each to the centre of this page
    radii: np.ndarray | None = None  # None in a leaf
    children: list[Page] = field(default_factory=list)


def distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - point) ** 2).sum(axis=1))


def build_tree(points: np.ndarray, members: np.ndarray, centre: np.ndarray) -> Page:
    to_parent = distances(points[members], centre)
    if len(members) <= PAGE:
        return Page(members, to_parent)
    pivots = members[np.linspace(0, len(members) - 1, min(PAGE, -(-len(members) // PAGE) + 1)).astype(int)]
    own = points[members]
    nearest = ((points[pivots] ** 2).sum(axis=1) - 2 * own @ points[pivots].T).argmin(axis=1)
    if np.bincount(nearest).max() > 0.9 * len(members):  # hardly separable, as with equal vectors
        nearest = np.argsort(np.argsort(to_parent, kind="stable"), kind="stable") * len(pivots) // len(members)
    groups = [(pivots[k], members[nearest == k]) for k in range(len(pivots)) if (nearest == k).any()]
    centres = np.array([pivot for pivot, _ in groups])
    return Page(centres, distances(points[centres], centre),
                np.array([distances(points[group], points[pivot]).max() for pivot, group in groups]),
                [build_tree(points, group, points[pivot]) for pivot, group in groups])


class MTree:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rows: np.ndarray | None = None):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order].astype(float)
        self.rows = self.ids if rows is None else rows[order]
        squares = (self.vectors ** 2).sum(axis=1)
        self.reach = squares.max()
        self.points = np.c_[self.vectors, np.sqrt(self.reach - squares)]
        self.start = self.points.mean(axis=0)
        self.root = build_tree(self.points, np.arange(len(ids)), self.start)

    def __getstate__(self) -> dict:
        """Without what follows from the vectors, and these as small whole numbers if they are."""
        small = self.vectors.astype(np.int16 if np.abs(self.vectors).max() < 2 ** 15 else np.int64)
        return {**self.__dict__, "vectors": small, "points": None}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ = {**state, "vectors": state["vectors"].astype(float)}
        self.points = np.c_[self.vectors, np.sqrt(self.reach - (self.vectors ** 2).sum(axis=1))]

    def best(self, own_row: int, query: np.ndarray, k: int, least: float = -np.inf) -> list[tuple[int, int]]:
        """The ``k`` largest (score, -id), best first, as far as they reach the score ``least``."""
        query = query.astype(float)
        point = np.r_[query, 0.0]
        level = query @ query + self.reach  # a score is half of this less the squared distance
        slack = 1e-9 * level + 1e-6
        found: list[tuple[int, int]] = []
        reached = lambda score: np.sqrt(max(0.0, level - 2 * score) + slack) + 1e-6
        farthest = reached(least)  # no vector beyond this distance can enter the list
        pages = [(0.0, 0, float(distances(self.start[None], point)[0]), self.root)]
        order = 1
        while pages and pages[0][0] <= farthest:
            _, _, here, page = heapq.heappop(pages)
            reach = 0.0 if page.radii is None else page.radii
            near = np.flatnonzero(np.abs(here - page.to_parent) - reach <= farthest)
            if page.radii is None:
                members = page.members[near]
                scores = self.vectors[members] @ query
                if len(found) == k:
                    members, scores = members[scores >= found[0][0]], scores[scores >= found[0][0]]
                for score, vec_id, row in zip(scores.tolist(), self.ids[members].tolist(), self.rows[members].tolist()):
                    if row != own_row and score >= least:
                        entry = (int(score), -vec_id)
                        if len(found) < k:
                            heapq.heappush(found, entry)
                        elif entry > found[0]:
                            heapq.heapreplace(found, entry)
                if len(found) == k:
                    farthest = reached(max(least, found[0][0]))
            else:
                away = distances(self.points[page.members[near]], point)
                for n, distance, closest in zip(near.tolist(), away.tolist(), (away - page.radii[near]).tolist()):
                    if closest <= farthest:
                        heapq.heappush(pages, (max(closest, 0.0), order, distance, page.children[n]))
                        order += 1
        return sorted(found, reverse=True)


def usable(vector: Column) -> Column:
    """No null, NaN or infinite component, and not null itself."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(False))


@dataclass
class Pivots:
    """Pivots of all vectors of one length, their blocks from ``first`` on, and the longest vector's square."""

    points: np.ndarray
    first: int
    reach: float

    def away(self, queries: np.ndarray) -> np.ndarray:
        """Distances of queries to the pivots."""
        squares = (queries ** 2).sum(axis=1)[:, None] + self.reach - 2 * queries @ self.points[:, :-1].T
        return np.sqrt(np.maximum(squares, 0))


def choose_pivots(rows: DataFrame, block: int) -> dict[int, Pivots]:
    """A pivot for each ``block`` vectors, at most PIVOTS, by the vectors' length."""
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    sizes = rows.groupBy("length").agg(F.count("*").alias("n"), F.max(square).alias("reach")).orderBy("length").collect()
    pivots, first = {}, 0
    for length, n, reach in sizes:
        chosen = rows.filter(F.col("length") == length).orderBy(F.xxhash64("row")).limit(max(1, min(PIVOTS // len(sizes), -(-n // block))))
        points = np.array([r.vector for r in chosen.select("vector").collect()], float)
        pivots[length] = Pivots(np.c_[points, np.sqrt(reach - (points ** 2).sum(axis=1))], first, reach)
        first += len(points)
    return pivots


def place_in_blocks(rows: DataFrame, pivots: dict[int, Pivots]) -> DataFrame:
    """(block, away, row, vec_id, vector): the nearest pivot of every vector and how far away it is."""
    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for length, part in frame.groupby("length"):
                own, vectors = pivots[length], np.stack(part["vector"].to_list()).astype(float)
                points = np.c_[vectors, np.sqrt(np.maximum(0, own.reach - (vectors ** 2).sum(axis=1)))]
                nearest = ((own.points ** 2).sum(axis=1) - 2 * points @ own.points.T).argmin(axis=1)
                yield part[["row", "vec_id", "vector"]].assign(block=nearest + own.first, away=distances(points, own.points[nearest]))[
                    ["block", "away", "row", "vec_id", "vector"]]

    return rows.mapInPandas(place, "block long, away double, row long, vec_id long, vector array<long>")


def route_queries(queries: DataFrame, pivots: dict[int, Pivots], radii: dict[int, float]) -> DataFrame:
    """(block, row, vec_id, vector, least) for every block that may hold a vector of a query's list.

    Queries with ``home`` go to that of the nearest pivot; the others to all that may have a score
    of ``least``, but for this one.
    """
    def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for length, part in frame.groupby("length"):
                own = pivots[length]
                for start in range(0, len(part), 1024):
                    asked = part.iloc[start:start + 1024]
                    vectors = np.stack(asked["vector"].to_list()).astype(float)
                    away, blocks = own.away(vectors), np.arange(len(own.points)) + own.first
                    nearest = np.zeros(away.shape, bool)
                    nearest[np.arange(len(asked)), away.argmin(axis=1)] = True
                    level = (vectors ** 2).sum(axis=1) + own.reach
                    farthest = np.sqrt(np.maximum(0, level - 2 * asked["least"].to_numpy()) + 1e-9 * level + 1e-6) + 1e-6
                    near = away - np.array([radii.get(b, -np.inf) for b in blocks.tolist()]) <= farthest[:, None]
                    to = np.where(asked["home"].to_numpy()[:, None], nearest, near & ~nearest)
                    query, block = np.nonzero(to)
                    yield asked.iloc[query].assign(block=blocks[block])[["block", "row", "vec_id", "vector", "least"]]

    return queries.mapInPandas(route, "block long, row long, vec_id long, vector array<long>, least double")


def search_top_k(vectors: DataFrame, is_query: Column, k: int = 5, query_block: int = QUERY_BLOCK,
                 candidate_block: int = CANDIDATE_BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best other rows for every row that ``is_query`` picks.

    ``vectors`` has vec_id (long) and vector (array of long); ``is_query`` is a condition on
    vec_id.  Ties go to the smaller vec_id.
    """
    ship_package(vectors.sparkSession)
    rows = written(vectors.filter("vec_id IS NOT NULL AND vector IS NOT NULL").select("vec_id", "vector", F.size("vector").alias("length"))
                   .filter("length > 0").withColumn("row", F.monotonically_increasing_id()), "vectors")
    pivots = choose_pivots(rows, candidate_block)
    placed = written(place_in_blocks(rows, pivots), "placed-vectors")
    blocks = written(placed.groupBy("block").agg(F.max("away").alias("radius"), F.ceil(F.count("*") / (2 * candidate_block)).alias("parts")), "blocks")
    radii = {r.block: r.radius for r in blocks.collect()}  # at most one for each pivot
    part = F.pmod(F.xxhash64("row"), F.col("parts")).alias("part")

    def build(held: pd.DataFrame) -> pd.DataFrame:
        tree = MTree(held["vec_id"].to_numpy(), np.stack(held["vector"].to_list()), held["row"].to_numpy())
        return held[["block", "part"]].head(1).assign(tree=[pickle.dumps(tree)])

    trees = written(placed.join(F.broadcast(blocks), "block").select("block", part, "row", "vec_id", "vector")
                    .groupBy("block", "part").applyInPandas(build, "block long, part long, tree binary"), "trees")

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int, int, int]] = []
        if len(asked) and len(held):
            tree = pickle.loads(held["tree"].iloc[0])
            for row, own_id, query, least in zip(asked["row"].tolist(), asked["vec_id"].tolist(), asked["vector"], asked["least"].tolist()):
                found += [(row, own_id, -vec_id, score) for score, vec_id in tree.best(row, query, k, least)]
        return pd.DataFrame(found, columns=["row", "query_id", "vec_id", "score"], dtype="int64")

    def answers(queries: DataFrame) -> DataFrame:
        routed = written(route_queries(queries, pivots, radii), "routed-queries")
        sizes = routed.groupBy("block").agg(F.ceil(F.count("*") / query_block).alias("shares"))
        share = F.pmod(F.xxhash64("row"), F.col("shares")).alias("share")
        every = lambda number: F.explode(F.sequence(F.lit(0).cast("long"), F.col(number) - 1))
        asked = (routed.join(F.broadcast(sizes), "block").join(F.broadcast(blocks), "block")
                 .select("block", every("parts").alias("part"), share, "row", "vec_id", "vector", "least"))
        held = trees.join(F.broadcast(sizes), "block").select("block", "part", every("shares").alias("share"), "tree")
        keys = ["block", "part", "share"]
        return written(asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(search, FOUND), "answers")

    queries = rows.filter(is_query)
    first = answers(queries.select("*", F.lit(float("-inf")).alias("least"), F.lit(True).alias("home")))
    best = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    # The k-th best so far is what other blocks must reach.
    least = (first.select("row", "score", F.row_number().over(best).alias("place")).filter(F.col("place") == k)
             .select("row", F.col("score").cast("double").alias("least")))
    others = answers(queries.join(least, "row", "left").fillna(float("-inf"), ["least"]).select(
        *rows.columns, "least", F.lit(False).alias("home")))
    return (first.unionByName(others).select("query_id", F.row_number().over(best).alias("rank"), "vec_id", "score")
            .filter(F.col("rank") <= k))
