"""Near-duplicate vectors by cosine, found by search in a flat graph with robustly pruned edges.

1. Equal vectors form a class, and only one of each goes on.
2. Centres fitted on a bounded sample divide the classes into shards.  Each class belongs to the
   shards of its nearest centres, so shards overlap.  A crowded shard is dealt into blocks, and
   every two blocks meet in a cell of their own; any other shard is one cell.
3. In each cell a class gets edges to near ones, save those that a kept neighbour is much closer
   to.  Classes that share several shards bring their edges along: the lists are united.
4. Every class searches its cell greedily from the medoid and its own place, and then goes on from
   everything in range.  Cosines of what it finds are computed anew in double precision.
5. A sample of classes is compared with all others.  If too few of their links were found, all is
   done again with more overlap, in the end with every class in every shard.

A pair that meets in several cells counts in one, so cells return sums and no pairs.  Vectors that
are null, zero, or hold a null or non-finite component link with nothing, nor do vectors of
different length.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.grouped import merged_labels
from reelstats.llm.shared import connected, join_classes, written
from reelstats.llm.vector_search import usable
from reelstats.session import ship_package

SHARD_ROWS = 1024        # classes for each centre, while there are fewer than CENTRES
CENTRES = 16_384
SAMPLE_ROWS = 65_536     # at most so many vectors fit the centres
CELL_ROWS = 3072         # a shard with more is dealt into blocks of half as many
OVERLAP = 2
CANDIDATES, EDGES, SLACK = 40, 12, 1.2
BEAM = 12
QUERIES = 512            # that search at the same time
AUDIT_ROWS, LEAST_RECALL = 512, 0.97

CELL = ["shard", "low", "high"]


def unit(vectors: pd.Series) -> np.ndarray:
    points = np.stack(vectors.to_list()).astype(float)
    points /= np.abs(points).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return points / np.sqrt((points ** 2).sum(axis=1, keepdims=True))


def fit_centres(sample: np.ndarray, number: int) -> np.ndarray:
    """Unit vectors around which the sample gathers, after a few rounds of spherical k-means."""
    centres = sample[:number].astype(np.float32)
    for _ in range(3):
        own = np.concatenate([(sample[k:k + 4096].astype(np.float32) @ centres.T).argmax(axis=1) for k in range(0, len(sample), 4096)])
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        length = np.sqrt((sums ** 2).sum(axis=1, keepdims=True))
        centres = np.where(length > 1e-6, sums / np.maximum(length, 1e-6), centres)
    return centres


def place_in_shards(classes: DataFrame, centres: dict[int, np.ndarray], overlap: int) -> DataFrame:
    """Add ``shards``, the numbers of the nearest centres of the same length in rising order."""
    first = dict(zip(centres, np.cumsum([0, *map(len, centres.values())])))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for length, rows in frame.groupby(frame["vector"].map(len)):
                near = -(unit(rows["vector"]).astype(np.float32) @ centres[length].T)
                several = min(overlap, near.shape[1])
                shards = np.sort(np.argpartition(near, several - 1, axis=1)[:, :several] + first[length], axis=1)
                yield rows.assign(shards=list(shards))

    return classes.mapInPandas(place, "node long, copies long, vector array<float>, shards array<long>")


def deal_cells(placed: DataFrame, sizes: DataFrame) -> DataFrame:
    """A row for every cell of a class, with its shard and ``block`` there.

    ``sizes`` has the number of ``blocks`` of each shard, so at most CENTRES rows.
    """
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: (b != F.col("block")) | (F.col("blocks") == 1))
    return (placed.select("*", F.explode("shards").alias("shard")).join(F.broadcast(sizes), "shard")
            .withColumn("block", F.pmod(F.xxhash64("node"), "blocks")).withColumn("other", F.explode(others))
            .select("shard", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    "block", "node", "copies", "vector", "shards"))


def pruned_edges(points: np.ndarray) -> np.ndarray:
    """Up to EDGES neighbours of every point, -1 where there are fewer."""
    number = len(points)
    edges = np.full((number, EDGES), -1)
    if number < 2:
        return edges
    wide = min(CANDIDATES, number - 1)
    cosines = points @ points.T
    np.fill_diagonal(cosines, -2)
    near = np.argpartition(-cosines, wide - 1, axis=1)[:, :wide]
    near = np.take_along_axis(near, np.argsort(-np.take_along_axis(cosines, near, axis=1), axis=1), axis=1)
    away = 1 - np.take_along_axis(cosines, near, axis=1)  # half the squared distance
    alive = np.ones(near.shape, bool)
    every = np.arange(number)
    for k in range(EDGES):
        chosen = alive.argmax(axis=1)
        some = alive[every, chosen]
        picked = near[every, chosen]
        edges[some, k] = picked[some]
        alive &= SLACK ** 2 * (1 - cosines[picked[:, None], near]) > away
        alive[every, chosen] = False
        if not alive.any():
            break
    return edges


def build_edges(cells: DataFrame, crowded: set[int]) -> DataFrame:
    """(shard, low, high, node, edges): every cell's edges, for each cell in which both ends are."""
    def build(cell: pd.DataFrame) -> pd.DataFrame:
        points, nodes = unit(cell["vector"]).astype(np.float32), cell["node"].to_numpy()
        edges, shards = pruned_edges(points), np.stack(cell["shards"].to_list())
        here = cell[CELL].iloc[0].tolist()
        found = [(*here, node, nodes[e[e >= 0]]) for node, e in zip(nodes, edges)]
        other = np.where((shards == here[0]) | np.isin(shards, list(crowded)), -1, shards)
        for column in range(other.shape[1]):
            there = (other[:, column, None, None] == shards[edges]).any(axis=2) & (edges >= 0) & (other[:, column, None] >= 0)
            found += [(other[k, column], 0, 0, nodes[k], nodes[edges[k, there[k]]]) for k in np.flatnonzero(there.any(axis=1))]
        return pd.DataFrame(found, columns=[*CELL, "node", "edges"])

    return cells.groupBy(*CELL).applyInPandas(build, "shard long, low long, high long, node long, edges array<long>")


def search_graph(points: np.ndarray, graph: np.ndarray, queries: np.ndarray, medoid: int, least: float) -> np.ndarray:
    """(query, found) index pairs with a cosine of about ``least`` or more; ``graph`` has -1 for no edge."""
    number, rows = len(queries), np.arange(len(queries))[:, None]
    own = points[queries]
    seen = np.zeros((number, len(points) + 1), bool)
    seen[:, -1] = True  # where edges of -1 lead
    beam = np.c_[np.full(number, medoid), queries]
    seen[rows, beam] = True
    near = np.c_[own @ points[medoid], np.where(queries == medoid, -2, 1)].astype(np.float32)
    done = np.zeros(beam.shape, bool)
    passed: list[np.ndarray] = []
    while True:
        waiting = np.where(done, -3, near)
        best = waiting.argmax(axis=1)
        active = np.flatnonzero(waiting[np.arange(number), best] > -2)
        if not len(active):
            break
        done[active, best[active]] = True
        to = graph[beam[active, best[active]]]
        fresh = ~seen[active[:, None], to]
        seen[active[:, None], to] = True
        cosines = np.where(fresh, np.einsum("qed,qd->qe", points[to], own[active]), -3).astype(np.float32)
        in_range = np.nonzero(cosines >= least)
        passed.append(np.stack([active[in_range[0]], to[in_range]], axis=1))
        missing = cosines.shape[1]
        beam, near, done = (np.pad(a, ((0, 0), (0, missing)), constant_values=v) for a, v in ((beam, 0), (near, -3), (done, True)))
        beam[active, -missing:], near[active, -missing:], done[active, -missing:] = to, cosines, ~fresh
        if beam.shape[1] > BEAM:
            keep = np.argpartition(-near, BEAM, axis=1)[:, :BEAM]
            beam, near, done = (np.take_along_axis(a, keep, axis=1) for a in (beam, near, done))
    start = np.flatnonzero((own @ points[medoid] >= least) & (queries != medoid))
    found = np.concatenate([np.stack([np.arange(number), queries], axis=1),
                            np.stack([start, np.full(len(start), medoid)], axis=1), *passed])
    all_found, frontier = [found], found
    while len(frontier):
        after = []
        for k in range(0, len(frontier), 65_536):
            query, at = frontier[k:k + 65_536].T
            to = graph[at]
            query = np.repeat(query, to.shape[1])
            to = to.ravel()
            new = ~seen[query, to]
            pairs = np.unique(query[new] * np.int64(len(points)) + to[new])
            query, to = pairs // len(points), pairs % len(points)
            seen[query, to] = True
            close = np.einsum("pd,pd->p", own[query], points[to]) >= least
            after.append(np.stack([query[close], to[close]], axis=1))
        frontier = np.concatenate(after)
        all_found.append(frontier)
    return np.concatenate(all_found)


def search_cells(cells: DataFrame, edges: DataFrame, least: float) -> DataFrame:
    """(node, root, linked) of all classes with links: one that they connect to, and the rows they link with."""
    def search(cell: pd.DataFrame, lists: pd.DataFrame) -> pd.DataFrame:
        nothing = pd.DataFrame({"node": [], "root": [], "linked": []}, dtype=np.int64)
        if len(cell) < 2:
            return nothing
        nodes, order = cell["node"].to_numpy(), np.argsort(cell["node"].to_numpy())
        points = unit(cell["vector"])
        sizes = lists["edges"].map(len).to_numpy()
        ends = np.stack([np.repeat(lists["node"].to_numpy(), sizes), np.concatenate(lists["edges"].to_list())]).astype(np.int64)
        a, b = order[np.searchsorted(nodes, ends, sorter=order)]
        a, b = np.unique(np.stack([a, b]), axis=1)
        place = np.arange(len(a)) - np.searchsorted(a, a)
        graph = np.full((len(cell), place.max() + 1), -1)
        graph[a, place] = b
        short = points.astype(np.float32)
        medoid = int((short @ short.mean(axis=0)).argmax())
        pairs = []
        for start in range(0, len(cell), QUERIES):
            queries = np.arange(start, min(start + QUERIES, len(cell)))
            found = search_graph(short, graph, queries, medoid, least - 1e-4)
            pairs.append(np.sort(np.stack([found[:, 0] + start, found[:, 1]]), axis=0))
        a, b = np.concatenate(pairs, axis=1)
        a, b = np.divmod(np.unique(a[a != b] * len(cell) + b[a != b]), len(cell))
        close = np.concatenate([np.einsum("pd,pd->p", points[a[k:k + 65_536]], points[b[k:k + 65_536]]) >= least
                                for k in range(0, len(a), 65_536)] or [np.zeros(0, bool)])
        a, b = a[close], b[close]
        if not len(a):
            return nothing
        shards = np.stack(cell["shards"].to_list())
        shared = np.where((shards[a][:, :, None] == shards[b][:, None, :]).any(axis=2), shards[a], np.iinfo(np.int64).max)
        counts = shared.min(axis=1) == cell["shard"].iloc[0]
        low, high = cell[["low", "high"]].iloc[0]
        if low != high:  # two of one block meet in many cells, but count only where they meet its first partner
            block = cell["block"].to_numpy()
            counts &= (block[a] != block[b]) | (low + high - block[a] == (block[a] == 0))
        copies = cell["copies"].to_numpy()
        linked = (np.bincount(a[counts], copies[b[counts]], len(cell)) + np.bincount(b[counts], copies[a[counts]], len(cell)))
        some = np.unique(np.r_[a, b])
        return pd.DataFrame({"node": nodes[some], "root": nodes[merged_labels(len(cell), a, b)[some]],
                             "linked": linked[some].astype(np.int64)})

    return cells.groupBy(*CELL).cogroup(edges.groupBy(*CELL)).applyInPandas(search, "node long, root long, linked long")


def found_links(classes: DataFrame, least: float, overlap: int) -> DataFrame:
    """(node, root, linked) from all cells; see ``search_cells``."""
    spark = classes.sparkSession
    centres = {}
    lengths = classes.groupBy(F.size("vector").alias("length")).count().orderBy("length").collect()
    for length, number in lengths:
        wanted = max(1, min(CENTRES // len(lengths), -(-number // SHARD_ROWS)))
        sample = (classes.filter(F.size("vector") == length).orderBy(F.xxhash64("node"))
                  .select("vector").limit(min(SAMPLE_ROWS // len(lengths), 32 * wanted)).toPandas())
        centres[length] = fit_centres(unit(sample["vector"]), wanted)
    placed = written(place_in_shards(classes, centres, overlap), "placed-vectors")
    number = F.count("*")
    blocks = F.when(number > CELL_ROWS, F.ceil(2 * number / CELL_ROWS)).otherwise(1).cast("long").alias("blocks")
    sizes = written(placed.select(F.explode("shards").alias("shard")).groupBy("shard").agg(blocks), "shard-blocks")
    crowded = {r.shard for r in sizes.filter("blocks > 1").collect()}
    number = sizes.agg(F.sum(F.greatest(F.lit(1), F.expr("blocks * (blocks - 1) / 2")))).first()[0] or 1
    tasks = int(min(number, max(2 * spark.sparkContext.defaultParallelism, number // 16)))
    cells = deal_cells(placed, sizes).repartition(tasks, *CELL)
    return search_cells(cells, build_edges(cells, crowded).repartition(tasks, *CELL), least)


def audited_recall(classes: DataFrame, links: DataFrame, least: float) -> float:
    """The share of all links of a sample of classes that ``links`` (node, linked) has."""
    sample = classes.orderBy(F.xxhash64("node", F.lit(1))).limit(AUDIT_ROWS).select("node", "vector").toPandas()
    asked = {length: (rows["node"].to_numpy(), unit(rows["vector"])) for length, rows in sample.groupby(sample["vector"].map(len))}

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for length, rows in frame.groupby(frame["vector"].map(len)):
                if length in asked:
                    nodes, points = asked[length]
                    close = (points @ unit(rows["vector"]).T >= least) & (nodes[:, None] != rows["node"].to_numpy())
                    yield pd.DataFrame({"node": nodes, "true": close @ rows["copies"].to_numpy()})

    truth = classes.mapInPandas(compare, "node long, true long").groupBy("node").agg(F.sum("true").alias("true"))
    found = truth.join(links, "node", "left").agg(F.sum(F.least("true", F.coalesce("linked", F.lit(0)))), F.sum("true")).first()
    return found[0] / found[1] if found[1] else 1.0


def near_vector_components(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """One row per row of vectors (vec_id, embedding): vec_id, n_links, component_id and kept.

    ``n_links`` counts the other vectors with a cosine of ``least`` or more; the component's id is
    the smallest one that links lead to, and that vector is kept.
    """
    ship_package(vectors.sparkSession)
    points = F.exists("embedding", lambda x: x != 0) & usable(F.col("embedding"))
    usable_ = F.coalesce(points, F.lit(False)).alias("usable")
    keys = [F.xxhash64(F.lit(n), "embedding").alias(name) for n, name in enumerate(("one", "two"))]
    rows = vectors.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding")).select("*", usable_, *keys)
    classes = written(rows.filter("usable").groupBy("one", "two").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.first("embedding").alias("vector"))
        .withColumn("node", F.monotonically_increasing_id()), "vector-classes")
    nodes = classes.select("node", "copies", "vector")
    overlap = OVERLAP
    while True:
        found = written(found_links(nodes, least, overlap), "vector-links")
        links = found.groupBy("node").agg(F.sum("linked").alias("linked"))
        if overlap >= CENTRES or audited_recall(nodes, links, least) >= LEAST_RECALL:
            break
        overlap *= 4
    groups = connected(found.filter("node <> root"), "node", "root")
    member = classes.select("node", "one", "two", "first", "copies").join(links, "node", "left").join(groups, "node", "left")
    smallest = member.filter("component IS NOT NULL").groupBy("component").agg(F.min("first").alias("component_id"))
    facts = written(member.join(smallest, "component", "left").select(
        "one", "two", "copies", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "first").alias("component_id")), "vector-groups")
    light = rows.select("vec_id", "usable", "one", "two")
    total = facts.agg(F.sum("copies")).first()[0] or 0
    linked = join_classes(light.filter("usable"), facts, ["one", "two"], "copies", total).select("vec_id", "n_links", "component_id")
    alone = light.filter("NOT usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
