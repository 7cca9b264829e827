"""Near-duplicate detection with SetSketch registers.

A text's set holds its distinct runs of words (shingles).  Each of its registers is the
smallest of exponentially distributed values drawn for the shingles, kept on a logarithmic
scale and truncated, so sketches merge by maximum and equal registers become likelier the
more two sets share.

1. Texts with the same set form a class; only its smallest id goes on.
2. Bands of registers bring similar classes together.  Within a band the likelihood of the
   larger, smaller and equal registers tells whether two sets may be similar enough.
3. Candidates connected in any band form a family.  The full sets of a family's texts are
   compared exactly, in blocks if it is large, and true links give the components.

Two texts are linked if their sets' intersection is at least ``percent`` of their union.  A
text with fewer words than a shingle has its whole sequence as one; a null text or one without
words has an empty set and no links.  A row without an id takes no part and stays.  Rows that share
an id count as one document: what any of their texts links to is in its component.  A-Z are
lower-cased.  Of a million pairs just at a limit of 80 %, about three are missed: two share no
band, and one looks too different by its registers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.grouped import map_whole_groups, merged_labels
from reelstats.llm.shared import UPPER, connected, if_small, written
from reelstats.session import ship_package

BANDS, BAND_REGISTERS = 25, 4
REGISTERS = BANDS * BAND_REGISTERS
BASE, RATE = 1.02, 20.0  # of the logarithmic scale and the exponential distribution
SLACK = 0.21             # a pair goes on if its likeliest similarity is at most so much too low

BLOCK_TEXTS, BLOCK_SHINGLES = 512, 1_000_000
CHUNK_BYTES = 1 << 20

LOWER = bytes.maketrans(UPPER.encode(), UPPER.lower().encode())
POWER, STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
FACTORS, SHIFTS = np.random.default_rng(1).integers(0, 2 ** 64, (2, REGISTERS), np.uint64)
FACTORS |= np.uint64(1)


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit codes over all others."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    codes = (codes ^ (codes >> np.uint64(29))) * np.uint64(0xFF51AFD7ED558CCD)
    return codes ^ (codes >> np.uint64(32))


def word_codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A code for every word of all texts, and where each text's words begin (and the last end)."""
    raw = np.frombuffer(b"\n".join(texts).translate(LOWER) + b"\n", np.uint8)
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    turns = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = turns[::2], turns[1::2]
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    bounds = np.searchsorted(starts, begins)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(lengths.max(), POWER))
    return mixed(np.add.reduceat((raw[~space] + np.uint64(1)) * powers[place], first)), bounds


def shingle_sets(texts: list[str], words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle codes of every text."""
    chunk: list[bytes] = []
    size = 0
    for text in [*texts, None]:
        if chunk and (text is None or size > CHUNK_BYTES):
            codes, bounds = word_codes(chunk)
            runs = codes.copy()
            for k in range(1, words):
                full = max(0, len(codes) - k)
                runs[:full] = mixed(runs[:full] * STEP + codes[k:])
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                if 0 < end - start < words:
                    whole = np.array([end - start], np.uint64)
                    for code in codes[start:end]:
                        whole = mixed(whole * STEP + code)
                    yield whole
                else:
                    yield np.unique(runs[start:max(start, end - words + 1)])
            chunk, size = [], 0
        if text is not None:
            chunk.append(text.encode("utf-8", "replace"))
            size += len(chunk[-1])


def registers(codes: np.ndarray) -> np.ndarray:
    """SetSketch registers of a non-empty set; a union's are the larger of each."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for part in range(0, len(codes), 2048):
        np.minimum(least, (codes[part:part + 2048, None] * FACTORS + SHIFTS).min(axis=0), out=least)
    smallest = -np.log1p(-(least.astype(float) + 0.5) / 2.0 ** 64 * (1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, 2 ** 15 - 1).astype("<i2")


def may_be_similar(one: np.ndarray, other: np.ndarray, n_one: np.ndarray, n_other: np.ndarray,
                   least: float) -> np.ndarray:
    """Whether the likeliest similarity of each pair of sketches is ``least`` or more.

    The joint likelihood of larger, smaller and equal registers is concave in the
    similarity, so its slope at ``least`` tells on which side the maximum lies.
    """
    larger, smaller = (one > other).sum(axis=1), (one < other).sum(axis=1)
    u, v = n_one / (n_one + n_other), n_other / (n_one + n_other)
    x, y = np.maximum(u - v * least, 1e-9), np.maximum(v - u * least, 1e-9)
    scale = (BASE - 1) / BASE
    chance = lambda z: -np.log1p(-z * scale) / np.log(BASE)
    slope = lambda z: scale / (1 - z * scale) / np.log(BASE)
    equal = REGISTERS - larger - smaller
    return (equal * (v * slope(x) + u * slope(y)) / (1 - chance(x) - chance(y))
            >= larger * v * slope(x) / chance(x) + smaller * u * slope(y) / chance(y))


def sketch_texts(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, one, two, registers) of docs (doc_id, text); one and two identify the set."""
    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(len(s), int(mixed(s).sum(dtype=np.uint64).view(np.int64)),
                     int(mixed(s + STEP).sum(dtype=np.uint64).view(np.int64)),
                     registers(s).tobytes() if len(s) else None) for s in shingle_sets(frame["text"].tolist(), words)]
            yield pd.DataFrame(rows, columns=["n_shingles", "one", "two", "registers"]).assign(doc_id=frame["doc_id"])[
                ["doc_id", "n_shingles", "one", "two", "registers"]]

    return docs.mapInPandas(sketch, "doc_id long, n_shingles long, one long, two long, registers binary")


def candidate_links(classes: DataFrame, percent: int) -> DataFrame:
    """(a, b) that connect all classes which share a band and may be similar enough."""
    band = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.xxhash64(k, F.substring(
        F.col("registers"), k * (2 * BAND_REGISTERS) + 1, F.lit(2 * BAND_REGISTERS))))
    bands = classes.select("doc_id", F.explode(band).alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("members"), F.min("doc_id").alias("hub")).filter("members > 1")
    members = bands.join(shared, "band")
    # All of a very large band join one family; the exact comparison sorts it out.
    large = F.col("members") > 2 * BLOCK_TEXTS
    crowd = members.filter(large & (F.col("doc_id") != F.col("hub"))).select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    rows = (members.filter(~large).select("band", "doc_id")
            .join(classes.select("doc_id", "n_shingles", "registers"), "doc_id"))

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        ids, sizes = frame["doc_id"].to_numpy(), frame["n_shingles"].to_numpy(float)
        sketches = np.frombuffer(b"".join(frame["registers"]), "<i2").reshape(len(frame), -1)
        group = frame.groupby("band", sort=False).ngroup().to_numpy()
        found = [np.zeros((2, 0), int)]
        for apart in range(1, int(np.bincount(group).max())):
            a = np.flatnonzero(group[:-apart] == group[apart:])
            a = a[100 * np.minimum(sizes[a], sizes[a + apart]) >= percent * np.maximum(sizes[a], sizes[a + apart])]
            good = may_be_similar(sketches[a], sketches[a + apart], sizes[a], sizes[a + apart], percent / 100 - SLACK)
            found.append(np.stack([a[good], a[good] + apart]))
        labels = merged_labels(len(frame), *np.concatenate(found, axis=1))
        return pd.DataFrame({"a": ids, "b": ids[labels]}).query("a != b").drop_duplicates()

    return map_whole_groups(rows, ["band"], ["doc_id"], link, "a long, b long").unionByName(crowd)


def compared(docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b) that connect what is linked within each two blocks that meet, by comparing full sets.

    ``members`` has doc_id, family, its ``own`` block and the ``others`` that this block meets.
    """
    def gather(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = [s.tobytes() for s in shingle_sets(frame["text"].tolist(), words)]
            yield frame.drop(columns="text").assign(shingles=sets)

    asked = written(members.select("doc_id", "family", "own", "others").filter(F.size("others") > 0), "members")
    sets = docs.join(if_small(asked), "doc_id").select("doc_id", "family", "own", "others", "text")
    dealt = (sets.mapInPandas(gather, "doc_id long, family long, own long, others array<long>, shingles binary")
             .withColumn("other", F.explode("others"))
             .select("doc_id", "family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "shingles"))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        links = [np.zeros((0, 2), np.int64)]
        for _, family in frame.groupby(["family", "low", "high"], sort=False):
            ids = family["doc_id"].to_numpy()
            links.append(np.stack([ids, ids[linked(list(family["shingles"]), percent)]], axis=1))
        return pd.DataFrame(np.concatenate(links), columns=["a", "b"]).query("a != b")

    return map_whole_groups(dealt, ["family", "low", "high"], ["doc_id"], compare, "a long, b long")


def true_links(docs: DataFrame, families: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b) that connect what is linked within each family.

    ``families`` has node, component and n_shingles.  A family's texts are dealt into blocks,
    and all blocks meet the first one.  Texts that this connects needn't be compared with each
    other any more, so only blocks of different groups meet afterwards.  A family of copies of
    one text thus costs in proportion to its size.
    """
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    texts = families.select(F.col("node").alias("doc_id"), F.col("component").alias("family"), "n_shingles")
    members = texts.join(texts.groupBy("family").agg(blocks), "family").withColumn("own", own)
    later = F.when(F.col("blocks") > 1, F.sequence(F.lit(1).cast("long"), F.col("blocks") - 1))
    first = F.array(F.lit(0).cast("long"))
    links = written(compared(docs, members.withColumn("others", F.when(F.col("own") == 0, F.coalesce(later, first))
                                                      .otherwise(first)), words, percent), "first-links")
    large = members.filter("blocks > 1").select("doc_id", "family", "n_shingles")
    if large.isEmpty():
        return links

    joined = written(large.join(connected(links), F.col("doc_id") == F.col("node"), "left")
                     .select("doc_id", "family", "n_shingles", F.coalesce("component", "doc_id").alias("group")), "groups")
    # Groups of more than a block have blocks of their own; all others of a family share some.
    wide = joined.groupBy("family", "group").agg(blocks).filter("blocks > 1").select("family", "group", F.lit(True).alias("wide"))
    placed = written(joined.join(wide, ["family", "group"], "left")
                     .withColumn("group", F.when(F.col("wide"), F.col("group"))).drop("wide"), "groups")
    in_family = Window.partitionBy("family")
    ranges = (placed.groupBy("family", "group").agg(blocks)
              .withColumn("end", F.sum("blocks").over(in_family.orderBy(F.asc_nulls_first("group"))))
              .withColumn("all", F.sum("blocks").over(in_family))
              .select(F.col("family").alias("f"), F.col("group").alias("g"), "blocks", "end", "all"))
    everyone = F.sequence(F.lit(0).cast("long"), F.col("all") - 1)
    elsewhere = F.filter(everyone, lambda b: F.col("g").isNull() | (b < F.col("end") - F.col("blocks")) | (b >= F.col("end")))
    rest = (placed.join(ranges, (F.col("family") == F.col("f")) & F.col("group").eqNullSafe(F.col("g")))
            .withColumn("own", F.col("end") - F.col("blocks") + own).withColumn("others", elsewhere))
    return links.unionByName(compared(docs, rest, words, percent))


def linked(sets: list[bytes], percent: int) -> np.ndarray:
    """For every set the smallest index it is connected to, by exact comparison of all."""
    sizes = np.array([len(s) // 8 for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, used = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True, return_counts=True)
    common = used[column] > 1
    owner, column = owner[common], (np.cumsum(used > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    width = max(64, (1 << 22) // len(sets))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owner[low:high], column[low:high] - start] = 1
        both += part @ part.T
    a, b = np.nonzero(np.triu(100 * both.astype(float) >= percent * (sizes[:, None] + sizes - both), 1))
    return merged_labels(len(sets), a, b)


def near_copy_components(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id (its smallest id) and kept."""
    ship_package(docs.sparkSession)
    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    known = plain.filter("doc_id IS NOT NULL")
    sketches = written(sketch_texts(known, words), "sketches")
    classes = written(sketches.filter("n_shingles > 0").groupBy("one", "two", "n_shingles")
                      .agg(F.min(F.struct("doc_id", "registers")).alias("first"))
                      .select("one", "two", "n_shingles", "first.*"), "classes")
    families = (connected(candidate_links(classes, percent))
                .join(classes.select(F.col("doc_id").alias("node"), "n_shingles"), "node"))
    components = connected(true_links(known, written(families, "families"), words, percent))
    found = classes.join(components, F.col("doc_id") == F.col("node"), "left").select(
        "one", "two", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    rows = sketches.join(found, ["one", "two", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    alone = sketch_texts(plain.filter("doc_id IS NULL").withColumn("doc_id", F.lit(0).cast("long")), words).select(
        F.lit(None).cast("long").alias("doc_id"), "n_shingles", F.lit(None).cast("long").alias("component_id"))
    return rows.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one text of each component, with all their columns.

    Every row counts for itself, whatever its id.
    """
    rows = written(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered-docs")
    marks = near_copy_components(rows.select("row", F.col("doc")[text].alias("text")), words, percent, "row")
    dropped = written(marks.filter("NOT kept").select("doc_id"), "dropped")
    return rows.join(if_small(dropped), F.col("row") == F.col("doc_id"), "left_anti").select("doc.*")
