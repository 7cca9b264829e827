"""Removing passages that occur more than once, byte by byte.

A position's bucket holds all positions followed by the same bytes.  As in suffix sorting by
bucket-pointer refinement, the buckets of short strings are refined with the bucket identifiers
found at later offsets: the identifier for 2k bytes comes from those for k bytes at the position
and k further on, and each step reuses the last one's.  Identifiers are 64-bit codes of the
content, so all tasks name a bucket alike and no global ranking is needed.

Sorting every position of a corpus would move many times its size.  Instead the positions of a
text are cut into runs: neighbours whose strings of ``length`` bytes have the same smallest
q-gram bucket inside.  Equal strings always fall under the same q-gram, wherever they are.

1. A q-gram bucket with one run has nothing to compare.
2. Runs that are equal as a whole are repeated as a whole.
3. Only where a bucket holds different runs, one of each goes on to be refined to single
   positions: bucket by bucket in memory, or by ordinary grouping for very common q-grams.

Texts are taken as UTF-8 bytes, a null text as empty; matches don't cross texts, but a string
may repeat within one.  Every row gives one, whatever its id.  Long texts are worked through piece
by piece, so memory holds them but not their identifiers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.grouped import map_whole_groups
from reelstats.llm.near_copies import POWER, STEP, mixed
from reelstats.llm.shared import if_small, written
from reelstats.session import ship_package

LENGTH = 200
GRAM = 32
COMMON_RUNS = 2048       # buckets with more different runs are refined by grouping
SPANS = 200_000          # spans to remove that may be broadcast
PIECE = 1 << 21          # bytes of a long text that are compared at a time
SLIM_ROWS = 1_000_000    # rows of one number that may be broadcast

RUN = "doc long, start int, windows int, bucket long, content long, inner boolean"


def bucket_codes(raw: np.ndarray, length: int) -> np.ndarray:
    """The bucket identifier of ``length`` bytes at every position that has so many."""
    codes, known = mixed(raw.astype(np.uint64) + np.uint64(1)), 1
    while known < length:
        later = min(known, length - known)
        codes = mixed(codes[:-later] * STEP + codes[later:])
        known += later
    return codes


def sliding_minimum(codes: np.ndarray, width: int) -> np.ndarray:
    known = 1
    while known < width:
        later = min(known, width - known)
        codes, known = np.minimum(codes[:-later], codes[later:]), known + later
    return codes


def runs_of(raw: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """(start, windows, bucket, content, inner) of every run; inner: it repeats a string itself."""
    codes = bucket_codes(raw, length)
    least = sliding_minimum(bucket_codes(raw, gram), length - gram + 1)
    starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    sizes = np.diff(np.r_[starts, len(least)])
    place = np.arange(len(least)) - np.repeat(starts, sizes)
    content = mixed(np.add.reduceat(codes * np.cumprod(np.full(sizes.max(), POWER))[place], starts))
    inner = np.zeros(len(starts), bool)
    ordered = np.sort(codes)
    if (ordered[1:] == ordered[:-1]).any():
        run = np.repeat(np.arange(len(starts)), sizes)
        order = np.lexsort((codes, run))
        same = (codes[order][1:] == codes[order][:-1]) & (run[order][1:] == run[order][:-1])
        inner[run[order][1:][same]] = True
    return starts, sizes, least[starts], content, inner


def pieces(size: int, length: int) -> Iterator[tuple[int, int]]:
    """Start and end of pieces of ``size`` bytes such that each string of ``length`` lies in exactly one."""
    for start in range(0, size - length + 1, PIECE):
        yield start, min(size, start + PIECE + length - 1)


def codes_in_runs(raw: np.ndarray, runs: list[tuple[int, int]], length: int) -> Iterator[np.ndarray]:
    """The identifiers of the positions of each run (start, windows) in rising order."""
    known, codes = (0, 0), None
    for start, windows in runs:
        if codes is None or start + windows + length - 1 > known[1]:
            known = start, min(len(raw), max(start + PIECE, start + windows) + length - 1)
            codes = bucket_codes(raw[slice(*known)], length).view(np.int64)
        yield codes[start - known[0]:start - known[0] + windows].copy()


def find_runs(texts: DataFrame, length: int, gram: int) -> DataFrame:
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in range(0, len(frame), 1000):
                found = []
                for doc, text in zip(frame["doc"].iloc[part:part + 1000], frame["text"].iloc[part:part + 1000]):
                    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
                    for start, end in pieces(len(raw), length):
                        runs = runs_of(raw[start:end], length, gram)
                        found.append((np.full(len(runs[0]), doc), runs[0] + start, *runs[1:]))
                if found:
                    columns = [np.concatenate(c) for c in zip(*found)]
                    yield pd.DataFrame({"doc": columns[0], "start": columns[1], "windows": columns[2],
                                        "bucket": columns[3].view(np.int64), "content": columns[4].view(np.int64),
                                        "inner": columns[5]})

    return texts.mapInPandas(cut, RUN)


def window_codes(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The identifiers of all positions of the ``wanted`` runs (doc, runs)."""
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in range(0, len(frame), 500):
                rows = []
                for doc, text, runs in zip(*(frame[c].iloc[part:part + 500] for c in ("doc", "text", "runs"))):
                    raw, runs = np.frombuffer(text.encode("utf-8", "replace"), np.uint8), sorted(runs, key=lambda r: r["start"])
                    codes = codes_in_runs(raw, [(r["start"], r["windows"]) for r in runs], length)
                    rows += [(doc, r["start"], r["bucket"], r["copied"], c) for r, c in zip(runs, codes)]
                yield pd.DataFrame(rows, columns=["doc", "start", "bucket", "copied", "codes"])

    return texts.join(wanted, "doc").mapInPandas(
        read, "doc long, start int, bucket long, copied boolean, codes array<long>")


def repeated_spans(texts: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """(doc, start, end) that together cover all repeated strings of texts (doc, text)."""
    runs = written(find_runs(texts, length, gram), "runs")
    several = written(runs.groupBy("bucket").agg(F.count("*").alias("n"), F.max("inner").alias("inner"))
                      .filter("n > 1 OR inner").select("bucket"), "buckets")
    compared = written(runs.join(if_small(several, SLIM_ROWS), "bucket", "left_semi"), "compared-runs")
    contents = written(compared.groupBy("bucket", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc", "start", "windows", "inner")).alias("first")), "contents")
    copied = contents.filter("copies > 1").select("bucket", "content")
    whole = (compared.join(copied, ["bucket", "content"], "left_semi")
             .select("doc", "start", (F.col("start") + F.col("windows") + (length - 1)).alias("end")))

    different = contents.groupBy("bucket").agg(F.count("*").alias("different"))
    # Whatever is copied as a whole only shows that its strings occur elsewhere.
    unclear = written(contents.join(different, "bucket").filter("different > 1 OR (copies = 1 AND first.inner)")
                      .select("first.doc", "first.start", "first.windows", "bucket", "different",
                              (F.col("copies") > 1).alias("copied")), "unclear-runs")

    def refined(which: Column) -> DataFrame:
        wanted = (unclear.filter(which).groupBy("doc")
                  .agg(F.collect_list(F.struct("start", "windows", "bucket", "copied")).alias("runs")))
        return window_codes(texts, written(wanted, "wanted-runs"), length)

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        sizes = frame["codes"].map(len).to_numpy()
        owner = np.repeat(np.arange(len(frame)), sizes)
        copied = frame["copied"].to_numpy(bool)
        _, place = np.unique(np.concatenate(frame["codes"].to_list()), return_inverse=True)
        again = (np.bincount(place, 1 + copied[owner])[place] > 1) & ~copied[owner]
        position = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + frame["start"].to_numpy()[owner]
        owner, position = owner[again], position[again]
        new = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (position[1:] != position[:-1] + 1)][:len(owner)])
        last = np.r_[new[1:], len(owner)][:len(new)] - 1
        return pd.DataFrame({"doc": frame["doc"].to_numpy()[owner[new]], "start": position[new],
                             "end": position[last] + length})

    spans = "doc long, start int, end int"
    rare = map_whole_groups(refined(F.col("different") <= COMMON_RUNS), ["bucket"], ["doc", "start"], compare, spans)
    common = refined(F.col("different") > COMMON_RUNS).select(
        "doc", "start", "copied", F.posexplode("codes").alias("place", "code"))
    again = (common.groupBy("code").agg(F.sum(F.when(F.col("copied"), 2).otherwise(1)).alias("n"))
             .filter("n > 1").select("code"))
    single = (common.filter("NOT copied").join(again, "code", "left_semi")
              .select("doc", (F.col("start") + F.col("place")).alias("start"),
                      (F.col("start") + F.col("place") + length).alias("end")))
    return whole.unionByName(rare).unionByName(single)


def joined_spans(spans: Column) -> Column:
    """Sorted spans (start, end) with those that overlap or touch made one."""
    def add(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last.start.alias("start"), F.greatest(last.end, span.end).alias("end"))
        return F.when(last.end >= span.start, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))
                      ).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(spans, F.array().cast("array<struct<start: int, end: int>>"), add)


def keyed_rows(docs: DataFrame) -> DataFrame:
    """docs (doc_id, text) with a key ``doc`` of their own: the id if all are different whole numbers."""
    if docs.schema["doc_id"].dataType.simpleString() in ("bigint", "int"):
        ids = docs.groupBy("doc_id").agg(F.count("*").alias("n")).filter("n > 1 OR doc_id IS NULL")
        if ids.isEmpty():
            return docs.withColumn("doc", F.col("doc_id").cast("long"))
    return written(docs.withColumn("doc", F.monotonically_increasing_id()), "keyed-texts")


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, doc_id: str = "doc_id",
                             text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, removed (spans of byte offsets) and kept (bytes)."""
    ship_package(docs.sparkSession)
    plain = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    keyed = keyed_rows(plain)
    spans = written(repeated_spans(keyed.select("doc", "text"), length)
                    .groupBy("doc").agg(joined_spans(F.array_sort(F.collect_set(F.struct("start", "end")))).alias("removed")),
                    "removed-spans")

    @F.pandas_udf("binary")
    def keep(texts: pd.Series, removed: pd.Series) -> pd.Series:
        kept = []
        for text, spans in zip(texts, removed):
            raw, rest, done = text.encode("utf-8", "replace"), [], 0
            for span in spans:
                rest.append(raw[done:span["start"]])
                done = span["end"]
            kept.append(b"".join([*rest, raw[done:]]))
        return pd.Series(kept, dtype=object)

    none = F.array().cast("array<struct<start: int, end: int>>")
    few = (spans.agg(F.sum(F.size("removed"))).first()[0] or 0) <= SPANS
    return (keyed.join(F.broadcast(spans) if few else spans, "doc", "left").withColumn("removed", F.coalesce("removed", none))
            .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "removed",
                    F.when(F.size("removed") > 0, keep("text", "removed"))
                    .otherwise(F.col("text").cast("binary")).alias("kept")))
