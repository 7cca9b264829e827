"""Quality classifier: ordinal regression on graded ratings.

A text becomes hashed features with one weight each, shared by all grades.  Ordered
thresholds on their sum give the probability of every grade (a cumulative-link model), from
them the expected grade and the probability of reaching a wanted grade, which selects.

The model is fitted on at most about ``FIT_ROWS`` rated rows, drawn by a hash of their id;
all documents are scored.  A null or empty text has no features, so the thresholds alone
decide.  Rated ids that repeat or have no document don't matter; without any rating all
documents get the same score.  An empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.session import ship_package

FIT_ROWS = 10_000
SLOTS = 1 << 18
STEPS = 100
RATE = 0.4
RIDGE = 0.7

# Grades of the ratings: 0 toxic, 1 poor, 2 good.
GRADES = 3
WANTED_GRADE = 2
LEAST_PROBABILITY = 0.6

WORDS = re.compile(r"\w+")
MARKS = re.compile(r"[^\w\s]+")


@dataclass(frozen=True)
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray  # ascending; grade k or less has the odds exp(thresholds[k] - score)

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """Probability of reaching grade 1, 2, ... in one column each."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values of a text: words in lower case, runs of marks and a few habits.

    The value is the root of the feature's share among all words, so rare words of a
    long text still count.
    """
    words = WORDS.findall(text)
    counts = Counter(map(str.lower, words))
    counts.update(" " + run[:8] for run in MARKS.findall(text))
    counts["  capitals"] = sum(map(str.isupper, words))
    counts["  repeats"] = sum(map(str.__eq__, words, words[1:]))
    slots = np.fromiter((crc32(name.encode("utf-8", "replace")) % SLOTS for name in counts), np.int32, len(counts))
    values = np.sqrt(np.fromiter(counts.values(), np.float32, len(counts)) / max(len(words), 1))
    return slots, values.astype(np.float32)


def fit_ordinal(rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, number: int = GRADES) -> OrdinalModel:
    """Maximum likelihood with a ridge penalty, by Adam over all ``rows`` at each step."""
    weights, gaps = np.zeros(SLOTS), np.r_[-2.0, np.zeros(number - 2)]  # first threshold, logs of the steps above
    if not rows:
        return OrdinalModel(weights.astype(np.float32), gaps[0] + np.r_[0, np.cumsum(np.exp(gaps[1:]))])
    used, slots = np.unique(np.concatenate([s for s, _ in rows]), return_inverse=True)
    values = np.concatenate([v for _, v in rows])
    lengths = np.array([len(s) for s, _ in rows])
    row = np.repeat(np.arange(len(rows)), lengths)
    state = np.r_[np.zeros(len(used)), gaps]
    mean, spread = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, STEPS + 1):
        own, gaps = state[:len(used)], state[len(used):]
        limits = np.r_[-np.inf, gaps[0] + np.r_[0, np.cumsum(np.exp(gaps[1:]))], np.inf]
        score = np.bincount(row, values * own[slots], len(rows))
        with np.errstate(over="ignore"):
            upper = 1 / (1 + np.exp(score - limits[grades + 1]))
            lower = 1 / (1 + np.exp(score - limits[grades]))
        share = np.maximum(upper - lower, 1e-9)
        up, down = upper * (1 - upper) / share, lower * (1 - lower) / share
        by_limit = (np.bincount(grades, down, number)[1:] - np.bincount(grades, up, number)[:-1]) / len(rows)
        by_gap = np.r_[by_limit.sum(), np.exp(gaps[1:]) * by_limit[::-1].cumsum()[::-1][1:]]
        by_weight = np.bincount(slots, values * ((up - down) / len(rows))[row], len(used)) + RIDGE * own / len(rows)
        slope = np.r_[by_weight, by_gap]
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        rate = RATE * min(1.0, 2 * (1 - step / (STEPS + 1)))
        state = state - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-7)
    weights[used], gaps = state[:len(used)], state[len(used):]
    return OrdinalModel(weights.astype(np.float32), gaps[0] + np.r_[0, np.cumsum(np.exp(gaps[1:]))])


def fit_on_ratings(docs: DataFrame, ratings: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   fit_rows: int = FIT_ROWS) -> OrdinalModel:
    """Fit on ``ratings`` (doc_id, grade); texts come from ``docs``."""
    ship_package(docs.sparkSession)
    rated = ratings.filter("doc_id IS NOT NULL AND grade IS NOT NULL")
    share = min(1.0, fit_rows / max(1, rated.count()))
    drawn = (rated.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
             .groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade")))

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [features(t) for t in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "grade": frame["grade"],
                                "slots": [s.tobytes() for s, _ in found], "values": [v.tobytes() for _, v in found]})

    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    sample = (texts.join(F.broadcast(drawn), "doc_id")
              .mapInPandas(extract, "doc_id long, grade int, slots binary, values binary").toPandas()
              .sort_values(["doc_id", "slots"]))
    rows = [(np.frombuffer(s, np.int32), np.frombuffer(v, np.float32))
            for s, v in zip(sample["slots"], sample["values"])]
    return fit_ordinal(rows, sample["grade"].to_numpy(np.int64))


def grade_documents(docs: DataFrame, model: OrdinalModel, text: str = "text", wanted: int = WANTED_GRADE,
                    least: float = LEAST_PROBABILITY) -> DataFrame:
    """(doc, expected_grade, tail_probability, kept) for every row; doc is the row as it was."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<expected_grade: double, tail_probability: double>")
    def grade(texts: pd.Series) -> pd.DataFrame:
        found = (features(t) for t in texts)
        scores = np.fromiter((float(shared.value.weights[s] @ v) for s, v in found), float, len(texts))
        reached = shared.value.at_least(scores)
        return pd.DataFrame({"expected_grade": reached.sum(axis=1), "tail_probability": reached[:, wanted - 1]})

    return (docs.select(F.struct("*").alias("doc"), grade(F.coalesce(F.col(text), F.lit(""))).alias("grade"))
            .select("doc", "grade.*", (F.col("grade.tail_probability") >= least).alias("kept")))
