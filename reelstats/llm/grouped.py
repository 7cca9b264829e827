"""Running Python over many small groups of rows that lie next to each other."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame


def map_whole_groups(df: DataFrame, keys: Sequence[str], sort: Sequence[str | Column],
                     function: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Deal ``df`` by ``keys`` and give ``function`` frames that hold whole groups, many at a time.

    Cheaper than one call a group when most have a few rows.  A group must fit in memory.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: list[pd.DataFrame] = []
        for frame in frames:
            if frame.empty:
                continue
            last = (frame[list(keys)] == frame[list(keys)].iloc[-1]).all(axis=1).to_numpy()
            cut = len(frame) - int(np.argmin(last[::-1])) if not last.all() else 0
            if cut == 0 and kept and (kept[-1][list(keys)].iloc[-1] == frame[list(keys)].iloc[0]).all():
                kept.append(frame)  # the open group goes on
                continue
            if kept or cut:
                yield function(pd.concat([*kept, frame.iloc[:cut]], ignore_index=True))
            kept = [frame.iloc[cut:]]
        if kept:
            yield function(pd.concat(kept, ignore_index=True))

    return df.repartition(*keys).sortWithinPartitions(*keys, *sort).mapInPandas(run, schema)


def merged_labels(number: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index connected to each of ``number`` items by the links ``a`` to ``b``."""
    labels = np.arange(number)
    while len(a):
        low = np.minimum(labels[a], labels[b])
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        labels = labels[labels]
        open_ = labels[a] != labels[b]
        a, b = a[open_], b[open_]
    while (labels[labels] != labels).any():
        labels = labels[labels]
    return labels
