"""Packing documents into training sequences of equal length.

A document longer than a window fills whole windows by itself; what is left of it joins
the rest of the batch.  Each batch of leftovers is spread over windows by Karmarkar-Karp
multiway differencing: the two partial partitions with the largest imbalance are merged,
the fullest windows of one with the emptiest of the other, until one near-equal partition
is left.  If a window exceeds the capacity, the batch is spread again over one more.

A null text counts as empty, and every document ends with one end id, so an empty one has
one id.  Repeated rows are packed each.  An empty table gives no rows.  Batches follow the
partitions of the input, which a rerun of a lost task reads again in the same order; no row
is shuffled.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
from array import array
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.session import ship_package

# How the byte-level vocabulary splits text before merging.
CONTRACTIONS = "'(?:[sdmt]|ll|ve|re)"
PIECES = rf"{CONTRACTIONS}| ?\p{{L}}++| ?\p{{N}}++| ?[^\s\p{{L}}\p{{N}}]++|\s++$|\s+(?!\S)|\s"
# The same for text without two white-space characters in a row, in half the time.
SINGLE_SPACED = rf"{CONTRACTIONS}| ?\p{{L}}+| ?\p{{N}}+| ?[^\s\p{{L}}\p{{N}}]+|\s"
DOUBLE_SPACE = re.compile(r"\s\s")
# The patterns above may step back through a run of white space; very long ones exceed their stack.
LONG_SPACE = re.compile(r"\s{10000}")

END_ID = 1
CAPACITY = 2048
BATCH_WINDOWS = 128

PACKED = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@functools.lru_cache(maxsize=2)
def byte_encoder(vocabulary: str) -> Callable[[str], list[int]]:
    """Encode text with a byte-level BPE vocabulary in the JSON format of ``tokenizers``.

    A token that the file adds to the vocabulary, such as an end mark, has its own id in a text.
    """
    import tiktoken
    import tokenizers

    # The file writes printable bytes as themselves and the others as characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
    content = json.loads(vocabulary)
    added = {token["content"]: token["id"] for token in content["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): rank
             for token, rank in content["model"]["vocab"].items() if token not in added}
    full, quick = (tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens=added)
                   for name, pattern in (("full", PIECES), ("quick", SINGLE_SPACED)))
    patient = tokenizers.Tokenizer.from_str(vocabulary)  # slower, but takes any text

    def encode(text: str) -> list[int]:
        if not DOUBLE_SPACE.search(text):
            return quick.encode(text, allowed_special="all")
        if LONG_SPACE.search(text):
            return patient.encode(text, add_special_tokens=False).ids
        return full.encode(text, allowed_special="all")

    return encode


def near_equal_parts(sizes: Sequence[int], parts: int) -> list[tuple[int, list[int]]]:
    """Karmarkar-Karp differencing: at most ``parts`` non-empty (sum, indices of sizes)."""
    def entry(partial: list, order: int) -> tuple:
        lowest = partial[-1][0] if len(partial) == parts else 0
        return lowest - partial[0][0], order, partial

    heap = [entry([(size, [k])], k) for k, size in enumerate(sizes)]
    heapq.heapify(heap)
    order = len(heap)
    while len(heap) > 1:
        one, other = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        alone = parts - len(other)  # the fullest of ``one`` meet windows that ``other`` leaves empty
        merged = one[:alone] + other[:max(0, parts - len(one))]
        merged += [(a + b, x + y) for (a, x), (b, y) in zip(one[alone:], reversed(other))]
        merged.sort(key=lambda part: -part[0])
        heapq.heappush(heap, entry(merged, order))
        order += 1
    return heap[0][2] if heap else []


def spread(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Indices of ``sizes`` by window, no window above ``capacity``."""
    windows = -(-sum(sizes) // capacity)
    while True:
        parts = near_equal_parts(sizes, windows)
        if not parts or parts[0][0] <= capacity:
            return [members for _, members in parts]
        windows += 1


def pack_documents(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text",
                   capacity: int = CAPACITY, end_id: int = END_ID,
                   batch_windows: int = BATCH_WINDOWS) -> DataFrame:
    """Pack all ``docs``; ``vocabulary`` is the path of the tokenizer's JSON file.

    One row per piece of a document: doc_id, start (its ids before the piece), length, ids
    (little-endian 32-bit), doc_tokens (all its ids, the end id included), sequence_id and
    offset in the sequence.
    """
    ship_package(docs.sparkSession)
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = byte_encoder(shared.value)
        sequence = TaskContext.get().partitionId() << 32
        rows: list[tuple] = []
        left: list[tuple] = []
        total = 0

        def flush() -> None:
            nonlocal sequence, left, total
            for members in spread([length for _, _, length, _, _ in left], capacity):
                offset = 0
                for k in members:
                    rows.append((*left[k], sequence, offset))
                    offset += left[k][2]
                sequence += 1
            left, total = [], 0

        for frame in frames:
            for key, words in zip(frame["doc_id"], frame["text"]):
                ids = array("I", encode(words))
                ids.append(end_id)
                tokens = len(ids)
                whole = tokens - tokens % capacity
                for start in range(0, whole, capacity):
                    rows.append((key, start, capacity, ids[start:start + capacity].tobytes(), tokens, sequence, 0))
                    sequence += 1
                if whole < tokens:
                    left.append((key, whole, tokens - whole, ids[whole:].tobytes(), tokens))
                    total += tokens - whole
                if total >= batch_windows * capacity - capacity // 8:
                    flush()
            if rows:
                yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})
                rows.clear()
        flush()
        if rows:
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    columns = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # A null id would turn the others into floating-point numbers on their way to pandas.
    keyed = plain.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text")
    packed = keyed.mapInPandas(pack, PACKED)
    return packed.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))


NO_ID = -(2 ** 63)
