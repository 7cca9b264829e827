import collections

import numpy as np
import pytest

from reelstats.llm import repeated_passages
from reelstats.llm.repeated_passages import remove_repeated_passages


def brute(rows, length):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = collections.Counter(t[k:k + length] for _, t in texts for k in range(len(t) - length + 1))
    out = []
    for i, t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - length + 1):
            if seen[t[k:k + length]] > 1:
                gone[k:k + length] = True
        edges = np.diff(np.r_[False, gone].astype(int))
        out.append((i, len(t), list(zip(np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist())),
                    bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(out, key=str)


def made_up_corpus(seed):
    """Invented texts that share passages, one of them in a third of all rows, and repeat themselves."""
    rng = np.random.default_rng(seed)
    text = lambda n: "".join(rng.choice(list("abcdeé  "), n))
    passages = [text(n) for n in (150, 190, 200, 201, 260, 700)]
    rows = [text(int(rng.integers(0, 300))) + passages[int(rng.integers(0, 6))] + text(int(rng.integers(0, 300)))
            for _ in range(60)]
    rows += [text(int(rng.integers(1, 50))) + passages[5] + text(5) for _ in range(60)]
    edited = text(1500)
    for _ in range(25):
        cut = int(rng.integers(0, 1500))
        rows.append(edited[:cut] + "X" + edited[cut + int(rng.integers(0, 3)):])
    rows += [None, "", "x" * 199, "x" * 200, "y" * 201, "z" * 3000, "ab " * 100, passages[0] * 3, text(900), rows[3], rows[90]]
    return list(enumerate(rows)) + [(3, rows[3]), (3, "same id"), (None, rows[5])]


@pytest.mark.parametrize("common, piece", [(2048, 1 << 21), (10, 1 << 21), (2048, 300), (10, 97)])
def test_matches_brute_force(spark, monkeypatch, common, piece):
    monkeypatch.setattr(repeated_passages, "COMMON_RUNS", common)
    monkeypatch.setattr(repeated_passages, "PIECE", piece)  # small ones cut most texts
    rows = made_up_corpus(common)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = [(r.doc_id, r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept))
             for r in remove_repeated_passages(df).collect()]
    assert sorted(found, key=str) == brute(rows, 200)


def test_texts_with_ids_of_their_own(spark):
    rows = [r for r in made_up_corpus(7) if r[0] is not None][:-2]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert sorted(((r.doc_id, r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in found), key=str) == brute(rows, 200)


def test_odd_rows(odd_docs, no_docs):
    assert remove_repeated_passages(odd_docs).count() == odd_docs.count()
    assert remove_repeated_passages(no_docs).count() == 0
