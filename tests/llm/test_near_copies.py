import collections
import math
import re

import numpy as np
import pandas as pd
import pytest

from reelstats.llm import near_copies
from reelstats.llm.grouped import map_whole_groups, merged_labels
from reelstats.llm.near_copies import drop_near_copies, may_be_similar, near_copy_components, registers
from reelstats.llm.shared import connected


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def brute(rows, words, percent):
    sets = {i: shingles(t, words) for i, t in rows}
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for n, i in enumerate(ids):
        for j in ids[:n]:
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((top(i), top(j)))
                root[high] = low
    return {i: (len(sets[i]), top(i)) for i in ids}


def made_up_corpus(seed):
    """Invented texts: a large family of edited copies, chains, exact copies and short ones."""
    rng = np.random.default_rng(seed)
    word = lambda: "".join(rng.choice(list("abcdefgh"), 4))
    base = [word() for _ in range(120)]
    texts = ["", " ", None, "one", "ONE", "one two", "one  two\n", "a b c", "A b C", "x" * 20_000]
    for n in range(150):
        copy = list(base)
        for k in rng.integers(0, 120, int(rng.integers(0, 9))):
            copy[k] = word()
        texts.append(" ".join(copy))
    chain = [word() for _ in range(80)]
    for n in range(12):
        texts.append("\t".join(chain))
        chain = chain[2:] + [word(), word()]
    texts += [" ".join(word() for _ in range(60)) for _ in range(60)] + texts[20:60]
    return [(int(i), t) for i, t in zip(rng.permutation(len(texts)) * 3, texts)]


@pytest.mark.parametrize("words,percent,block", [(3, 85, 512), (5, 80, 16)])
def test_components_match_brute_force(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", block)  # a small one splits bands and families
    rows = made_up_corpus(words)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copy_components(df, words, percent).collect()}
    assert found == brute(rows, words, percent)


def test_odd_rows(odd_docs, no_docs):
    rows = near_copy_components(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    kept = drop_near_copies(odd_docs)
    # One of each text stays; those without words are no copies of each other.
    words = lambda text: tuple(sorted(shingles(text, 5)))
    number = collections.Counter(words(r.text) for r in odd_docs.collect())
    assert kept.columns == odd_docs.columns
    assert collections.Counter(words(r.text) for r in kept.collect()) == {w: 1 if w else n for w, n in number.items()}
    assert near_copy_components(no_docs).count() == 0 and drop_near_copies(no_docs).count() == 0


def test_a_text_of_its_own_stays_whatever_its_id(spark):
    first, other, last = (" ".join(f"{letter}{n}" for n in range(60)) for letter in "abc")
    rows = [(3, first), (5, first + " more"), (5, other), (7, last), (None, last)]
    kept = [r.text for r in drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()]
    assert len(kept) == 3 and {other, last} < set(kept) and set(kept) & {first, first + " more"}


def test_sketches_merge_and_tell_similarity():
    rng = np.random.default_rng(2)
    draw = lambda n: rng.integers(0, 2 ** 63, n).astype(np.uint64)
    common, pairs = draw(900), []
    for extra in (10, 50, 450):  # similarities 0.98, 0.9 and 0.5
        a, b = np.r_[common, draw(extra)], np.r_[common, draw(extra)]
        assert (np.maximum(registers(a), registers(b)) == registers(np.r_[a, b])).all()
        pairs.append((registers(a), registers(b), 900 + extra))
    one, other, size = (np.array(x) for x in zip(*pairs))
    assert may_be_similar(one, other, size, size, 0.7).tolist() == [True, True, False]


def test_connected_components(spark):
    rng = np.random.default_rng(4)
    pairs = [(int(a), int(b)) for a, b in rng.integers(0, 300, (220, 2))]
    pairs += [(k, k + 1) for k in range(400, 440)] + [(900, k) for k in range(700, 760)]
    a, b = np.array(pairs).T
    labels = merged_labels(1000, a, b)
    found = {r.node: r.component for r in connected(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {n: labels[n] for p in pairs if p[0] != p[1] for n in p}
    assert connected(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_arrive_whole(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        df = spark.range(500).selectExpr("id", "CAST(sqrt(id) AS int) % 9 AS k")
        count = lambda frame: frame.groupby("k", as_index=False).agg(n=("id", "size"))
        rows = map_whole_groups(df, ["k"], ["id"], count, "k int, n long").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    truth = pd.Series(np.sqrt(np.arange(500)).astype(int) % 9).value_counts()
    assert {r.k: r.n for r in rows} == truth.to_dict() and len(rows) == 9


def test_registers_rarely_drop_a_pair_at_the_limit():
    n, similarity = near_copies.REGISTERS, 0.8
    counts = [(larger, smaller) for larger in range(n + 1) for smaller in range(n + 1 - larger)]
    one = np.array([[1] * a + [0] * (n - a) for a, _ in counts])
    other = np.array([[0] * a + [1] * b + [0] * (n - a - b) for a, b in counts])
    same_size = np.ones(len(counts))
    kept = near_copies.may_be_similar(one, other, same_size, same_size, similarity - near_copies.SLACK)
    # The chance that a register of one set is larger than that of an equally large one.
    apart = -math.log1p(-(1 - similarity) / 2 * (1 - 1 / near_copies.BASE)) / math.log(near_copies.BASE)
    lost = sum(math.comb(n, a) * math.comb(n - a, b) * apart ** (a + b) * (1 - 2 * apart) ** (n - a - b)
               for (a, b), keep in zip(counts, kept) if not keep)
    assert lost < 2e-6
