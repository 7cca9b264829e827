"""Every column of the queries over whole tables, against plain Python on made-up rows."""

import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pytest

from reelstats.llm import queries as Q

LINES = ["Write to ann.lee@mail.example.org or +49 (30) 1234-5678, please.", "Host 10.0.0.255 but not 10.0.0.256.",
         "Card 4111 1111 1111 1111, not 4111 1111 1111 1112.", "Plain words without anything in them"]
SPACE = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(6)
    words = lambda n: " ".join(rng.choice(["sun", "Moon", "étoile", "4", "rain,", "over"], n))
    rows = {n: f"{LINES[n % 4]} {words(int(rng.integers(0, 400)))}" for n in range(60)}
    shared = words(90)
    rows |= {n: f"{words(30)} {shared} {words(10)}" for n in range(60, 70)}
    return rows | {70: None, 71: "", 72: "two words", 73: "TWO words", 74: rows[5].upper(), 75: rows[5], 76: rows[5] + " end"}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(n, t, ["web", "books", None][n % 3 if n > 30 else 0]) for n, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder


def by_id(df):
    return {r[0]: r.asDict() for r in df.collect()}


def test_packed_sequences(spark, folder, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found, windows = collections.defaultdict(list), collections.defaultdict(list)
    for r in Q.packed_sequences(spark, folder).collect():
        found[r.doc_id].append((r.start, r.length, r.ids_crc32, r.doc_tokens))
        windows[r.sequence_id].append((r.offset, r.length))
    assert set(found) == set(texts)
    for n, text in texts.items():
        ids, end = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for start, length, crc, tokens in sorted(found[n]):
            assert (start, crc, tokens) == (end, zlib.crc32(ids[start:start + length].tobytes()), len(ids))
            end += length
        assert end == len(ids)
    for pieces in windows.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_source_mix(spark, folder, texts):
    found = by_id(Q.source_mix(spark, folder))
    source = {n: ["web", "books", None][n % 3 if n > 30 else 0] for n in texts}
    sizes = {n: len(re.findall(SPACE, t or "")) for n, t in texts.items()}
    totals = collections.Counter()
    for n, size in sizes.items():
        totals[source[n]] += size
    order = sorted(totals, key=lambda s: (s is None, s or ""))
    weight, target, free, left = dict(zip(order, (5, 2, 1))), {}, set(order), sum(totals.values())
    while free:  # what a source can't take goes to the others by their weights
        share = {s: left * weight[s] / sum(weight[o] for o in free) for s in free}
        full = {s for s in free if share[s] > 3 * totals[s]}
        target |= {s: 3 * totals[s] for s in full} or share
        left, free = left - sum(3 * totals[s] for s in full), free - full if full else set()
    taken = collections.Counter()
    for n in texts:
        r = found[n]
        assert (r["size"], r["source_size"]) == (sizes[n], totals[source[n]]) and r["target"] == pytest.approx(target[source[n]])
        assert 0 <= r["taken"] <= 3 * sizes[n]
        taken[source[n]] += r["taken"]
    assert all(abs(taken[s] - target[s]) <= max(sizes.values()) for s in order)


def personal(text):
    """Spans of the four base kinds by plain patterns."""
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0

    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15)}
    return {kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text or "") if good(m[0])]
            for kind, (pattern, good) in kinds.items()}


def test_personal_data(spark, folder, texts):
    found = by_id(Q.personal_data_spans(spark, folder))
    for n, text in texts.items():
        base = personal(text)
        spans = [s for kind in base.values() for s in kind]
        assert [found[n][f"n_{kind}"] for kind in base] == [len(s) for s in base.values()]
        assert found[n]["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(found[n]["spans"].split(","))


def test_exact_copies(spark, folder, texts):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    groups = collections.defaultdict(list)
    for n, text in texts.items():
        groups[lower(text)].append(n)
    expected = {n: {"doc_id": n, "keep_id": max(group), "group_size": len(group), "kept": n == max(group),
                    "text_sha256": hashlib.sha256(text.encode()).hexdigest()} for text, group in groups.items() for n in group}
    assert by_id(Q.exact_copy_groups(spark, folder)) == expected


def test_near_copies(spark, folder, texts):
    def shingles(text):
        words = re.findall(SPACE, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()

    sets = {n: shingles(t) for n, t in texts.items()}
    label = {n: n for n in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    label[a] = min(label[a], label[b])
        if all(label[label[n]] == label[n] for n in texts):
            break
    assert by_id(Q.near_copy_groups(spark, folder)) == {
        n: {"doc_id": n, "n_shingles": len(sets[n]), "component_id": label[n], "kept": label[n] == n} for n in texts}


def test_repeated_passages(spark, folder, texts):
    raw = {n: (t or "").encode() for n, t in texts.items()}
    seen = collections.Counter(t[k:k + 200] for t in raw.values() for k in range(len(t) - 199))
    found = by_id(Q.passages_removed(spark, folder))
    for n, text in raw.items():
        gone = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - 199):
            if seen[text[k:k + 200]] > 1:
                gone[k:k + 200] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert found[n] == {"doc_id": n, "n_bytes": len(text), "n_removed": int(gone.sum()),
                            "n_spans": int((np.diff(np.r_[False, gone].astype(int)) == 1).sum()), "kept_sha256": hashlib.sha256(kept).hexdigest()}


def test_nearest_vectors(spark, scratch):
    rng = np.random.default_rng(9)
    vectors = {n: rng.normal(size=6).astype(np.float32).tolist() for n in range(160)}
    vectors |= {n: vectors[3] for n in range(90, 97)}
    rows = [*vectors.items(), (200, None), (250, [float("nan")] * 6)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    whole = {n: np.floor(256 * np.array(v, float)).astype(int) for n, v in vectors.items()}
    expected = []
    for q in range(0, 160, 50):
        best = sorted((-int(whole[q] @ v), n) for n, v in whole.items() if n != q)[:5]
        expected += [(q, rank, n, -score) for rank, (score, n) in enumerate(best, 1)]
    assert sorted(map(tuple, Q.nearest_vectors(spark, scratch).collect())) == expected


def test_graded_documents(spark, scratch):
    """Made-up texts whose grade shows in their words: all rows come back, and better ones rank higher."""
    rng = np.random.default_rng(1)
    kinds = ["rude awful insult", "click buy cheap junk", "careful clear useful lesson"]
    rows = [(n, " ".join(rng.choice(kinds[n % 3].split() + ["the", "and", "of"], 40))) for n in range(600)] + [(600, None), (601, "")]
    labels = [(n, int(n % 3 == 2), int(n % 3 == 0)) for n in range(0, 400)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    found = by_id(Q.graded_documents(spark, scratch))
    assert set(found) == set(range(602))
    grade = [np.array([found[n]["expected_grade"] for n in range(400, 600) if n % 3 == k]) for k in range(3)]
    assert grade[0].max() < grade[1].min() and grade[1].max() < grade[2].min()
    assert all(0 <= r["tail_probability"] <= 1 and 0 <= r["expected_grade"] <= 2 for r in found.values())


def test_judged_urls(spark, scratch):
    urls = ["http://a.example.org/en/1/x?q", "https://EXAMPLE.org/es/", "http://x.com/fr/a#b", "http://x.com/de/a", "http://b.net/", "none", None]
    rules = ["example.org/en/1", "example.org/es/", "com/fr/", "com/de/", None, None, None]
    parts = [("a.example.org", "/en/1/x"), ("example.org", "/es/"), ("x.com", "/fr/a"), ("x.com", "/de/a"), ("b.net", "/"), ("", ""), ("", "")]
    spark.createDataFrame([(n, u, None) for n, u in enumerate(urls)], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    found = by_id(Q.judged_urls(spark, scratch))
    verdicts = ["block", "block", "allow", "block", "allow", "allow", "allow"]
    assert [(found[n]["host"], found[n]["path"], found[n]["rule"], found[n]["verdict"]) for n in range(7)] == [
        (*part, rule, verdict) for part, rule, verdict in zip(parts, rules, verdicts)]
