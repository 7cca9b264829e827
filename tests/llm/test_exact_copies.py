import collections
import hashlib
import string

from pyspark.sql import functions as F

from reelstats.llm.exact_copies import drop_exact_copies, frequent_winners, mark_exact_copies, text_digest

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def groups(rows):
    out = collections.defaultdict(list)
    for r in rows:
        out[(r.text or "").translate(LOWER)].append(r.doc_id)
    return out


def test_marks_match_a_plain_grouping(odd_docs):
    truth = {hashlib.sha256(k.encode()).hexdigest(): v for k, v in groups(odd_docs.collect()).items()}
    # A large share makes no text frequent, a small one nearly all: both ways agree.
    for share in (0.9, 0.1, 0.001):
        rows = mark_exact_copies(odd_docs, share=share).collect()
        assert len(rows) == odd_docs.count()
        kept = collections.Counter(r.text_sha256 for r in rows if r.kept)
        assert kept == dict.fromkeys(truth, 1)
        for r in rows:
            ids = truth[r.text_sha256]
            assert r.doc_id in ids and r.group_size == len(ids)
            assert r.keep_id == max((i for i in ids if i is not None), default=None)


def test_dropping_keeps_one_whole_row_of_each_text(odd_docs):
    for share in (0.9, 0.01):
        kept = drop_exact_copies(odd_docs, share=share)
        assert kept.columns == odd_docs.columns
        rows = kept.collect()
        truth = groups(odd_docs.collect())
        assert len(rows) == len(truth)
        for r in rows:
            ids = truth[(r.text or "").translate(LOWER)]
            assert r.doc_id == max((i for i in ids if i is not None), default=None)


def test_frequent_texts_are_few_and_counted_exactly(spark):
    rows = spark.range(1000).selectExpr("id AS rank", "IF(id % 3 = 0, 'hot', CAST(id AS string)) AS digest")
    winners = {r.digest: r for r in frequent_winners(rows, 0.05).collect()}
    assert len(winners) <= 20 and winners["hot"].copies == 334 and winners["hot"].best == 999


def test_frequent_digest_at_the_start_of_partitions_is_found(spark):
    texts = spark.range(0, 30_000, 1, 4).selectExpr("id AS rank", "IF(id % 7500 < 2500, 'hot', CAST(id AS string)) AS text")
    winners = frequent_winners(texts.select("rank", text_digest(F.col("text")).alias("digest"))).collect()
    hot = hashlib.sha256(b"hot").digest()
    assert [(r.copies, r.best) for r in winners if r.digest == hot] == [(10_000, 24_999)]


def test_empty_table(no_docs):
    assert mark_exact_copies(no_docs).count() == 0
    assert drop_exact_copies(no_docs).count() == 0
