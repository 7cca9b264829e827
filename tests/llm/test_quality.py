import numpy as np
import pytest

from reelstats.llm.quality import features, fit_on_ratings, fit_ordinal, grade_documents

RUDE, NOISE = ["zorg", "blarg"], ["***", "!!"]


def made_up_texts(number, seed):
    """Invented words; grade 0 texts hold a rude one, grade 1 texts have marks behind many words."""
    rng = np.random.default_rng(seed)
    rows = []
    for n in range(number):
        grade = int(rng.integers(0, 3))
        words = ["".join(rng.choice(list("aeioulmnrst"), 5)) for _ in range(int(rng.integers(8, 80)))]
        if grade == 0:
            words[:: 20] = [RUDE[n % 2]] * len(words[:: 20])
        if grade == 1:
            words = [w + NOISE[n % 2] for w in words]
        rows.append((n, " ".join(words), grade))
    return rows


def test_held_out_accuracy(spark):
    rows = made_up_texts(1200, 1)
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int").repartition(4)
    model = fit_on_ratings(docs, docs.filter("doc_id < 800").selectExpr("doc_id", "kept AS grade"))
    assert list(model.thresholds) == sorted(model.thresholds)
    graded = grade_documents(docs.filter("doc_id >= 800"), model).collect()
    assert len(graded) == 400
    assert np.mean([r.kept == (r.doc.kept == 2) for r in graded]) > 0.95
    means = [np.mean([r.expected_grade for r in graded if r.doc.kept == g]) for g in range(3)]
    assert means[0] < means[1] < means[2]


def test_slopes_lead_to_the_best_fit():
    # One feature, symmetric grades: the thresholds end up symmetric around the middle score.
    rows = [(np.array([3], np.int32), np.array([v], np.float32)) for v in (-1.0, -1.0, 0.0, 0.0, 1.0, 1.0)]
    model = fit_ordinal(rows, np.array([0, 1, 0, 2, 1, 2]))
    assert model.weights[3] > 0 and model.thresholds.sum() == pytest.approx(0, abs=0.2)


def test_odd_rows(spark, odd_docs, no_docs):
    ratings = spark.createDataFrame([(1, 2), (1, 0), (3, 2), (None, 1), (4, None), (999, 1)], "doc_id long, grade int")
    for rated in (ratings, ratings.limit(0)):
        graded = grade_documents(odd_docs, fit_on_ratings(odd_docs, rated))
        rows = graded.collect()
        assert len(rows) == odd_docs.count() and graded.select("doc.*").columns == odd_docs.columns
        assert all(0 <= r.tail_probability <= 1 and 0 <= r.expected_grade <= 2 for r in rows)
    assert grade_documents(no_docs, fit_on_ratings(no_docs, ratings)).count() == 0
    assert len(features("")[0]) == 2 and not features("")[1].any()
