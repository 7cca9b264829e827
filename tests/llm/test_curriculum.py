import re

import pytest
from pyspark.sql import functions as F

from reelstats.llm.curriculum import mix_sources, plan_curriculum, source_targets, training_time

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def shares(sizes, weights=(5, 2, 1), most=3):
    """Share the total by weight, stopping at the cap, until none is above it."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    left, free, target = sum(sizes.values()), set(names), {}
    while free:
        level = left / sum(weight[s] for s in free)
        above = {s for s in free if weight[s] * level > most * sizes[s]}
        if not above:
            return target | {s: weight[s] * level for s in free}
        for s in above:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= above
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 1000, "c": 1000, "d": 5, None: 70}, {"a": 7}, {"a": 0, "b": 0}, {"a": 0, "b": 9, "Z": 1, "é": 3},
])
def test_targets_match_repeated_sharing(spark, sizes):
    rows = spark.createDataFrame([(s, n, 1) for s, n in sizes.items()], "source string, source_size long, documents long")
    found = {r.source: r.target for r in source_targets(rows).collect()}
    assert found == pytest.approx(shares(sizes))


def test_plan_takes_the_targets(odd_docs):
    rows = plan_curriculum(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    sizes = {}
    for r in odd_docs.collect():
        sizes[r.source] = sizes.get(r.source, 0) + len(WORDS.findall(r.text or ""))
    target = shares(sizes)
    for source, size in sizes.items():
        own = [r for r in rows if r.source == source]
        assert {r.source_size for r in own} == {size} and sum(r["size"] for r in own) == size
        assert own[0].target == pytest.approx(target[source])
        assert sum(r.taken for r in own) == pytest.approx(target[source], abs=1)
        assert all(r.taken <= 3 * r["size"] and len(r.positions) == r.whole * (r["size"] > 0) + (r.part > 0) for r in own)
    firsts = [r.positions[0] for r in rows if r.positions]
    assert firsts == sorted(firsts) and 0 <= firsts[0] and max(max(r.positions) for r in rows if r.positions) <= 1
    again = plan_curriculum(odd_docs.repartition(5)).collect()
    assert sorted((str(r.doc_id), r.taken) for r in rows if r.doc_id != 7) == sorted(
        (str(r.doc_id), r.taken) for r in again if r.doc_id != 7)


def test_time_inverts_the_integral_of_the_weight(spark):
    schedule = (0.0, 2.0, 0.5)
    rows = spark.range(101).select((F.col("id") / 100).alias("u")).select("u", training_time(F.col("u"), schedule).alias("t"))
    area = lambda t: 2 * t * t if t <= 0.5 else 0.5 + 2 * (t - 0.5) - 1.5 * (t - 0.5) ** 2
    for r in rows.collect():
        assert area(r.t) / area(1.0) == pytest.approx(r.u, abs=1e-9)


def test_stream_holds_every_use(odd_docs, no_docs):
    plan = {r.doc_id: r for r in plan_curriculum(odd_docs.filter("doc_id <> 7")).collect()}
    rows = mix_sources(odd_docs.filter("doc_id <> 7")).collect()
    words = {}
    for r in rows:
        words[r.doc_id] = words.get(r.doc_id, 0) + len(WORDS.findall(r.text or ""))
    assert words == {k: r.taken for k, r in plan.items() if r.positions}
    assert mix_sources(odd_docs).columns == odd_docs.columns
    assert plan_curriculum(no_docs).count() == 0 and mix_sources(no_docs).count() == 0


def test_rows_without_ids_follow_their_own_plans(odd_docs):
    docs = odd_docs.withColumn("doc_id", F.lit(None).cast("long"))
    taken, found = {}, {}
    for r in plan_curriculum(docs).collect():
        taken[r.source] = taken.get(r.source, 0) + r.taken
    for r in mix_sources(docs).collect():
        found[r.source] = found.get(r.source, 0) + len(WORDS.findall(r.text or ""))
    assert found == {source: words for source, words in taken.items() if words}
