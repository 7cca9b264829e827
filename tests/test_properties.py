"""Properties that hold for any input: order independence and network laws."""

import os

import pytest
from pyspark.sql import functions as F

from oracle import normalise
from reelstats.operators import age as A
from reelstats.operators import curation as C
from reelstats.operators import network as N
from reelstats.operators import selection as S
from reelstats.operators import titles as T
from reelstats.sources.tables import read_input


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def curated(spark, folder):
    return C.curate(read_input(spark, folder, "raw_ratings"), read_input(spark, folder, "links"),
                    read_input(spark, folder, "raw_titles"))


def test_result_does_not_depend_on_partitioning(spark, folder):
    raw = read_input(spark, folder, "raw_ratings")
    links = read_input(spark, folder, "links")
    a = C.monthly_ratings(raw.repartition(1), links)
    b = C.monthly_ratings(raw.repartition(13, "userId").sortWithinPartitions(F.rand(5)), links)
    assert normalise(tuple(r) for r in a.collect()) == normalise(tuple(r) for r in b.collect())


def test_both_outputs_share_their_keys(curated):
    r = {x[0] for x in curated.ratings.select("imdbId").distinct().collect()}
    t = {x[0] for x in curated.titles.select("id").collect()}
    assert r == t


def test_edges_never_exceed_node_counts(curated):
    rated = T.rated_titles(curated.titles, curated.ratings)
    nodes = {r["id"]: r["count"] for r in N.genre_nodes(rated).collect()}
    for e in N.genre_edges(rated).collect():
        assert e["source"] < e["target"]
        assert e["value"] <= min(nodes[e["source"]], nodes[e["target"]])


def test_deltas_sum_to_zero(curated):
    sums = A.rating_deltas(curated.ratings).groupBy("imdbId").agg(F.sum("ratingDelta").alias("s"))
    assert sums.where(F.abs("s") > 1e-9).count() == 0


def test_adding_a_genre_never_grows_a_selection(curated):
    rated = T.rated_titles(curated.titles, curated.ratings)
    one = {r.id for r in S.filter_all_genres(rated, ["Drama"]).collect()}
    two = {r.id for r in S.filter_all_genres(rated, ["Drama", "Comedy"]).collect()}
    assert two <= one


def test_identical_rejected_rows_stay_separate(spark):
    # Made-up votes: one off-scale vote repeated many times, plus valid votes.
    rows = [(1, 5, 7.0, 100)] * 500 + [(2, 5, 3.0, 100)] * 20
    raw = spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long")
    sorted_votes = C.sort_votes(raw.repartition(4))
    rejected = sorted_votes.where("kind = 'rejected'")
    assert rejected.count() == 500 and rejected.where("copies <> 1").count() == 0
    assert C.sorted_rejected(sorted_votes).count() == 500
    valid = C.sorted_valid(sorted_votes).collect()
    assert [(r.movieId, r.votes, r.halves) for r in valid] == [(5, 20, 120)]
