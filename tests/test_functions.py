"""Boundary cases of the column functions and filters."""

import datetime as dt

from pyspark.sql import functions as F

from reelstats.functions import (
    as_month_date,
    epoch_to_month,
    has_all_genres,
    is_valid_vote,
    months_since_release,
    parse_genres,
    parse_title_id,
    title_url,
    truncated_tenths,
    vote_rejection_reason,
)
from reelstats.operators import curation as C
from reelstats.operators import runtime as R
from reelstats.operators import selection as S


def test_epoch_to_month_boundary(spark):
    df = spark.createDataFrame([(951868799,), (951868800,)], "t long")
    got = [r[0] for r in df.select(epoch_to_month("t")).collect()]
    assert got == [dt.date(2000, 2, 1), dt.date(2000, 3, 1)]


def test_epoch_to_month_ignores_session_zone(spark):
    df = spark.createDataFrame([(951868800,)], "t long")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert df.select(epoch_to_month("t")).first()[0] == dt.date(2000, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_title_url_pads_but_never_cuts(spark):
    df = spark.createDataFrame([(42,), (12345678,), (None,)], "id long")
    got = [r[0] for r in df.select(title_url("id")).collect()]
    assert got[0].endswith("/tt0000042/") and got[1].endswith("/tt12345678/") and got[2] is None


def test_parse_title_id(spark):
    df = spark.createDataFrame([("tt0016076",), ("tt12345678",)], "t string")
    assert [r[0] for r in df.select(parse_title_id("t")).collect()] == [16076, 12345678]


def test_parse_genres_removes_tags_not_titles(spark):
    df = spark.createDataFrame([("Drama,Music",), ("News,Short",), ("drama,Drama,Drama",)], "g string")
    got = [sorted(r[0]) for r in df.select(parse_genres("g")).collect()]
    assert got == [["Drama"], [], ["Drama", "drama"]]


def test_vote_validity_and_reasons(spark):
    df = spark.createDataFrame(
        [(None, 1), (0.0, 1), (4.25, 1), (5.5, 1), (3.5, None), (0.5, 1), (5.0, 1)],
        "rating double, timestamp long")
    got = df.select(F.coalesce(is_valid_vote(), F.lit(False)), vote_rejection_reason()).collect()
    assert [tuple(r) for r in got] == [
        (False, "null_rating"), (False, "off_scale"), (False, "off_scale"), (False, "off_scale"),
        (False, "null_time"), (True, None), (True, None)]


def test_truncated_tenths_is_exact(spark):
    # 4.0 and 3.5 give 37; three votes summing to 11 stars give floor(36.67) = 36.
    df = spark.createDataFrame([(15, 2), (22, 3), (37, 5)], "halves long, votes long")
    got = [r[0] for r in df.select(truncated_tenths("halves", "votes")).collect()]
    assert got == [37, 36, 37]


def test_months_since_release_assumes_january(spark):
    df = spark.createDataFrame([(dt.date(2000, 3, 1), 2000), (dt.date(1999, 12, 1), 2000)],
                               "date date, year int")
    assert [r[0] for r in df.select(months_since_release()).collect()] == [2, -1]


def test_activity_threshold_ranks(spark):
    for counts, expected in [(range(1, 7), 5), (range(1, 8), 6), ([3], 3), ([1, 3, 3, 3], 3)]:
        df = spark.createDataFrame([(c,) for c in counts], "count long")
        assert C.activity_threshold(df).first()["threshold"] == expected


def test_activity_threshold_empty(spark):
    df = spark.createDataFrame([], "count long")
    row = C.activity_threshold(df).first()
    assert row["threshold"] is None and row["titles"] == 0


def test_valid_runtime_bounds(spark):
    df = spark.createDataFrame([(None,), (0,), (1,), (600,), (601,)], "runtimeMinutes long")
    assert sorted(r[0] for r in R.valid_runtime(df).collect()) == [1, 600]


def test_runtime_categories(spark):
    df = spark.createDataFrame([(89, 1.0), (90, 2.0), (150, 3.0), (151, 4.0)],
                               "runtimeMinutes long, avgRating double")
    got = {r["category"]: r["count"] for r in R.runtime_buckets(df).collect()}
    assert got == {"Short (<90m)": 1, "Medium (90-150m)": 2, "Long (>150m)": 1}


def test_search_modes(spark):
    # Titles made up for the test: percent signs and trailing spaces must stay literal.
    df = spark.createDataFrame([(1, "Alpha"), (2, "ALPHA II"), (3, "50% off"), (4, "alpha ")],
                               "id long, title string")

    def hits(q, exact=False):
        return sorted(r["id"] for r in S.search_titles(df, q, exact).collect() if r["matched"])

    assert hits("alpha") == [1, 2, 4]
    assert hits("alpha", exact=True) == [1]
    assert hits("%") == [3]
    assert hits("_") == []
    assert hits("   ") == [] and hits("") == []
    assert hits(" ") == []
    assert hits("a ") == [2, 4]


def test_genre_selection(spark):
    df = spark.createDataFrame([(1, ["Drama", "Romance"]), (2, ["Drama"]), (3, None)],
                               "id long, genres array<string>")
    assert sorted(r.id for r in S.filter_all_genres(df, ["Drama"]).collect()) == [1, 2]
    assert sorted(r.id for r in S.filter_all_genres(df, ["Drama", "Romance"]).collect()) == [1]
    assert sorted(r.id for r in S.filter_all_genres(df, []).collect()) == [1, 2, 3]
    assert df.where(has_all_genres(["drama"])).count() == 0


def test_month_forms(spark):
    df = spark.createDataFrame([("2003-10-01", 12326), ("2003-10", 0), ("junk", None)],
                               "s string, d int")
    got = [tuple(r) for r in df.select(as_month_date("s", "string"),
                                       as_month_date("d", "epoch_days")).collect()]
    assert got == [(dt.date(2003, 10, 1), dt.date(2003, 10, 1)),
                   (dt.date(2003, 10, 1), dt.date(1970, 1, 1)), (None, None)]
    ages = df.select(months_since_release(as_month_date("s", "string"), F.lit(2003))).collect()
    assert [r[0] for r in ages] == [9, 9, None]
