"""Past curations equal those of the votes of their time; clean-ups spare what is read."""

import datetime as dt
import os

import pytest
from oracle import normalise
from pyspark.sql import functions as F

from reelstats.operators import curation as C
from reelstats.operators import titles as TT
from reelstats.plans import history as H
from reelstats.plans.curation_job import clean_titles_report, monthly_ratings_report
from reelstats.sources import retention as R
from reelstats.sources.tables import latest_run, publish_run, read_curated, read_input


def rows_of(df):
    return normalise(tuple(r) for r in df.collect())


def test_year_ends_equal_curations_of_their_time(spark, sf001, scratch):
    raw, links, titles = (read_input(spark, sf001, name) for name in ("raw_ratings", "links", "raw_titles"))
    monthly, clean = monthly_ratings_report(spark, sf001), clean_titles_report(spark, sf001)
    H.curate_year_ends(spark, monthly, clean, scratch)
    figures = {r.year: tuple(r)[1:] for r in H.at_year_ends(spark, scratch).collect()}
    years = C.valid_votes(raw).select(F.year(F.timestamp_seconds("timestamp"))).distinct().collect()
    assert set(figures) == {r[0] for r in years}
    assert figures == {r.year: tuple(r)[1:] for r in H.backfill_curation(spark, sf001).collect()}
    for year in (min(figures), 2009, max(figures)):
        end = dt.datetime(year + 1, 1, 1, tzinfo=dt.timezone.utc).timestamp()
        now = C.curate(raw.where(F.col("timestamp") < end), links, titles)
        threshold, candidates = C.activity_threshold(C.activity_counts(now.reconciled_ratings)).first()
        mean = TT.rated_titles(now.titles, now.ratings).agg(F.avg("avgRating")).first()[0] or 0.0
        assert figures[year] == pytest.approx((threshold, candidates, now.titles.count(), now.ratings.count(), mean))
        for name, table in (("ratings", now.ratings), ("titles", now.titles)):
            stored = H.at_year_ends(spark, scratch, name).where(F.col("year_end") == year).select(*table.columns)
            assert rows_of(stored) == rows_of(table)


def test_one_year_can_be_built_again(spark, sf001, scratch):
    monthly, clean = monthly_ratings_report(spark, sf001), clean_titles_report(spark, sf001)
    H.curate_year_ends(spark, monthly, clean, scratch, [2008, 2009, 2010])
    before = {r.year: tuple(r) for r in H.at_year_ends(spark, scratch).collect()}
    H.curate_year_ends(spark, monthly.where("imdbId % 2 = 0"), clean, scratch, [2009])
    after = {r.year: tuple(r) for r in H.at_year_ends(spark, scratch).collect()}
    assert before[2009] != after.pop(2009) and after == {y: r for y, r in before.items() if y != 2009}
    ratings = H.at_year_ends(spark, scratch, "ratings")
    assert ratings.where("year_end = 2009 AND imdbId % 2 = 1").isEmpty()
    assert not ratings.where("year_end = 2008 AND imdbId % 2 = 1").isEmpty()


def test_clean_ups_wait_for_readers(spark, sf001, scratch):
    runs = [H.publish_until(spark, sf001, scratch, dt.date(2005, 1, 1))]
    with R.open_latest(spark, scratch) as held:
        assert held == runs[0]
        before = [rows_of(table) for table in read_curated(spark, held)]
        runs += [H.publish_until(spark, sf001, scratch, end) for end in (dt.date(2010, 1, 1), None)]
        assert R.remove_replaced_runs(spark, scratch) == [runs[1]] and not os.path.exists(runs[1])
        R.remove_replaced_runs(spark, scratch)
        assert [rows_of(table) for table in read_curated(spark, held)] == before
        with R.open_latest(spark, scratch) as newest:
            assert newest == runs[2]
    assert runs[0] in R.remove_replaced_runs(spark, scratch)
    assert not os.path.exists(runs[0]) and latest_run(spark, scratch) == runs[2]
    assert all(table.count() for table in read_curated(spark, runs[2]))


def test_a_stopped_clean_up_leaves_the_latest_run(spark, sf001, scratch, monkeypatch):
    runs = [H.publish_until(spark, sf001, scratch, end) for end in (dt.date(2005, 1, 1), dt.date(2010, 1, 1), None)]
    remove, calls = R.remove_folder, []
    monkeypatch.setattr(R, "remove_folder", lambda *a: calls.append(a) or (remove(*a) if len(calls) == 1 else 1 / 0))
    with pytest.raises(ZeroDivisionError):
        R.remove_replaced_runs(spark, scratch)
    with R.open_latest(spark, scratch) as latest:
        assert latest == runs[2] and all(table.count() for table in read_curated(spark, latest))
    monkeypatch.setattr(R, "remove_folder", remove)
    R.remove_replaced_runs(spark, scratch)
    assert [os.path.exists(run) for run in runs] == [False, False, True]


def test_folders_of_others_are_never_deleted(spark, scratch):
    for name in ("one", "two"):
        spark.range(1).write.parquet(f"{scratch}/runs/{name}/ratings")
        publish_run(spark, scratch, f"{scratch}/runs/{name}")
    assert R.remove_replaced_runs(spark, scratch) == [] and os.path.exists(f"{scratch}/runs/one")
    assert [r.folder for r in R.replaced_runs(spark, scratch).collect()] == [f"{scratch}/runs/one"]
    with pytest.raises(ValueError):
        R.remove_folder(spark, f"{scratch}/runs/one")


def test_states_of_replaced_runs(spark, sf001):
    rows = H.remove_superseded_runs(spark, sf001).collect()
    assert [(r.run, r.state) for r in rows] == [(1, "read"), (2, "removed"), (3, "latest")]
    assert rows[1].ratings is None and rows[0].ratings < rows[2].ratings
