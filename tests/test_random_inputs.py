"""Randomized small inputs with odd rows, checked against plain-Python answers."""

import calendar
import os
from collections import defaultdict
from datetime import date, datetime, timezone
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelstats.operators import age as A
from reelstats.operators import curation as C
from reelstats.operators import runtime as R
from reelstats.plans import dashboard as dash
from reelstats.plans import curation_job as job

STARS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]
ODD = [None, 0.0, -1.0, 4.25, 5.5, 7.0]
TIMES = [calendar.timegm(datetime(y, m, d, h, tzinfo=timezone.utc).timetuple())
         for y, m, d, h in [(1999, 12, 31, 23), (2000, 1, 1, 0), (2000, 1, 31, 23),
                            (2000, 2, 1, 0), (2010, 6, 15, 12)]] + [None]
# Vote-side ids 4 and 5 share one catalogue id; 6 has no link.
LINKS = [(1, 100), (2, 200), (3, 300), (4, 400), (5, 400)]

vote = st.tuples(st.integers(1, 3), st.integers(1, 6),
                 st.one_of(st.sampled_from(STARS), st.sampled_from(ODD)),
                 st.sampled_from(TIMES))


def month(ts):
    d = datetime.fromtimestamp(ts, tz=timezone.utc)
    return date(d.year, d.month, 1)


def expected(votes):
    link = dict(LINKS)
    groups = defaultdict(list)
    for _, movie, rating, ts in votes:
        if rating in STARS and ts is not None:
            groups[(link.get(movie), month(ts))].append(Fraction(rating))
    return {k: (int(10 * sum(v) / len(v)), len(v)) for k, v in groups.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(vote, max_size=40))
def test_monthly_reduction_matches_python(spark, votes):
    raw = spark.createDataFrame(votes, "userId long, movieId long, rating double, timestamp long")
    links = spark.createDataFrame([(m, i, None) for m, i in LINKS],
                                  "movieId long, imdbId long, tmdbId long")
    got = {(r.imdbId, r.date): (r.rating, r.votes)
           for r in C.monthly_ratings(raw, links).collect()}
    assert got == expected(votes)
    rejected = C.sorted_rejected(C.sort_votes(raw))
    assert rejected.count() == sum(1 for _, _, r, t in votes if r not in STARS or t is None)
    valid = C.pool_by_title(C.sorted_valid(C.sort_votes(raw)), links)
    got_valid = {(r.imdbId, r.date): r.votes for r in valid.collect()}
    assert got_valid == {k: v[1] for k, v in expected(votes).items()}


def rank_band(values, target_rank, width):
    ordered = sorted(values)
    lo, hi = max(0, int(target_rank - width)), min(len(ordered) - 1, int(target_rank + width + 1))
    return set(ordered[lo:hi + 1])


def test_approximate_threshold_within_band(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    got = job.approx_activity_threshold_report(spark, folder).first()
    exact = job.activity_threshold_report(spark, folder).first()
    assert got["titles"] == exact["titles"]
    monthly = C.monthly_ratings(job.read_input(spark, folder, "raw_ratings"),
                                job.read_input(spark, folder, "links"))
    ratings, _ = C.reconcile(monthly, C.clean_titles(job.read_input(spark, folder, "raw_titles")))
    counts = [r["count"] for r in C.activity_counts(ratings).collect()]
    n = len(counts)
    assert got["threshold"] in rank_band(counts, round((n - 1) * 0.75 + 1e-9), 0.01 * n)


def test_approximate_age_and_runtime_figures(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    facts = dash.facts(spark, folder)
    approx = A.age_timing_stats(facts, approx=True).first()
    exact = A.age_timing_stats(facts).first()
    assert approx["totalCount"] == exact["totalCount"]
    assert approx["peakMonth"] == exact["peakMonth"]
    assert abs(approx["meanMonths"] - exact["meanMonths"]) < 1e-9
    assert abs(approx["uniqueMovies"] - exact["uniqueMovies"]) <= 0.05 * exact["uniqueMovies"]
    months = [r[0] for r in facts.select("monthsSinceRelease").collect()]
    n = len(months)
    assert approx["medianMonths"] in rank_band(months, (n - 1) / 2, 0.01 * n + 1)
    base = R.valid_runtime(dash.rated(spark, folder))
    a, e = R.runtime_stats(base, approx=True).first(), R.runtime_stats(base).first()
    assert (a["count"], a["min"], a["max"], a["range"]) == (e["count"], e["min"], e["max"], e["range"])
    runtimes = [r[0] for r in base.select("runtimeMinutes").collect()]
    assert a["median"] in rank_band(runtimes, (len(runtimes) - 1) / 2, 0.01 * len(runtimes) + 1)
