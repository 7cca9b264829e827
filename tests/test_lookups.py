"""Looked-up panels and searches equal those computed for one selection or search."""

import pytest

from reelstats.operators import age as A
from reelstats.operators import runtime as R
from reelstats.operators import selection as S
from reelstats.operators import years as Y
from reelstats.operators.panels import selection_panels
from reelstats.operators.title_index import answer_searches, index_titles, piece_counts
from reelstats.plans import dashboard as dash
from reelstats.plans.lookups import bulk_title_search, publish_selections


def plain_panels(rated, facts, tags):
    """All figures of one selection by the functions for single selections, null for absent buckets."""
    rated, facts = S.filter_all_genres(rated, tags), S.filter_all_genres(facts, tags)
    valid = R.valid_runtime(rated)
    buckets = R.runtime_buckets(valid)
    means = [r.avgRating for r in buckets.orderBy("position").collect()]
    rows = [Y.year_selection_kpis(rated), R.runtime_stats(valid), R.runtime_verdict(buckets), A.age_phase_stats(facts), A.age_timing_stats(facts)]
    year, stats, verdict, phases, timing = (tuple(df.first()) for df in rows)
    return (*year, *stats, *means, *verdict, *phases, *timing)


def agree(got, expected):
    return all(g == e if e is None or isinstance(e, str) else g == pytest.approx(e, abs=1e-7) for g, e in zip(got, expected, strict=True))


def test_panels_equal_single_selections(spark, sf001):
    panels = {r.selection: tuple(r)[1:] for r in publish_selections(spark, sf001).collect()}
    rated, facts = dash.rated(spark, sf001), dash.facts(spark, sf001)
    chosen = set()
    for (genres,) in rated.select("genres").distinct().collect():
        tags = sorted(set(genres))
        chosen |= {",".join(t for k, t in enumerate(tags) if n >> k & 1) for n in range(1, 2 ** len(tags))}
    assert set(panels) == chosen
    for selection in sorted(chosen, key=lambda s: (-s.count(","), s))[::max(1, len(chosen) // 12)]:
        assert agree(panels[selection], plain_panels(rated, facts, selection.split(","))), selection


def test_panels_without_data(spark):
    """Made-up titles without year, runtime or monthly ratings after release."""
    rated = spark.createDataFrame([(1, "A", None, None, ["X", "Y"], 3.5), (2, "B", 2000, 700, ["Y"], 4.0)],
                                  "id long, title string, year int, runtimeMinutes long, genres array<string>, avgRating double")
    facts = spark.createDataFrame([], "imdbId long, monthsSinceRelease int, ratingDelta double, genres array<string>")
    panels = {r.selection: tuple(r)[1:] for r in selection_panels(rated, facts).collect()}
    assert set(panels) == {"X", "Y", "X,Y"}
    for selection, got in panels.items():
        assert agree(got, plain_panels(rated, facts, selection.split(",")))
    assert selection_panels(rated.limit(0), facts).count() == 0


TITLES = ["Kalo", "kalo", "The  Moon", "100% a_b", "École", "ecole", "Aka ka KAKA", "", None, "x", "İstanbul", "a\tb"]
SEARCHES = ["ka", "KALO", "kalo ", "the", " ", "", "%", "_", "a_b", "é", "e", "école", "  moon", "zzz", "kakak", "i̇stan", "\t", "moon", "x"]


def test_searches_equal_a_scan(spark):
    titles = spark.createDataFrame(list(enumerate(TITLES * 5)), "id long, title string")
    index = index_titles(titles)
    searches = spark.createDataFrame([(s,) for s in SEARCHES + SEARCHES[:3]], "search string")
    found = {}
    for r in answer_searches(searches, index, piece_counts(index)).orderBy("search", "rank").collect():
        found.setdefault(r.search, []).append((r.rank, r.id, r.title, r.matches))
    for search in SEARCHES:
        hits = titles.where(S.title_match(search)).orderBy("id").collect()
        assert found.get(search, []) == [(n, r.id, r.title, len(hits)) for n, r in enumerate(hits[:10], 1)], search


def test_search_log_of_the_catalogue(spark, sf001):
    found = {}
    for r in bulk_title_search(spark, sf001).orderBy("search", "rank").collect():
        found.setdefault(r.search, []).append((r.rank, r.id, r.title))
    for search in sorted(found)[::max(1, len(found) // 8)]:
        assert found[search] == [(r.rank, r.id, r.title) for r in dash.suggest_titles(spark, sf001, search).collect()]
