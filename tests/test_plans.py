"""Physical plans: pushdown, pruning, partial aggregation, no Python on hot paths."""

import contextlib
import io
import os
import re

import pytest

from reelstats.operators import curation as C
from reelstats.plans import dashboard as dash
from reelstats.sources.tables import read_input

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas",
                "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_vote_scan_is_pruned_and_filtered(spark, folder):
    text = plan(C.monthly_vote_sums(read_input(spark, folder, "raw_ratings"),
                                    read_input(spark, folder, "links")))
    assert "ReadSchema: struct<movieId:bigint,rating:double,timestamp:bigint>" in text
    assert "PushedFilters: [In(rating" in text and "IsNotNull(timestamp)" in text
    assert "partial_sum" in text
    first_exchange = text.index("Exchange")
    assert text.index("HashAggregate") < first_exchange or "partial_sum(h" in text


def test_votes_are_reduced_before_the_link_join(spark, folder):
    text = plan(C.monthly_vote_sums(read_input(spark, folder, "raw_ratings"),
                                    read_input(spark, folder, "links")))
    tree = text.split("\n\n")[0]
    join_line = next(i for i, l in enumerate(tree.splitlines()) if "Join" in l)
    below = "\n".join(tree.splitlines()[join_line:])
    assert "HashAggregate" in below


@pytest.mark.parametrize("name", ["genre_nodes", "genre_edges", "age_timing_stats_by_genre",
                                  "runtime_verdict_by_genre", "year_trend_by_genre",
                                  "nearest_year_point", "genre_selection_kpis"])
def test_no_python_in_dashboard_plans(spark, folder, name):
    text = plan(getattr(dash, name)(spark, folder))
    assert not any(node in text for node in PYTHON_NODES), name


def test_top_k_per_genre_limits_before_shuffle(spark, folder):
    text = plan(dash.top_titles_by_genre(spark, folder))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_probe_grid_is_broadcast(spark, folder):
    text = plan(dash.nearest_runtime_point(spark, folder))
    assert "BroadcastExchange" in text


def test_poly_trend_solves_only_group_rows(spark, folder):
    text = plan(dash.year_poly_trend_by_genre(spark, folder))
    assert "MapInPandas" in text
    assert "partial_sum" in text


def _unpartitioned_windows(text: str) -> list[str]:
    found = []
    for m in re.finditer(r"\) Window\nInput \[\d+\]: \[([^\]]*)\]\nArguments: (.*)", text):
        spec = re.search(r"windowspecdefinition\((.*?)(specifiedwindowframe|$)", m.group(2)).group(1)
        first = spec.split(",")[0]
        if spec.strip() == "" or "ASC" in first or "DESC" in first:
            found.append(m.group(1))
    return found


@pytest.mark.parametrize("name", ["rated_titles", "rating_deltas", "rating_age_facts", "genre_edges",
                                  "top_titles_by_genre", "age_curve_by_genre",
                                  "runtime_stats_by_genre", "nearest_year_point"])
def test_no_unpartitioned_window_over_titles_or_ratings(spark, folder, name):
    assert _unpartitioned_windows(plan(getattr(dash, name)(spark, folder))) == []


def test_threshold_window_runs_over_the_count_histogram(spark, folder):
    monthly = C.monthly_ratings(read_input(spark, folder, "raw_ratings"),
                                read_input(spark, folder, "links"))
    text = plan(C.activity_threshold(C.activity_counts(monthly)))
    windows = _unpartitioned_windows(text)
    assert windows and all("freq" in w for w in windows)
