"""The curation and the four analyses on a hand-sized dataset with known answers."""

import datetime as dt
import os

import pytest

from golden import write_golden
from reelstats.plans import curation_job as job
from reelstats.plans import dashboard as dash


@pytest.fixture(scope="module")
def golden(tmp_path_factory):
    return write_golden(str(tmp_path_factory.mktemp("golden")))


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_monthly_reduction(spark, golden):
    monthly = job.monthly_ratings_report(spark, golden)
    got = rows(monthly)
    assert len(got) == 14
    assert sum(1 for r in got if r["imdbId"] is None) == 1
    alpha = [r for r in got if r["imdbId"] == 1 and r["date"] == dt.date(2000, 1, 1)]
    assert alpha[0]["rating"] == 37 and alpha[0]["votes"] == 2


def test_clean_titles(spark, golden):
    titles = {r["id"]: r for r in rows(job.clean_titles_report(spark, golden))}
    assert sorted(titles) == [1, 2, 4, 8, 12345678]
    assert sorted(titles[2]["genres"]) == ["Comedy", "Drama"]
    assert titles[12345678]["genres"] == ["Drama"]
    assert titles[2]["title"] == '"Beta'
    assert titles[8]["year"] is None


def test_threshold_and_stages(spark, golden):
    assert rows(job.activity_threshold_report(spark, golden)) == [{"threshold": 3, "titles": 4}]
    audit = {(r["stage"], r["table"]): r["rows"] for r in rows(job.curation_audit_table(spark, golden))}
    assert audit == {("reduced", "ratings"): 14, ("reduced", "titles"): 5,
                     ("reconciled", "ratings"): 10, ("reconciled", "titles"): 4,
                     ("active", "ratings"): 9, ("active", "titles"): 3}


def test_rated_titles(spark, golden):
    means = {r["title"]: r["avgRating"] for r in rows(dash.rated_titles(spark, golden))}
    assert means == pytest.approx({"Alpha": 3.9, '"Beta': 3.0, "Alpha II": 4.5})


def test_network(spark, golden):
    nodes = {r["id"]: (r["count"], r["avgRating"]) for r in rows(dash.genre_nodes(spark, golden))}
    assert nodes["Action"] == (1, pytest.approx(3.9))
    assert nodes["Comedy"] == (2, pytest.approx(3.45))
    assert nodes["Drama"] == (3, pytest.approx(3.8))
    edges = {(r["source"], r["target"]): r["value"] for r in rows(dash.genre_edges(spark, golden))}
    assert edges == {("Action", "Comedy"): 1, ("Action", "Drama"): 1, ("Comedy", "Drama"): 2}


def test_years(spark, golden):
    yearly = {r["year"]: r["avgRating"] for r in rows(dash.yearly_ratings(spark, golden))}
    assert yearly == pytest.approx({2000: 3.45, 2001: 4.5})
    assert rows(dash.best_worst_year(spark, golden)) == [
        {"highestRatedYear": 2001, "lowestRatedYear": 2000}]
    assert rows(dash.year_trend(spark, golden))[0]["trend"] == "stable"


def test_age(spark, golden):
    facts = rows(dash.rating_age_facts(spark, golden))
    assert sorted(r["monthsSinceRelease"] for r in facts) == [0, 0, 2, 3, 24, 25, 25, 33]
    assert rows(dash.age_curve(spark, golden)) == []
    phase = rows(dash.age_phase_stats(spark, golden))[0]
    assert phase["earlyCount"] == 3 and phase["lateCount"] == 3
    assert phase["earlyMean"] == pytest.approx(0.133333, abs=1e-6)
    assert phase["earlySd"] == pytest.approx(0.694422, abs=1e-6)
    assert phase["lateMean"] == pytest.approx(0.033333, abs=1e-6)
    assert phase["lateSd"] == pytest.approx(0.776030, abs=1e-6)
    assert phase["trend"] == "up"
    timing = rows(dash.age_timing_stats(spark, golden))[0]
    assert timing == {"totalCount": 8, "uniqueMovies": 3, "meanMonths": pytest.approx(14.0),
                      "medianMonths": pytest.approx(13.5), "peakMonth": 0}


def test_runtime(spark, golden):
    stats = rows(dash.runtime_stats(spark, golden))[0]
    assert stats["mean"] == pytest.approx(130) and stats["median"] == pytest.approx(150)
    assert stats["range"] == 62 and stats["sd"] == pytest.approx(28.994252, abs=1e-6)
    buckets = {r["category"]: r["avgRating"] for r in rows(dash.runtime_buckets(spark, golden))}
    assert buckets == pytest.approx({"Short (<90m)": 3.9, "Medium (90-150m)": 3.0,
                                     "Long (>150m)": 4.5})
    verdict = rows(dash.runtime_verdict(spark, golden))[0]
    assert verdict["bestCategory"] == "Long (>150m)" and verdict["correlation"] == "positive"


def test_empty_selection_gives_sentinels(spark, golden):
    kpis = rows(dash.genre_selection_kpis(spark, golden, genres=("NoSuchTag",)))[0]
    assert kpis == {"movieCount": 0, "avgRating": 0.0, "minYear": 2024, "maxYear": 1900,
                    "highestRatedYear": 1900, "lowestRatedYear": 2024, "years": 0,
                    "diff": None, "trend": "stable"}


def test_job_runs_without_arguments(golden, tmp_path):
    import subprocess
    import sys

    env = dict(os.environ, REELSTATS_TABLES=golden, REELSTATS_CURATED=str(tmp_path / "out"))
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-m", "reelstats"], cwd=repo, env=env,
                          capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    import pyarrow.parquet as pq
    run = done.stdout.strip().splitlines()[-1]
    assert run.startswith(str(tmp_path / "out" / "runs"))
    assert pq.read_table(f"{run}/ratings").num_rows == 9
    assert pq.read_table(f"{run}/titles").num_rows == 3


def test_python_workers_import_the_package_from_any_folder(golden, tmp_path):
    import subprocess
    import sys

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = tmp_path / "fit.py"
    script.write_text(
        "import sys\n"
        f"sys.path.insert(0, {repo!r})\n"
        "from reelstats.session import build_session\n"
        "from reelstats.operators.trends import loess_trend, poly_trend\n"
        "spark = build_session('local[2]')\n"
        "df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 2.5)], 'x int, y double')\n"
        "print(poly_trend(df, 'x', 'y').count(), loess_trend(df, 'x', 'y').count())\n")
    done = subprocess.run([sys.executable, str(script)], cwd=str(tmp_path), capture_output=True,
                          text=True, timeout=600, env={k: v for k, v in os.environ.items()
                                                       if k != "PYTHONPATH"})
    assert done.returncode == 0, done.stderr[-2000:]
    assert done.stdout.strip().endswith("3 3")
