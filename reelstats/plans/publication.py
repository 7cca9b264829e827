"""Publish the datasets behind the dashboard, all from one curation and all at once."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.plans import curation_job, dashboard
from reelstats.session import work_path
from reelstats.sources.tables import new_run_folder, publish_run, write_parquet

DATASETS = {
    "curate_monthly_ratings": curation_job.curated_monthly_ratings,
    "curate_title_basics": curation_job.curated_title_basics,
    "rated_titles": dashboard.rated_titles,
    "genre_nodes": dashboard.genre_nodes,
    "genre_edges": dashboard.genre_edges,
    "edge_shares": dashboard.edge_shares,
    "genre_neighbors": dashboard.genre_neighbors,
    "genre_summary": dashboard.genre_summary,
    "popular_genres": dashboard.popular_genres,
    "top_rated_genres": dashboard.top_rated_genres,
    "lowest_rated_genres": dashboard.lowest_rated_genres,
    "rating_summary": dashboard.rating_summary,
    "yearly_ratings": dashboard.yearly_ratings,
    "best_worst_year": dashboard.best_worst_year,
    "year_trend": dashboard.year_trend,
    "top_titles": dashboard.top_titles,
    "lowest_titles": dashboard.lowest_titles,
    "year_poly_trend": dashboard.year_poly_trend,
    "age_curve": dashboard.age_curve,
    "age_phase_stats": dashboard.age_phase_stats,
    "age_timing_stats": dashboard.age_timing_stats,
    "runtime_stats": dashboard.runtime_stats,
    "runtime_buckets": dashboard.runtime_buckets,
    "runtime_verdict": dashboard.runtime_verdict,
    "runtime_poly_trend": dashboard.runtime_poly_trend,
}

# Datasets written at the same time: most are small, and one alone leaves executors idle.
WRITERS = 8


def publish_datasets(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Write every dataset into a fresh folder under ``out_dir``, then publish them together.

    Readers take the latest published run, so they see all datasets of one run or none of it.
    Nothing is published if the inputs change while the datasets are built.
    """
    curation = curation_job.curated_dir(spark, tables_dir)
    run = new_run_folder(out_dir)

    @inheritable_thread_target(spark)
    def write(name: str) -> None:
        write_parquet(DATASETS[name](spark, tables_dir), f"{run}/{name}")

    with ThreadPoolExecutor(WRITERS) as writers:
        list(writers.map(write, DATASETS))
    if curation_job.curated_dir(spark, tables_dir) != curation:
        raise RuntimeError("the inputs changed while the datasets were built")
    return publish_run(spark, out_dir, run)


def publish_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all dashboard datasets; returns the rows of each: (dataset, rows)."""
    run = publish_datasets(spark, tables_dir, work_path(spark, "dashboard", tables_dir))
    counts = [spark.read.parquet(f"{run}/{name}").agg(F.count("*").alias("rows"))
              .select(F.lit(name).alias("dataset"), "rows") for name in DATASETS]
    return reduce(DataFrame.unionByName, counts)
