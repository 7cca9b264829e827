"""Tables that a dashboard looks up instead of computing: panels of all selections, a search index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.panels import selection_panels
from reelstats.operators.title_index import answer_searches, index_titles, piece_counts
from reelstats.plans import dashboard
from reelstats.session import work_path
from reelstats.sources.tables import new_run_folder, publish_run, read_input, write_parquet


def publish_selections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the three panels for every genre selection that has titles, sorted by selection."""
    root = work_path(spark, "selections", tables_dir)
    run = new_run_folder(root)
    panels = selection_panels(dashboard.rated(spark, tables_dir), dashboard.facts(spark, tables_dir))
    # Sorted, so that looking up a selection reads one row group.
    write_parquet(panels.repartitionByRange("selection").sortWithinPartitions("selection"), f"{run}/panels")
    return spark.read.parquet(f"{publish_run(spark, root, run)}/panels")


def build_title_index(spark: SparkSession, tables_dir: str) -> str:
    """Write the search index over the rated titles into a new published run."""
    root = work_path(spark, "title-index", tables_dir)
    run = new_run_folder(root)
    index = index_titles(dashboard.rated(spark, tables_dir))
    write_parquet(index.repartitionByRange("piece", "share").sortWithinPartitions("piece", "share"), f"{run}/index")
    write_parquet(piece_counts(spark.read.parquet(f"{run}/index")), f"{run}/counts")
    return publish_run(spark, root, run)


def search_in_bulk(spark: SparkSession, run: str, searches: DataFrame) -> DataFrame:
    """Answer all searches from the stored index ``run``; see ``answer_searches``."""
    return answer_searches(searches, spark.read.parquet(f"{run}/index"), spark.read.parquet(f"{run}/counts"))


def bulk_title_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index the rated titles and search them for every word that the catalogue's titles hold."""
    words = F.explode(F.split(F.lower("primaryTitle"), " ")).alias("search")
    return search_in_bulk(spark, build_title_index(spark, tables_dir), read_input(spark, tables_dir, "raw_titles").select(words))
