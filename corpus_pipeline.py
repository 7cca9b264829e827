"""From raw documents to training sequences.

Each stage takes (spark, docs, folder) and works on all that the one before kept; ``folder``
holds the ratings that the classifier learns from.  All stages but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.llm.curriculum import mix_sources
from reelstats.llm.exact_copies import drop_exact_copies
from reelstats.llm.near_copies import drop_near_copies
from reelstats.llm.packing import pack_documents
from reelstats.llm.quality import fit_on_ratings, grade_documents
from reelstats.llm.queries import rated_grades, vocabulary_path
from reelstats.llm.shared import read_table, written


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier selects."""
    model = fit_on_ratings(docs, rated_grades(spark, folder))
    return grade_documents(docs, model).filter("kept").select("doc.*")


def keep_one_of_equals(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose texts share 80 % of their five-word runs."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in training order, some of them several times, sources at their target weights."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, laid out in sequences of equal length."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("quality classifier", keep_good),
    ("exact copies", keep_one_of_equals),
    ("near copies", keep_one_of_similar),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
