"""The corpus operators applied to the tables of a folder.

Every function takes (spark, folder) and returns one DataFrame over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import (
    curriculum,
    exact_copies,
    near_copies,
    near_vectors,
    packing,
    personal_data,
    quality,
    repeated_passages,
    url_trust,
    vector_codes,
    vector_search,
)
from reelstats.llm.shared import read_table


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), vocabulary_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from each document, and when."""
    plan = curriculum.plan_curriculum(read_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source", "positions")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of the first four kinds."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    certain = personal_data.KINDS[:4]

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    base = F.filter("spans", lambda s: s.kind.isin(*certain))
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its group of equal texts and which one of them stays."""
    return exact_copies.mark_exact_copies(read_table(spark, folder, "documents"))


def rated_grades(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, grade) from the labels: 0 toxic, 1 poor, 2 good."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return read_table(spark, folder, "labels").select("doc_id", grade.alias("grade"))


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, the probability that it is good, and whether it is selected."""
    docs = read_table(spark, folder, "documents")
    model = quality.fit_on_ratings(docs, rated_grades(spark, folder))
    return quality.grade_documents(docs, model).select("doc.doc_id", "expected_grade", "tail_probability", "kept")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth id, among all others."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = (read_table(spark, folder, "embeddings").filter(vector_search.usable(F.col("embedding")))
               .select("vec_id", whole.alias("vector")))
    return vector_search.search_top_k(vectors, F.col("vec_id") % 50 == 0)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page's address may be used, and the rule that says so."""
    return url_trust.judge_urls(read_table(spark, folder, "pages"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the group of texts that share 85 % of their three-word runs."""
    return near_copies.near_copy_components(read_table(spark, folder, "documents"), words=3, percent=85)


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    cut = repeated_passages.remove_repeated_passages(read_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as four bytes, with what that loses, and a digest of the codebooks."""
    coded, books = vector_codes.compress_vectors(read_table(spark, folder, "embeddings"))
    return vector_codes.with_label_errors(coded).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error",
        F.lit(vector_codes.codebooks_digest(books)).alias("codebooks_sha256"))


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every vector, how many others have a cosine of 0.9 or more with it, and its group."""
    return near_vectors.near_vector_components(read_table(spark, folder, "embeddings"))
