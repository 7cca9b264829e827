import pytest
from pyspark.sql import types as T

# Made-up rows with nulls, ties, repeats, white space, long words and letters beyond ASCII.
ODD_TEXTS = [
    None, "", " ", "one", "ONE", "one two  three\nfour ", "İstanbul É é", "ÉCOLE école", "same text here",
    "Same Text HERE", "same text here", "x" * 30_000, "word " * 5_000, "  lead and\ttab", "a b c", "你好 世界",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd documents over a few sources, one source holding a third of all rows, with an extra column."""
    rows = [(n, t, None if n % 5 == 0 else "hot" if n % 3 == 0 else f"s{n % 4}", f"extra {n}")
            for n, t in enumerate(ODD_TEXTS * 3)]
    rows += [(None, "no id", "s1", "x"), (7, "repeated id", "s1", "x"), (7, "repeated id", "s1", "x")]
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                           T.StructField("source", T.StringType()), T.StructField("digest", T.StringType())])
    return spark.createDataFrame(rows, schema).repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
