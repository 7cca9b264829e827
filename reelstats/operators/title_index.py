"""A search index over titles: which pieces of up to three letters occur where.

A search looks up its rarest piece and compares only the titles that hold it, so each search reads
a small part of the index.  Searches of up to three letters are pieces themselves.  Letters are
compared in lower case; all other characters, accents included, stand for themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LETTERS = 3
# A piece that very many titles hold is dealt over so many keys.
SHARES = 16


def pieces_of(text: Column, shortest: int, longest: int) -> Column:
    """The distinct pieces of ``text`` that have ``shortest`` to ``longest`` characters."""
    def pieces(size: int) -> Column:
        starts = F.when(F.char_length(text) >= size, F.sequence(F.lit(1), F.char_length(text) - (size - 1)))
        return F.coalesce(F.transform(starts, lambda k: F.substring(text, k, F.lit(size))), F.array().cast("array<string>"))

    return F.array_distinct(F.concat(*map(pieces, range(shortest, longest + 1))))


def index_titles(titles: DataFrame) -> DataFrame:
    """(piece, share, id, title) of titles (id, title); ``share`` spreads the titles of a common piece."""
    share = F.pmod(F.xxhash64("id"), F.lit(SHARES)).cast("int").alias("share")
    return titles.where("title IS NOT NULL").select(
        F.explode(pieces_of(F.lower("title"), 1, LETTERS)).alias("piece"), share, "id", "title")


def piece_counts(index: DataFrame) -> DataFrame:
    return index.groupBy("piece").agg(F.count("*").alias("titles"))


def answer_searches(searches: DataFrame, index: DataFrame, counts: DataFrame, limit: int = 10) -> DataFrame:
    """(search, rank, id, title, matches): the ``limit`` smallest ids that match each of the searches (search).

    ``index`` and ``counts`` are the stored results of the functions above.  A search that is empty
    or only white space matches nothing.
    """
    text = F.lower("search")
    whole = F.char_length(text) <= LETTERS
    pieces = F.when(whole, F.array(text)).otherwise(pieces_of(text, LETTERS, LETTERS))
    asked = (searches.select("search").distinct().where(~F.col("search").rlike(r"^\s*\z"))
             .select("search", pieces.alias("pieces")).select("search", F.size("pieces").alias("wanted"), F.explode("pieces").alias("piece")))
    rarest = (asked.join(counts, "piece").groupBy("search", "wanted")
              .agg(F.count("*").alias("known"), F.min_by("piece", F.struct("titles", "piece")).alias("piece"))
              .where("known = wanted")  # a piece that no title holds rules out the search
              .select("search", "piece", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share")))
    found = rarest.join(index, ["piece", "share"]).where(F.contains(F.lower("title"), F.lower("search"))).select("search", "id", "title")
    place = F.row_number().over(Window.partitionBy("search").orderBy("id"))
    first = found.select("*", place.alias("rank")).where(F.col("rank") <= limit)
    return (first.join(found.groupBy("search").agg(F.count("*").alias("matches")), "search")
            .select("search", F.col("rank").cast("int").alias("rank"), "id", "title", "matches"))
