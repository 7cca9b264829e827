"""Selections of rated titles: genre and range filters, search, suggestions, extents."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions import has_all_genres


def filter_all_genres(df: DataFrame, selected: Iterable[str], col: str = "genres") -> DataFrame:
    """Rows whose tags include every selected tag; an empty selection keeps all."""
    return df.where(has_all_genres(list(selected), col))


def filter_range(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    """Inclusive range on ``col``; nulls always drop, an absent bound is open."""
    c = F.col(col)
    cond = c.isNotNull()
    if lo is not None:
        cond = cond & (c >= lo)
    if hi is not None:
        cond = cond & (c <= hi)
    return df.where(cond)


def title_match(query: str, exact: bool = False, col: str = "title") -> F.Column:
    """Case-insensitive whole-title or substring match; a blank query matches nothing.

    The query is compared literally (``%`` and ``_`` are ordinary characters)
    and is not trimmed.
    """
    if query is None or query.strip() == "":
        return F.lit(False)
    title = F.lower(F.col(col))
    q = F.lower(F.lit(query))
    hit = (title == q) if exact else title.contains(q)
    return F.coalesce(hit, F.lit(False))


def search_titles(df: DataFrame, query: str, exact: bool = False) -> DataFrame:
    """Every row with a ``matched`` flag; no row is removed."""
    return df.select("id", "title", title_match(query, exact).alias("matched"))


def suggest_titles(df: DataFrame, query: str, limit: int = 10) -> DataFrame:
    """First ``limit`` substring matches by ascending id, numbered from 1."""
    hits = df.where(title_match(query)).orderBy("id").limit(limit)
    return hits.select(F.row_number().over(Window.orderBy("id")).cast("int").alias("rank"),
                       "id", "title", "year", "genres", "avgRating")


def selection_extent(df: DataFrame, col: str, unit: int = 1, weight: str | None = None) -> DataFrame:
    """Bounds (in ``unit`` steps, floor and ceiling) and size of a selection.

    Size is the row count, or the summed ``weight`` column.  Empty selections
    give null bounds and size 0.
    """
    c = F.col(col)
    if unit == 1:
        lo, hi = F.min(c), F.max(c)
    else:
        lo = F.floor(F.min(c) / unit).cast(df.schema[col].dataType)
        hi = F.ceil(F.max(c) / unit).cast(df.schema[col].dataType)
    n = F.coalesce(F.sum(weight), F.lit(0)) if weight else F.count(F.lit(1))
    return df.agg(lo.alias("lo"), hi.alias("hi"), n.cast("long").alias("n"))
