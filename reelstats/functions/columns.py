"""Scalar column functions.

Each function takes and returns ``Column`` expressions, so they compose into
one projection that Spark compiles with whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The vote scale: half stars from 0.5 to 5.0.  Anything else is off the scale.
VALID_STARS = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)

# Genre tags removed from every title during cleaning (case-sensitive).
EXCLUDED_GENRES = ("Adult", "Film-Noir", "Game-Show", "Music", "News", "Reality-TV",
                   "Short", "Talk-Show")

# Public catalogue page of a title: the prefix, then "tt" and the id zero-padded
# to at least seven digits, then a slash.
TITLE_URL_FORMAT = "https://www.imdb.com/title/tt%07d/"

SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_vote(rating: str | Column = "rating", ts: str | Column = "timestamp") -> Column:
    """True for a vote on the half-star scale with a known time.

    Null for a null rating, which a filter treats as false; kept as a plain
    ``IN`` and ``IS NOT NULL`` so both reach the Parquet scan as pushed filters.
    """
    return _col(rating).isin(list(VALID_STARS)) & _col(ts).isNotNull()


def vote_rejection_reason(rating: str | Column = "rating",
                          ts: str | Column = "timestamp") -> Column:
    """First applicable reason a vote is rejected, or null for a valid vote."""
    r = _col(rating)
    return (F.when(r.isNull(), F.lit("null_rating"))
            .when(~r.isin(list(VALID_STARS)), F.lit("off_scale"))
            .when(_col(ts).isNull(), F.lit("null_time")))


def rating_halves(rating: str | Column = "rating") -> Column:
    """A valid vote as an exact integer number of half stars (1..10)."""
    return (_col(rating) * 2).cast("long")


def truncated_tenths(halves_sum: str | Column, votes: str | Column) -> Column:
    """floor(10 x mean vote) computed exactly from a half-star sum and a count.

    The mean is halves / (2 x votes) stars, so ten times it is
    5 x halves / votes; integer division keeps it exact for any count.
    """
    return F.expr(f"(5 * {_sql(halves_sum)}) div {_sql(votes)}").cast("short")


def _sql(c: str | Column) -> str:
    if isinstance(c, str):
        return f"`{c}`"
    raise TypeError("pass column names to truncated_tenths")


def epoch_to_timestamp(ts: str | Column = "timestamp") -> Column:
    """Epoch seconds to a timestamp instant."""
    return F.timestamp_seconds(_col(ts))


def epoch_to_month(ts: str | Column = "timestamp") -> Column:
    """Epoch seconds to the first day of its UTC calendar month.

    Day arithmetic on the epoch keeps the result independent of the session
    time zone.
    """
    day = F.date_from_unix_date(F.floor(_col(ts) / SECONDS_PER_DAY).cast("int"))
    return F.trunc(day, "month")


def parse_title_id(tconst: str | Column = "tconst") -> Column:
    """Catalogue id text such as ``tt0016076`` to the number 16076."""
    return F.regexp_replace(_col(tconst), "^tt", "").cast("long")


def parse_genres(genres: str | Column = "genres",
                 excluded: Iterable[str] = EXCLUDED_GENRES) -> Column:
    """Comma-joined tags to a distinct tag array without the excluded tags.

    Pieces are kept exactly as written: no trimming and case-sensitive.
    ``array_except`` also removes duplicate pieces.
    """
    excluded = list(excluded)
    pieces = F.split(_col(genres), ",")
    if not excluded:
        return F.array_distinct(pieces)
    return F.array_except(pieces, F.array(*[F.lit(g) for g in excluded]))


def as_month_date(c: str | Column, kind: str = "date") -> Column:
    """A rating month given as a date, a ``YYYY-MM...`` string or epoch days.

    ``kind`` names the column's form; text that does not start with a valid
    year and month gives null, so such rows are skipped by age filters.
    """
    c = _col(c)
    if kind == "date":
        return c.cast("date")
    if kind == "string":
        return F.try_to_date(F.substring(c, 1, 7), "yyyy-MM")
    if kind == "epoch_days":
        return F.date_from_unix_date(c.cast("int"))
    raise ValueError(f"unknown month form: {kind}")


def years_since_release(date: str | Column = "date", year: str | Column = "year") -> Column:
    """Calendar years between a release year and a date."""
    return (F.year(_col(date)) - _col(year)).cast("int")


def months_since_release(date: str | Column = "date", year: str | Column = "year") -> Column:
    """Months since a release taken as January of its year."""
    return (F.lit(12) * years_since_release(date, year) + F.month(_col(date)) - 1).cast("int")


def has_all_genres(selected: Iterable[str], genres: str | Column = "genres") -> Column:
    """True when the tag array contains every selected tag (exact match).

    An empty selection keeps everything; Catalyst folds the constant away.
    """
    cond = F.lit(True)
    for g in selected:
        cond = cond & F.array_contains(_col(genres), g)
    return F.coalesce(cond, F.lit(False))


def title_url(id_col: str | Column = "id") -> Column:
    """Public catalogue page of a numeric title id; null for a null id."""
    c = _col(id_col)
    return F.when(c.isNotNull(), F.format_string(TITLE_URL_FORMAT, c))
