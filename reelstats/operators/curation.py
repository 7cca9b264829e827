"""Curation: raw votes and catalogue dump to curated monthly ratings and titles.

The one vote-sized shuffle is the monthly reduction.  Votes are first summed per
(vote-side id, month) with Spark's partial aggregation, so a title holding a
large share of all votes costs one small row per month and map task before any
exchange; only then are they mapped to catalogue ids and pooled.  Everything
after that works on the monthly table, which has at most one row per title and
month.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions import (
    EXCLUDED_GENRES,
    epoch_to_month,
    is_valid_vote,
    parse_genres,
    parse_title_id,
    rating_halves,
    truncated_tenths,
    vote_rejection_reason,
)

FILM_TYPES = ("movie", "tvMovie")


def valid_votes(raw_ratings: DataFrame) -> DataFrame:
    """Votes on the half-star scale with a known time; repeated rows all count."""
    return raw_ratings.where(is_valid_vote("rating", "timestamp"))


def quarantined_votes(raw_ratings: DataFrame) -> DataFrame:
    """Raw votes the curation rejects, each with the first reason that applies."""
    reason = vote_rejection_reason("rating", "timestamp")
    return (raw_ratings.select("userId", "movieId", "rating", "timestamp",
                               reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def vote_month_sums(raw_ratings: DataFrame, keys: Sequence[str] = ("movieId",)) -> DataFrame:
    """Valid votes summed per (keys..., month) as exact half-star sums and counts."""
    keys = list(keys)
    return (valid_votes(raw_ratings)
            .select(*keys, epoch_to_month("timestamp").alias("date"),
                    rating_halves("rating").alias("h"))
            .groupBy(*keys, "date")
            .agg(F.sum("h").alias("halves"), F.count(F.lit(1)).alias("votes")))


def sort_votes(raw_ratings: DataFrame) -> DataFrame:
    """One pass over the votes that both reduces and quarantines.

    Valid votes are summed per (vote-side id, month); each rejected vote stays
    its own row with all its columns and reason.  Both come from a single
    grouped aggregate, so the vote table is scanned and shuffled once.  A
    rejected vote is keyed by a row id, so even a huge group of identical
    rejected rows is spread over tasks instead of collapsing into one row that
    a single task would have to expand again.  Columns: kind ('valid' or
    'rejected'), movieId, date, halves, copies (votes in the row), userId,
    rating, timestamp, reason.
    """
    reason = vote_rejection_reason("rating", "timestamp")
    rejected = reason.isNotNull()
    keyed = raw_ratings.select(
        "movieId", reason.alias("reason"),
        F.when(rejected, F.monotonically_increasing_id()).alias("_row"),
        F.when(~rejected, epoch_to_month("timestamp")).alias("date"),
        F.when(~rejected, rating_halves("rating")).alias("h"),
        F.when(rejected, F.col("userId")).alias("userId"),
        F.when(rejected, F.col("rating")).alias("rating"),
        F.when(rejected, F.col("timestamp")).alias("timestamp"))
    return (keyed.groupBy("reason", "_row", "movieId", "date", "userId", "rating", "timestamp")
            .agg(F.sum("h").alias("halves"), F.count(F.lit(1)).alias("copies"))
            .drop("_row")
            .withColumn("kind", F.when(F.col("reason").isNull(), F.lit("valid"))
                        .otherwise(F.lit("rejected"))))


def sorted_valid(sorted_votes: DataFrame) -> DataFrame:
    """Valid part of ``sort_votes``: (movieId, date, halves, votes)."""
    return (sorted_votes.where(F.col("kind") == "valid")
            .select("movieId", "date", "halves", F.col("copies").alias("votes")))


def sorted_rejected(sorted_votes: DataFrame) -> DataFrame:
    """Rejected part of ``sort_votes``, one row per rejected raw vote."""
    return (sorted_votes.where(F.col("kind") == "rejected")
            .select("userId", "movieId", "rating", "timestamp", "reason"))


def pool_by_title(per_movie: DataFrame, links: DataFrame, how: str = "left") -> DataFrame:
    """Map per-(vote-side id, month) sums to catalogue ids and pool them."""
    mapped = per_movie.join(links.select("movieId", "imdbId"), "movieId", how)
    return (mapped.groupBy("imdbId", "date")
            .agg(F.sum("halves").alias("halves"), F.sum("votes").alias("votes")))


def monthly_vote_sums(raw_ratings: DataFrame, links: DataFrame) -> DataFrame:
    """Half-star sums and vote counts per (catalogue id, month).

    Votes whose vote-side id has no link keep a null catalogue id; two
    vote-side ids sharing one catalogue id pool together.
    """
    return pool_by_title(vote_month_sums(raw_ratings), links)


def with_monthly_rating(sums: DataFrame) -> DataFrame:
    """Add ``rating``: floor(10 x mean vote) from the exact sums."""
    return sums.withColumn("rating", truncated_tenths("halves", "votes"))


def monthly_ratings(raw_ratings: DataFrame, links: DataFrame) -> DataFrame:
    """One mean rating per (catalogue id, month), before catalogue filtering.

    Columns: imdbId, date, rating (truncated tenths of a star), votes.
    """
    return (with_monthly_rating(monthly_vote_sums(raw_ratings, links))
            .select("imdbId", "date", "rating", "votes"))


def filter_titles(raw_titles: DataFrame, types: Iterable[str] = FILM_TYPES) -> DataFrame:
    """Catalogue entries of a listed type with genres present."""
    return raw_titles.where(F.col("titleType").isin(list(types)) & F.col("genres").isNotNull())


def clean_titles(raw_titles: DataFrame, types: Iterable[str] = FILM_TYPES,
                 excluded: Iterable[str] = EXCLUDED_GENRES) -> DataFrame:
    """Typed film entries with parsed genre sets.

    Keeps listed title types with genres present, parses the genre tags minus
    the excluded ones and drops entries left with no tag.  Columns: id, title,
    year, runtimeMinutes, genres.
    """
    return (filter_titles(raw_titles, types)
            .select(parse_title_id("tconst").alias("id"),
                    F.col("primaryTitle").alias("title"),
                    F.col("startYear").cast("int").alias("year"),
                    F.col("runtimeMinutes").cast("long").alias("runtimeMinutes"),
                    parse_genres("genres", excluded).alias("genres"))
            .where(F.size("genres") > 0))


def reconcile(ratings: DataFrame, titles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ratings that have a title, then titles that keep a rating (two semi joins)."""
    kept_ratings = ratings.join(titles.select(F.col("id").alias("imdbId")), "imdbId", "left_semi")
    kept_titles = titles.join(kept_ratings.select(F.col("imdbId").alias("id")), "id", "left_semi")
    return kept_ratings, kept_titles


def activity_counts(ratings: DataFrame) -> DataFrame:
    """Number of rated months per title: (imdbId, count)."""
    return ratings.groupBy("imdbId").agg(F.count(F.lit(1)).alias("count"))


def activity_threshold(counts: DataFrame, p: float = 0.75, col: str = "count") -> DataFrame:
    """Exact discrete quantile of the per-title counts, as one row (threshold, titles).

    With the n counts sorted ascending the threshold is the one at zero-based
    position round((n-1) x p), halves rounded up, so it is always an observed
    count.  The counts are first reduced to a histogram (one row per distinct
    count, bounded by the number of months covered), and the running total over
    that histogram finds the position, so no title-sized data is sorted.
    """
    return threshold_of_histogram(counts.groupBy(col).agg(F.count(F.lit(1)).alias("freq")), p, col)


def threshold_of_histogram(hist: DataFrame, p: float = 0.75, col: str = "count", by: Sequence[str] = ()) -> DataFrame:
    """The same from the number of titles (``freq``) with each count, per group of ``by``."""
    ordered = Window.partitionBy(*by).orderBy(col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*by)
    ranked = (hist.withColumn("upto", F.sum("freq").over(ordered))
              .withColumn("n", F.sum("freq").over(whole)))
    target = F.floor((F.col("n") - 1) * F.lit(p) + F.lit(0.5)) + 1
    return (ranked.groupBy(*by).agg(F.min(F.when(F.col("upto") >= target, F.col(col))).cast("long")
                                    .alias("threshold"),
                                    F.coalesce(F.max("n"), F.lit(0)).cast("long").alias("titles")))


def approx_activity_threshold(counts: DataFrame, p: float = 0.75, accuracy: int = 10000,
                              col: str = "count") -> DataFrame:
    """Activity threshold from ``percentile_approx`` for very large title sets.

    The returned count is an observed value whose rank is within about
    1/accuracy of the exact rank; the number of titles stays exact.
    """
    return counts.agg(F.percentile_approx(col, p, accuracy).cast("long").alias("threshold"),
                      F.count(F.lit(1)).alias("titles"))


def most_active(counts: DataFrame, threshold: DataFrame) -> DataFrame:
    """Titles whose count reaches the threshold, ties kept.

    The one-row threshold enters as a scalar subquery, evaluated once and
    inlined into the filter.
    """
    return counts.where(F.col("count") >= threshold.select("threshold").scalar())


def keep_most_active(ratings: DataFrame, titles: DataFrame,
                     p: float = 0.75) -> tuple[DataFrame, DataFrame]:
    """Restrict reconciled ratings and titles to the most continuously rated titles."""
    counts = activity_counts(ratings)
    active = most_active(counts, activity_threshold(counts, p)).select("imdbId")
    kept_ratings = ratings.join(active, "imdbId", "left_semi")
    kept_titles = titles.join(active.select(F.col("imdbId").alias("id")), "id", "left_semi")
    return kept_ratings, kept_titles


def most_active_titles(ratings: DataFrame, p: float = 0.75) -> DataFrame:
    """Titles passing the activity threshold with their rated months and span.

    ``ratings`` are reconciled monthly rows.  Columns: imdbId, months, first, last.
    """
    spans = (ratings.groupBy("imdbId")
             .agg(F.count(F.lit(1)).alias("count"), F.min("date").alias("first"),
                  F.max("date").alias("last")))
    threshold = activity_threshold(spans.select("count"), p)
    return (most_active(spans, threshold)
            .select("imdbId", F.col("count").alias("months"), "first", "last"))


@dataclass(frozen=True)
class Curated:
    """Curated tables with the intermediate stages kept for auditing."""

    ratings: DataFrame
    titles: DataFrame
    reduced_ratings: DataFrame
    clean_titles: DataFrame
    reconciled_ratings: DataFrame
    reconciled_titles: DataFrame


def curate_from_monthly(monthly: DataFrame, titles: DataFrame, p: float = 0.75) -> Curated:
    """Reconcile and threshold an already reduced monthly table.

    ``monthly`` has imdbId, date and rating (extra columns are ignored);
    ``titles`` are clean titles.
    """
    reduced = monthly.select("imdbId", "date", "rating")
    rec_ratings, rec_titles = reconcile(reduced, titles)
    ratings, kept_titles = keep_most_active(rec_ratings, rec_titles, p)
    return Curated(ratings=ratings, titles=kept_titles, reduced_ratings=reduced,
                   clean_titles=titles, reconciled_ratings=rec_ratings,
                   reconciled_titles=rec_titles)


def curate(raw_ratings: DataFrame, links: DataFrame, raw_titles: DataFrame,
           p: float = 0.75) -> Curated:
    """The whole curation as one lazy plan: reduce, clean, reconcile, threshold."""
    return curate_from_monthly(monthly_ratings(raw_ratings, links), clean_titles(raw_titles), p)


def curation_audit(curated: Curated) -> DataFrame:
    """Row counts of both tables at each stage: (stage, table, rows), six rows."""
    stages = [
        ("reduced", "ratings", curated.reduced_ratings),
        ("reduced", "titles", curated.clean_titles),
        ("reconciled", "ratings", curated.reconciled_ratings),
        ("reconciled", "titles", curated.reconciled_titles),
        ("active", "ratings", curated.ratings),
        ("active", "titles", curated.titles),
    ]
    parts = [df.agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(stage).alias("stage"), F.lit(table).alias("table"), "rows")
             for stage, table, df in stages]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def curation_changes(before: DataFrame, after: DataFrame, titles: DataFrame) -> DataFrame:
    """Titles whose curated monthly ratings differ between two curations.

    ``before`` and ``after`` are curated ratings, ``titles`` the clean titles of both.  Columns:
    imdbId, title, change ('entered', 'left' or 'changed'), and months and mean rating before and
    after; a side that lacks the title has 0 months and no mean.
    """
    def side(ratings: DataFrame, old: int) -> DataFrame:
        return ratings.select("imdbId", "date", F.col("rating").cast("long").alias("rating"),
                              F.lit(old).alias("old"), F.lit(1 - old).alias("new"))

    months = (side(before, 1).unionByName(side(after, 0)).groupBy("imdbId", "date", "rating")
              .agg(F.sum("old").alias("old"), F.sum("new").alias("new")))
    sums = months.groupBy("imdbId").agg(
        F.sum("old").alias("monthsBefore"), F.sum("new").alias("monthsAfter"),
        F.sum(F.col("old") * F.col("rating")).alias("tenthsBefore"),
        F.sum(F.col("new") * F.col("rating")).alias("tenthsAfter"),
        F.bool_or(F.col("old") != F.col("new")).alias("differs"))
    change = (F.when(F.col("monthsBefore") == 0, "entered").when(F.col("monthsAfter") == 0, "left")
              .otherwise("changed"))
    means = [F.when(F.col(f"months{s}") > 0, F.col(f"tenths{s}") / F.col(f"months{s}") / 10)
             .alias(f"rating{s}") for s in ("Before", "After")]
    names = titles.groupBy(F.col("id").alias("imdbId")).agg(F.min("title").alias("title"))
    return (sums.where("differs").join(names, "imdbId")
            .select("imdbId", "title", change.alias("change"), "monthsBefore", "monthsAfter", *means))


def refreshed_by_key(stored: DataFrame, landed: DataFrame, key: str) -> DataFrame:
    """The stored rows with landed ones replacing or joining those of the same ``key``.

    ``landed`` adds modificationTime, path and place (which rises within a file) to the stored
    columns.  Of several landed rows the latest file's counts, then the larger path's, then the
    last line.  Landed rows without a key can't replace any and are left out.
    """
    rest = [c for c in stored.columns if c != key]
    latest = (landed.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.max(F.struct("modificationTime", "path", "place", F.struct(*rest).alias("entry"))).alias("last"))
              .select(key, "last.entry.*"))
    return stored.join(latest, key, "left_anti").unionByName(latest)


def catalogue_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Clean titles that were added, removed or changed: (id, change, the entry afterwards).

    Genres compare as sets.  Of repeated entries of one id the smallest counts.
    """
    def entries(titles: DataFrame, name: str) -> DataFrame:
        entry = F.struct("title", "year", "runtimeMinutes", F.sort_array("genres").alias("genres"))
        return titles.groupBy("id").agg(F.min(entry).alias(name))

    both = (entries(before, "old").unionByName(entries(after, "new"), allowMissingColumns=True).groupBy("id")
            .agg(F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new")))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .otherwise("changed"))
    return (both.where(~F.col("old").eqNullSafe(F.col("new")))
            .select("id", change.alias("change"), "new.*"))
