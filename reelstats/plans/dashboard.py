"""Dashboard analyses over the curated tables.

Each entry point takes ``(spark, tables_dir)``: it makes sure the curation job
has written the curated tables for ``tables_dir`` (once per application), reads
them back with declared schemas and composes the operators into one lazy plan.
Keyword arguments carry the selection (genres, ranges, search text).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import age as A
from reelstats.operators import network as N
from reelstats.operators import proximity as P
from reelstats.operators import runtime as R
from reelstats.operators import selection as S
from reelstats.operators import titles as T
from reelstats.operators import trends as TR
from reelstats.operators import years as Y
from reelstats.plans.curation_job import curated_tables, derived_table


def rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated titles with their mean monthly rating: the base of every analysis.

    Built from the curated tables and written beside them once, so each
    analysis scans a title-sized table.
    """
    return derived_table(spark, tables_dir, "rated",
                         lambda titles, ratings: T.rated_titles(titles, ratings))


def facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating deltas placed by age since release, written once like ``rated``."""
    return derived_table(spark, tables_dir, "facts",
                         lambda titles, ratings: A.rating_age_facts(ratings, titles))


def _rated_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.explode_genres(rated(spark, tables_dir))


def _facts_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.explode_genres(facts(spark, tables_dir))


# Titles -----------------------------------------------------------------------

def rated_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated titles with avgRating."""
    return rated(spark, tables_dir)


def title_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated titles with their catalogue page address."""
    _, titles = curated_tables(spark, tables_dir)
    return T.title_urls(titles)


# Genre network ------------------------------------------------------------------

def genre_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles per genre tag and the unweighted mean rating of those titles."""
    return N.genre_nodes(rated(spark, tables_dir))


def genre_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated titles per unordered pair of co-occurring genre tags."""
    return N.genre_edges(rated(spark, tables_dir))


def genre_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures of the genre network in one row."""
    base = rated(spark, tables_dir)
    return N.genre_summary(N.genre_nodes(base), N.genre_edges(base))


def edge_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag pair, the share of each tag's titles carrying the other, and the overlap."""
    base = rated(spark, tables_dir)
    return N.edge_shares(N.genre_edges(base), N.genre_nodes(base))


def genre_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tag's neighbours, weighted by that tag's heaviest link."""
    return N.genre_neighbors(N.genre_edges(rated(spark, tables_dir)))


def popular_genres(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k tags with the most rated titles, as shares of the largest."""
    return N.popular_genres(N.genre_nodes(rated(spark, tables_dir)), k)


def top_rated_genres(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k tags rated highest on average."""
    return N.top_rated_genres(N.genre_nodes(rated(spark, tables_dir)), k)


def lowest_rated_genres(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k tags rated lowest on average."""
    return N.top_rated_genres(N.genre_nodes(rated(spark, tables_dir)), k, lowest=True)


# Years ------------------------------------------------------------------------

def rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and mean rating of rated titles with the anchored year range."""
    return Y.rating_summary(rated(spark, tables_dir))


def yearly_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean title rating per release year."""
    return Y.yearly_ratings(rated(spark, tables_dir))


def best_worst_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release years with the highest and the lowest mean rating."""
    return Y.best_worst_year(Y.yearly_ratings(rated(spark, tables_dir)))


def year_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether ratings rise or fall from the earliest to the latest years."""
    return Y.year_trend(Y.yearly_ratings(rated(spark, tables_dir)))


def top_titles(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k highest-rated titles."""
    return Y.top_titles(rated(spark, tables_dir), k)


def lowest_titles(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k lowest-rated titles."""
    return Y.top_titles(rated(spark, tables_dir), k, lowest=True)


def top_titles_by_genre(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k highest-rated titles of every tag."""
    return Y.top_titles_by_genre(rated(spark, tables_dir), k)


def year_selection_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounds and size of the release-year axis."""
    base = rated(spark, tables_dir).where(F.col("year").isNotNull())
    return S.selection_extent(base, "year")


def year_chart_points(spark: SparkSession, tables_dir: str,
                      genres: Sequence[str] = ("Drama", "Romance"),
                      years: tuple[int, int] = (1970, 2015)) -> DataFrame:
    """Titles carrying every selected tag with a release year in range."""
    sel = S.filter_range(S.filter_all_genres(rated(spark, tables_dir), genres), "year", *years)
    return sel.select("id", "title", "year", "avgRating")


def yearly_ratings_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean title rating per tag and release year."""
    return Y.yearly_ratings(_rated_genres(spark, tables_dir), by=("genre",))


def year_trend_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rise or fall of ratings across release years, per tag."""
    yearly = Y.yearly_ratings(_rated_genres(spark, tables_dir), by=("genre",))
    return Y.year_trend(yearly, by=("genre",))


def genre_selection_kpis(spark: SparkSession, tables_dir: str,
                         genres: Sequence[str] = ("Comedy", "Drama")) -> DataFrame:
    """Year-panel figures over titles carrying every selected tag."""
    return Y.year_selection_kpis(S.filter_all_genres(rated(spark, tables_dir), genres))


# Age since release -----------------------------------------------------------------

def rating_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each curated monthly rating minus its title's overall mean."""
    ratings, _ = curated_tables(spark, tables_dir)
    return A.rating_deltas(ratings).select("imdbId", "date", "ratingDelta")


def rating_age_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating deltas placed by time since release."""
    return facts(spark, tables_dir)


def votes_before_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly ratings dated before their title's release year."""
    ratings, titles = curated_tables(spark, tables_dir)
    return A.votes_before_release(ratings, titles)


def age_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating delta per month of age, with minimum support."""
    return A.age_curve(facts(spark, tables_dir))


def age_curve_rollup(spark: SparkSession, tables_dir: str, lo: int = 0, hi: int = 20) -> DataFrame:
    """The age curve over years lo..hi merged into yearly buckets."""
    return A.age_curve_window(A.age_curve(facts(spark, tables_dir)), lo, hi)


def age_curve_first_years(spark: SparkSession, tables_dir: str, lo: int = 0,
                          hi: int = 2) -> DataFrame:
    """The age curve in the chart's default two-year window, monthly."""
    return A.age_curve_window(A.age_curve(facts(spark, tables_dir)), lo, hi)


def age_phase_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Early against late rating deltas with a trend verdict."""
    return A.age_phase_stats(facts(spark, tables_dir))


def age_timing_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When, relative to release, monthly ratings fall."""
    return A.age_timing_stats(facts(spark, tables_dir))


def approx_age_timing_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age timing figures with sketch-based median and distinct count."""
    return A.age_timing_stats(facts(spark, tables_dir), approx=True)


def age_selection_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounds in years and total support of the age curve."""
    curve = A.age_curve(facts(spark, tables_dir))
    return S.selection_extent(curve, "monthsSinceRelease", unit=12, weight="count")


def age_curve_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The age curve of every tag."""
    return A.age_curve(_facts_genres(spark, tables_dir), by=("genre",))


def age_phase_stats_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Early and late rating-delta figures per tag."""
    return A.age_phase_stats(_facts_genres(spark, tables_dir), by=("genre",))


def age_timing_stats_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age timing figures per tag."""
    return A.age_timing_stats(_facts_genres(spark, tables_dir), by=("genre",))


# Runtime ------------------------------------------------------------------------

def _runtime_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.valid_runtime(rated(spark, tables_dir))


def runtime_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runtime distribution of rated titles with a plausible runtime."""
    return R.runtime_stats(_runtime_base(spark, tables_dir))


def approx_runtime_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runtime distribution with a sketch-based median."""
    return R.runtime_stats(_runtime_base(spark, tables_dir), approx=True)


def runtime_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and mean rating of short, medium and long titles."""
    return R.runtime_buckets(_runtime_base(spark, tables_dir))


def runtime_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-rated runtime category and whether longer titles rate higher."""
    return R.runtime_verdict(R.runtime_buckets(_runtime_base(spark, tables_dir)))


def runtime_selection_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounds and size of the runtime axis."""
    return S.selection_extent(_runtime_base(spark, tables_dir), "runtimeMinutes")


def runtime_chart_points(spark: SparkSession, tables_dir: str,
                         genres: Sequence[str] = ("Action",),
                         minutes: tuple[int, int] = (60, 180)) -> DataFrame:
    """Titles with a plausible runtime in range carrying every selected tag."""
    sel = S.filter_range(S.filter_all_genres(_runtime_base(spark, tables_dir), genres),
                         "runtimeMinutes", *minutes)
    return sel.select("id", "title", "runtimeMinutes", "avgRating")


def runtime_stats_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runtime distribution per tag."""
    return R.runtime_stats(T.explode_genres(_runtime_base(spark, tables_dir)), by=("genre",))


def runtime_buckets_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short, medium and long counts and ratings per tag."""
    return R.runtime_buckets(T.explode_genres(_runtime_base(spark, tables_dir)), by=("genre",))


def runtime_verdict_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runtime verdict per tag."""
    buckets = R.runtime_buckets(T.explode_genres(_runtime_base(spark, tables_dir)),
                                by=("genre",))
    return R.runtime_verdict(buckets, by=("genre",))


# Search -------------------------------------------------------------------------

def search_titles(spark: SparkSession, tables_dir: str, query: str = "ka") -> DataFrame:
    """Rated titles flagged when their title contains the query (any case)."""
    return S.search_titles(rated(spark, tables_dir), query)


def exact_title_search(spark: SparkSession, tables_dir: str, query: str = "kalo") -> DataFrame:
    """Rated titles flagged when their title equals the query (any case)."""
    return S.search_titles(rated(spark, tables_dir), query, exact=True)


def suggest_titles(spark: SparkSession, tables_dir: str, query: str = "ka") -> DataFrame:
    """Up to ten autocomplete suggestions for a typed text, by id."""
    return S.suggest_titles(rated(spark, tables_dir), query)


# Trend lines -----------------------------------------------------------------------

def year_poly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartic least-squares trend of title rating against release year."""
    pts = rated(spark, tables_dir).where(F.col("year").isNotNull())
    return TR.poly_trend(pts, "year", "avgRating")


def year_poly_trend_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartic least-squares trend of rating against year, per tag."""
    pts = _rated_genres(spark, tables_dir).where(F.col("year").isNotNull())
    return TR.poly_trend(pts, "year", "avgRating", by=("genre",))


def runtime_poly_trend(spark: SparkSession, tables_dir: str,
                       minutes: tuple[int, int] = (60, 180)) -> DataFrame:
    """Quartic least-squares trend of title rating against runtime in a window."""
    pts = S.filter_range(_runtime_base(spark, tables_dir), "runtimeMinutes", *minutes)
    return TR.poly_trend(pts, "runtimeMinutes", "avgRating")


def runtime_poly_trend_by_genre(spark: SparkSession, tables_dir: str,
                                minutes: tuple[int, int] = (60, 180)) -> DataFrame:
    """Quartic least-squares trend of rating against runtime, per tag."""
    pts = S.filter_range(_rated_genres(spark, tables_dir), "runtimeMinutes", *minutes)
    return TR.poly_trend(pts, "runtimeMinutes", "avgRating", by=("genre",))


def age_loess_trend(spark: SparkSession, tables_dir: str, lo: int = 0, hi: int = 2,
                    bandwidth: float = 0.25) -> DataFrame:
    """Robust LOESS of the age curve shown in the chart window (years lo..hi)."""
    curve = A.age_curve_window(A.age_curve(facts(spark, tables_dir)), lo, hi)
    return TR.loess_trend(curve, "monthsSinceRelease", "avgRatingDelta", bandwidth)


def age_loess_by_genre(spark: SparkSession, tables_dir: str, lo: int = 0, hi: int = 2,
                       bandwidth: float = 0.25) -> DataFrame:
    """Robust LOESS of every genre's age curve in the chart window."""
    curve = A.age_curve(_facts_genres(spark, tables_dir), by=("genre",))
    window = A.age_curve_window(curve, lo, hi, by=("genre",))
    return TR.loess_trend(window, "monthsSinceRelease", "avgRatingDelta", bandwidth,
                          by=("genre",))


# Pointer lookup ----------------------------------------------------------------------

def nearest_year_point(spark: SparkSession, tables_dir: str,
                       years: range = range(1900, 2026), stars: Sequence[int] = (1, 2, 3, 4, 5),
                       scale: tuple[float, float] = (10.0, 60.0),
                       radius: float = 30.0) -> DataFrame:
    """Nearest year-chart title to each pointer position (year + 0.5, stars)."""
    probes = (P.probe_grid(spark, years, stars, "probeYear", "probeRating")
              .withColumn("_px", F.col("probeYear") + F.lit(0.5)))
    pts = rated(spark, tables_dir).where(F.col("year").isNotNull())
    return P.nearest_point(probes, pts, ["probeYear", "probeRating"], "_px", "probeRating",
                           "year", "avgRating", scale, radius)


def nearest_runtime_point(spark: SparkSession, tables_dir: str,
                          minutes: range = range(5, 601, 5),
                          stars: Sequence[int] = (1, 2, 3, 4, 5),
                          scale: tuple[float, float] = (2.0, 60.0),
                          radius: float = 30.0) -> DataFrame:
    """Nearest runtime-chart title to each pointer position (minutes, stars)."""
    probes = P.probe_grid(spark, minutes, stars, "probeMinutes", "probeRating")
    return P.nearest_point(probes, _runtime_base(spark, tables_dir),
                           ["probeMinutes", "probeRating"], "probeMinutes", "probeRating",
                           "runtimeMinutes", "avgRating", scale, radius)


def nearest_age_point(spark: SparkSession, tables_dir: str, months: range = range(0, 25),
                      hundredths: Sequence[int] = tuple(range(-50, 51, 5)),
                      scale: tuple[float, float] = (20.0, 600.0),
                      radius: float = 30.0) -> DataFrame:
    """Nearest point of the first years' age curve to each pointer position.

    Pointers stand at (month + 0.5, hundredths / 100), half-way between two points, so
    distances are compared to 9 decimals and equal ones go to the earlier month.
    """
    probes = (P.probe_grid(spark, months, hundredths, "probeMonth", "probeHundredths")
              .select("*", (F.col("probeMonth") + F.lit(0.5)).alias("_px"),
                      (F.col("probeHundredths") / 100).alias("_py")))
    return P.nearest_point(probes, age_curve_first_years(spark, tables_dir),
                           ["probeMonth", "probeHundredths"], "_px", "_py", "monthsSinceRelease",
                           "avgRatingDelta", scale, radius, id_col="monthsSinceRelease",
                           keep=("avgRatingDelta",), digits=9)


# Selection panels -------------------------------------------------------------------

def age_curve_for_selection(spark: SparkSession, tables_dir: str,
                            genres: Sequence[str] = ("Drama",), lo: int = 0,
                            hi: int = 20) -> DataFrame:
    """The age curve of titles carrying every selected tag, in an age window.

    The selection is applied to the facts before the minimum support, as the
    age chart does; windows of six years or more merge into yearly buckets.
    """
    selected = S.filter_all_genres(facts(spark, tables_dir), genres)
    return A.age_curve_window(A.age_curve(selected), lo, hi)


def age_selection_kpis(spark: SparkSession, tables_dir: str,
                       genres: Sequence[str] = ("Drama", "Comedy")) -> DataFrame:
    """Age-panel figures of a selection in one row: early/late phases and timing."""
    selected = S.filter_all_genres(facts(spark, tables_dir), genres)
    timing = A.age_timing_stats(selected)
    names = timing.columns
    row = timing.select(F.struct(*names)).scalar()
    return A.age_phase_stats(selected).select("*", *[row.getField(c).alias(c) for c in names])


def runtime_selection_kpis(spark: SparkSession, tables_dir: str,
                           genres: Sequence[str] = ("Action",)) -> DataFrame:
    """Runtime-panel figures of a selection in one row: distribution and verdict."""
    selected = S.filter_all_genres(_runtime_base(spark, tables_dir), genres)
    verdict = R.runtime_verdict(R.runtime_buckets(selected))
    names = verdict.columns
    row = verdict.select(F.struct(*names)).scalar()
    return R.runtime_stats(selected).select("*", *[row.getField(c).alias(c) for c in names])


def year_chart_search_points(spark: SparkSession, tables_dir: str,
                             genres: Sequence[str] = ("Drama", "Romance"),
                             years: tuple[int, int] = (1970, 2015),
                             query: str = "ka") -> DataFrame:
    """Year-chart points of a selection, flagged where the title matches the search."""
    points = year_chart_points(spark, tables_dir, genres, years)
    return points.select("*", S.title_match(query).alias("matched"))


def runtime_chart_search_points(spark: SparkSession, tables_dir: str,
                                genres: Sequence[str] = ("Action",),
                                minutes: tuple[int, int] = (60, 180),
                                query: str = "ka") -> DataFrame:
    """Runtime-chart points of a selection, flagged where the title matches the search."""
    points = runtime_chart_points(spark, tables_dir, genres, minutes)
    return points.select("*", S.title_match(query).alias("matched"))


def selection_top_titles(spark: SparkSession, tables_dir: str,
                         genres: Sequence[str] = ("Comedy", "Drama"), k: int = 3) -> DataFrame:
    """The k highest and the k lowest rated titles carrying every selected tag.

    A selection of fewer than 2k titles names some of them in both lists.
    """
    selected = S.filter_all_genres(rated(spark, tables_dir), genres)
    top = Y.top_titles(selected, k).select(F.lit("top").alias("list"), "*")
    bottom = Y.top_titles(selected, k, lowest=True).select(F.lit("bottom").alias("list"), "*")
    return top.unionByName(bottom)


def selection_trend_lines(spark: SparkSession, tables_dir: str,
                          genres: Sequence[str] = ("Drama", "Romance"),
                          years: tuple[int, int] = (1970, 2015),
                          minutes: tuple[int, int] = (60, 180)) -> DataFrame:
    """Quartic trends of a selection's ratings against release year and against runtime.

    Each title is one point of either chart where its value lies in the chart's range.
    """
    selected = S.filter_all_genres(rated(spark, tables_dir), genres)
    axes = F.array(*[
        F.struct(F.lit(chart).alias("chart"),
                 F.when(F.col(col).between(*window), F.col(col)).cast("long").alias("x"))
        for chart, col, window in (("year", "year", years), ("runtime", "runtimeMinutes", minutes))])
    points = selected.select("avgRating", F.inline(axes))
    return TR.poly_trend(points, "x", "avgRating", by=("chart",))


def selection_suggestions(spark: SparkSession, tables_dir: str, query: str = "ka",
                          genres: Sequence[str] = ("Drama", "Romance"),
                          years: tuple[int, int] = (1970, 2015)) -> DataFrame:
    """Up to ten suggestions for a typed text among the titles that the year chart shows."""
    shown = S.filter_range(S.filter_all_genres(rated(spark, tables_dir), genres), "year", *years)
    return S.suggest_titles(shown, query)


def selection_age_loess(spark: SparkSession, tables_dir: str, genres: Sequence[str] = ("Drama",),
                        lo: int = 0, hi: int = 2, bandwidth: float = 0.25) -> DataFrame:
    """Robust LOESS of the age curve of titles carrying every selected tag."""
    curve = age_curve_for_selection(spark, tables_dir, genres, lo, hi)
    return TR.loess_trend(curve, "monthsSinceRelease", "avgRatingDelta", bandwidth)
