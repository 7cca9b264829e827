"""Reference SQL of the dashboard queries, for DuckDB over the raw tables.

Built on the curation building blocks, each constant states what one query
returns.  Several use deliberately different, brute-force formulations (pair
self-joins for edges, sorted subqueries for ranks) so they check the Spark
plans rather than repeat them.
"""

from reelstats.plans.curation_sql import CURATION_CTES

DASHBOARD_CTES = CURATION_CTES + """,
rated AS (
  SELECT t.id, t.title, t.year, t.runtimeMinutes, t.genres, m.s / m.n / 10 AS avgRating
  FROM curated_titles t
  JOIN (SELECT imdbId, CAST(sum(rating) AS BIGINT) AS s, count(*) AS n
        FROM curated_ratings GROUP BY imdbId) m ON t.id = m.imdbId
),
rated_genres AS (
  SELECT r.*, u.genre FROM rated r, unnest(r.genres) AS u(genre)
),
nodes AS (
  SELECT genre AS id, count(*) AS count, avg(avgRating) AS avgRating FROM rated_genres GROUP BY genre
),
edges AS (
  SELECT a.genre AS source, b.genre AS target, count(*) AS value
  FROM rated_genres a JOIN rated_genres b ON a.id = b.id AND a.genre < b.genre
  GROUP BY a.genre, b.genre
),
yearly AS (
  SELECT year, avg(avgRating) AS avgRating, count(*) AS titles
  FROM rated WHERE year IS NOT NULL GROUP BY year
),
deltas AS (
  SELECT r.imdbId, r.date, r.rating,
         r.rating / 10 - sum(r.rating) OVER (PARTITION BY r.imdbId) / count(*) OVER (PARTITION BY r.imdbId) / 10
           AS ratingDelta
  FROM curated_ratings r
),
placed AS (
  SELECT d.imdbId, d.date, d.rating, d.ratingDelta, t.year, t.genres,
         CAST(year(d.date) - t.year AS INTEGER) AS yearsSinceRelease,
         CAST(12 * (year(d.date) - t.year) + month(d.date) - 1 AS INTEGER) AS monthsSinceRelease
  FROM deltas d JOIN curated_titles t ON d.imdbId = t.id
  WHERE t.year IS NOT NULL
),
facts AS (
  SELECT imdbId, date, yearsSinceRelease, monthsSinceRelease, ratingDelta, genres
  FROM placed WHERE yearsSinceRelease >= 0 AND yearsSinceRelease < 100
),
facts_genres AS (
  SELECT f.*, u.genre FROM facts f, unnest(f.genres) AS u(genre)
),
curve AS (
  SELECT monthsSinceRelease, avg(ratingDelta) AS avgRatingDelta, count(*) AS count
  FROM facts GROUP BY monthsSinceRelease HAVING count(*) >= 10
),
runtime_base AS (
  SELECT * FROM rated WHERE runtimeMinutes > 0 AND runtimeMinutes <= 600
),
runtime_genres AS (
  SELECT r.*, u.genre FROM runtime_base r, unnest(r.genres) AS u(genre)
),
labels AS (
  SELECT * FROM (VALUES ('Short (<90m)', 1), ('Medium (90-150m)', 2), ('Long (>150m)', 3))
    AS v(category, position)
),
categorised AS (
  SELECT *, CASE WHEN runtimeMinutes < 90 THEN 1 WHEN runtimeMinutes <= 150 THEN 2 ELSE 3 END
    AS position FROM runtime_genres
),
categorised_all AS (
  SELECT *, CASE WHEN runtimeMinutes < 90 THEN 1 WHEN runtimeMinutes <= 150 THEN 2 ELSE 3 END
    AS position FROM runtime_base
),
buckets AS (
  SELECT l.category, l.position, count(c.id) AS count, coalesce(avg(c.avgRating), 0) AS avgRating
  FROM labels l LEFT JOIN categorised_all c ON c.position = l.position
  GROUP BY l.category, l.position
),
buckets_by_genre AS (
  SELECT g.genre, l.category, l.position, count(c.id) AS count,
         coalesce(avg(c.avgRating), 0) AS avgRating
  FROM (SELECT DISTINCT genre FROM runtime_genres) g CROSS JOIN labels l
  LEFT JOIN categorised c ON c.genre = g.genre AND c.position = l.position
  GROUP BY g.genre, l.category, l.position
)
"""


def _q(body: str) -> str:
    return "WITH " + DASHBOARD_CTES + body


RATED_TITLES_SQL = _q("SELECT id, title, year, runtimeMinutes, genres, avgRating FROM rated")

TITLE_URLS_SQL = _q("""
SELECT id, title,
       'https://www.imdb.com/title/tt' || CASE WHEN length(CAST(id AS VARCHAR)) < 7
            THEN lpad(CAST(id AS VARCHAR), 7, '0') ELSE CAST(id AS VARCHAR) END || '/' AS url
FROM curated_titles""")

GENRE_NODES_SQL = _q("SELECT id, count, avgRating FROM nodes")

GENRE_EDGES_SQL = _q("SELECT source, target, value FROM edges")

GENRE_SUMMARY_SQL = _q("""
SELECT count(*) AS totalGenres, CAST(coalesce(sum(count), 0) AS BIGINT) AS totalMemberships,
       coalesce(max(count), 1) AS maxNodeCount,
       coalesce((SELECT max(value) FROM edges), 1) AS maxEdgeValue,
       coalesce(min(avgRating), 0) AS minGenreRating, coalesce(max(avgRating), 0) AS maxGenreRating
FROM nodes""")

EDGE_SHARES_SQL = _q("""
SELECT e.source, e.target, e.value, s.count AS sourceCount, t.count AS targetCount,
       e.value / s.count * 100 AS sourcePct, e.value / t.count * 100 AS targetPct,
       greatest(e.value / s.count, e.value / t.count) AS strength
FROM edges e JOIN nodes s ON s.id = e.source JOIN nodes t ON t.id = e.target""")

GENRE_NEIGHBORS_SQL = _q("""
SELECT genre, neighbor, value, value / max(value) OVER (PARTITION BY genre) AS relativeStrength
FROM (SELECT source AS genre, target AS neighbor, value FROM edges
      UNION ALL SELECT target, source, value FROM edges)""")

POPULAR_GENRES_SQL = _q("""
SELECT CAST(row_number() OVER (ORDER BY count DESC, id) AS INTEGER) AS rank, id AS genre, count,
       count / (SELECT max(count) FROM nodes) * 100 AS pctOfMax
FROM nodes ORDER BY count DESC, id LIMIT 3""")

TOP_RATED_GENRES_SQL = _q("""
SELECT CAST(row_number() OVER (ORDER BY round(avgRating, 9) DESC, id) AS INTEGER) AS rank,
       id AS genre, avgRating AS rating
FROM nodes WHERE avgRating IS NOT NULL ORDER BY round(avgRating, 9) DESC, id LIMIT 3""")

LOWEST_RATED_GENRES_SQL = _q("""
SELECT CAST(row_number() OVER (ORDER BY round(avgRating, 9), id) AS INTEGER) AS rank,
       id AS genre, avgRating AS rating
FROM nodes WHERE avgRating IS NOT NULL ORDER BY round(avgRating, 9), id LIMIT 3""")

RATING_SUMMARY_SQL = _q("""
SELECT count(*) AS movieCount, coalesce(avg(avgRating), 0) AS avgRating,
       CAST(coalesce(least(min(year), 2024), 2024) AS INTEGER) AS minYear,
       CAST(coalesce(greatest(max(year), 1900), 1900) AS INTEGER) AS maxYear
FROM rated""")

YEARLY_RATINGS_SQL = _q("SELECT year, avgRating, titles FROM yearly")

BEST_WORST_YEAR_SQL = _q("""
SELECT CAST(coalesce((SELECT year FROM yearly ORDER BY round(avgRating, 9) DESC, year LIMIT 1), 1900)
            AS INTEGER) AS highestRatedYear,
       CAST(coalesce((SELECT year FROM yearly ORDER BY round(avgRating, 9), year LIMIT 1), 2024)
            AS INTEGER) AS lowestRatedYear""")

YEAR_TREND_SQL = _q("""
SELECT years, diff,
       CASE WHEN diff > 0.2 THEN 'up' WHEN diff < -0.2 THEN 'down' ELSE 'stable' END AS trend
FROM (
  SELECT count(*) AS years,
         CASE WHEN count(*) >= 10 THEN
           avg(CASE WHEN pos > n - k THEN avgRating END) - avg(CASE WHEN pos <= k THEN avgRating END)
         END AS diff
  FROM (SELECT avgRating, row_number() OVER (ORDER BY year) AS pos, count(*) OVER () AS n,
               floor(count(*) OVER () / 3) AS k FROM yearly))""")

TOP_TITLES_SQL = _q("""
SELECT CAST(row_number() OVER (ORDER BY avgRating DESC, id) AS INTEGER) AS rank, id, title, year,
       avgRating AS rating
FROM rated ORDER BY avgRating DESC, id LIMIT 3""")

LOWEST_TITLES_SQL = _q("""
SELECT CAST(row_number() OVER (ORDER BY avgRating, id) AS INTEGER) AS rank, id, title, year,
       avgRating AS rating
FROM rated ORDER BY avgRating, id LIMIT 3""")

TOP_TITLES_BY_GENRE_SQL = _q("""
SELECT genre, CAST(rank AS INTEGER) AS rank, id, title, rating FROM (
  SELECT genre, id, title, avgRating AS rating,
         row_number() OVER (PARTITION BY genre ORDER BY avgRating DESC, id) AS rank
  FROM rated_genres) WHERE rank <= 3""")

YEAR_SELECTION_EXTENT_SQL = _q("""
SELECT min(year) AS lo, max(year) AS hi, count(*) AS n FROM rated WHERE year IS NOT NULL""")

YEAR_CHART_POINTS_SQL = _q("""
SELECT id, title, year, avgRating FROM rated
WHERE list_contains(genres, 'Drama') AND list_contains(genres, 'Romance')
  AND year BETWEEN 1970 AND 2015""")

YEARLY_RATINGS_BY_GENRE_SQL = _q("""
SELECT genre, year, avg(avgRating) AS avgRating, count(*) AS titles
FROM rated_genres WHERE year IS NOT NULL GROUP BY genre, year""")

YEAR_TREND_BY_GENRE_SQL = _q("""
SELECT genre, years, diff,
       CASE WHEN diff > 0.2 THEN 'up' WHEN diff < -0.2 THEN 'down' ELSE 'stable' END AS trend
FROM (
  SELECT genre, count(*) AS years,
         CASE WHEN count(*) >= 10 THEN
           avg(CASE WHEN pos > n - k THEN avgRating END) - avg(CASE WHEN pos <= k THEN avgRating END)
         END AS diff
  FROM (SELECT genre, avgRating, row_number() OVER (PARTITION BY genre ORDER BY year) AS pos,
               count(*) OVER (PARTITION BY genre) AS n,
               floor(count(*) OVER (PARTITION BY genre) / 3) AS k
        FROM (SELECT genre, year, avg(avgRating) AS avgRating FROM rated_genres
              WHERE year IS NOT NULL GROUP BY genre, year))
  GROUP BY genre)""")

GENRE_SELECTION_KPIS_SQL = _q("""
, sel AS (SELECT * FROM rated WHERE list_contains(genres, 'Comedy') AND list_contains(genres, 'Drama')),
sel_yearly AS (SELECT year, avg(avgRating) AS avgRating FROM sel WHERE year IS NOT NULL GROUP BY year),
trend AS (
  SELECT count(*) AS years,
         CASE WHEN count(*) >= 10 THEN
           avg(CASE WHEN pos > n - k THEN avgRating END) - avg(CASE WHEN pos <= k THEN avgRating END)
         END AS diff
  FROM (SELECT avgRating, row_number() OVER (ORDER BY year) AS pos, count(*) OVER () AS n,
               floor(count(*) OVER () / 3) AS k FROM sel_yearly))
SELECT (SELECT count(*) FROM sel) AS movieCount,
       (SELECT coalesce(avg(avgRating), 0) FROM sel) AS avgRating,
       (SELECT CAST(coalesce(least(min(year), 2024), 2024) AS INTEGER) FROM sel) AS minYear,
       (SELECT CAST(coalesce(greatest(max(year), 1900), 1900) AS INTEGER) FROM sel) AS maxYear,
       CAST(coalesce((SELECT year FROM sel_yearly ORDER BY round(avgRating, 9) DESC, year LIMIT 1), 1900)
            AS INTEGER) AS highestRatedYear,
       CAST(coalesce((SELECT year FROM sel_yearly ORDER BY round(avgRating, 9), year LIMIT 1), 2024)
            AS INTEGER) AS lowestRatedYear,
       trend.years, trend.diff,
       CASE WHEN trend.diff > 0.2 THEN 'up' WHEN trend.diff < -0.2 THEN 'down' ELSE 'stable' END AS trend
FROM trend""")

RATING_DELTAS_SQL = _q("SELECT imdbId, date, ratingDelta FROM deltas")

RATING_AGE_FACTS_SQL = _q("""
SELECT imdbId, date, yearsSinceRelease, monthsSinceRelease, ratingDelta, genres FROM facts""")

VOTES_BEFORE_RELEASE_SQL = _q("""
SELECT imdbId, date, CAST(year AS INTEGER) AS year, rating FROM placed WHERE yearsSinceRelease < 0""")

AGE_CURVE_SQL = _q("SELECT monthsSinceRelease, avgRatingDelta, count FROM curve")

AGE_CURVE_ROLLUP_SQL = _q("""
SELECT CAST(12 * floor(monthsSinceRelease / 12) AS INTEGER) AS monthsSinceRelease,
       sum(avgRatingDelta * count) / sum(count) AS avgRatingDelta, CAST(sum(count) AS BIGINT) AS count
FROM curve WHERE monthsSinceRelease BETWEEN 0 AND 240
GROUP BY 12 * floor(monthsSinceRelease / 12)""")

AGE_CURVE_FIRST_YEARS_SQL = _q("""
SELECT monthsSinceRelease, avgRatingDelta, count FROM curve
WHERE monthsSinceRelease BETWEEN 0 AND 24""")

AGE_PHASE_STATS_SQL = _q("""
SELECT count(*) FILTER (WHERE monthsSinceRelease <= 2) AS earlyCount,
       coalesce(avg(ratingDelta) FILTER (WHERE monthsSinceRelease <= 2), 0) AS earlyMean,
       coalesce(stddev_pop(ratingDelta) FILTER (WHERE monthsSinceRelease <= 2), 0) AS earlySd,
       count(*) FILTER (WHERE monthsSinceRelease > 24) AS lateCount,
       coalesce(avg(ratingDelta) FILTER (WHERE monthsSinceRelease > 24), 0) AS lateMean,
       coalesce(stddev_pop(ratingDelta) FILTER (WHERE monthsSinceRelease > 24), 0) AS lateSd,
       CASE WHEN coalesce(avg(ratingDelta) FILTER (WHERE monthsSinceRelease <= 2), 0) > 0.02 THEN 'up'
            WHEN coalesce(avg(ratingDelta) FILTER (WHERE monthsSinceRelease <= 2), 0) < -0.02 THEN 'down'
            ELSE 'neutral' END AS trend
FROM facts""")

AGE_PHASE_STATS_BY_GENRE_SQL = _q("""
SELECT genre,
       count(*) FILTER (WHERE monthsSinceRelease <= 2) AS earlyCount,
       coalesce(avg(ratingDelta) FILTER (WHERE monthsSinceRelease <= 2), 0) AS earlyMean,
       coalesce(stddev_pop(ratingDelta) FILTER (WHERE monthsSinceRelease <= 2), 0) AS earlySd,
       count(*) FILTER (WHERE monthsSinceRelease > 24) AS lateCount,
       coalesce(avg(ratingDelta) FILTER (WHERE monthsSinceRelease > 24), 0) AS lateMean,
       coalesce(stddev_pop(ratingDelta) FILTER (WHERE monthsSinceRelease > 24), 0) AS lateSd,
       CASE WHEN coalesce(avg(ratingDelta) FILTER (WHERE monthsSinceRelease <= 2), 0) > 0.02 THEN 'up'
            WHEN coalesce(avg(ratingDelta) FILTER (WHERE monthsSinceRelease <= 2), 0) < -0.02 THEN 'down'
            ELSE 'neutral' END AS trend
FROM facts_genres GROUP BY genre""")

AGE_TIMING_STATS_SQL = _q("""
SELECT count(*) AS totalCount, count(DISTINCT imdbId) AS uniqueMovies,
       coalesce(avg(monthsSinceRelease), 0) AS meanMonths,
       coalesce(quantile_cont(monthsSinceRelease, 0.5), 0) AS medianMonths,
       CAST(coalesce((SELECT monthsSinceRelease FROM facts GROUP BY monthsSinceRelease
                      ORDER BY count(*) DESC, monthsSinceRelease LIMIT 1), 0) AS INTEGER) AS peakMonth
FROM facts""")

AGE_TIMING_STATS_BY_GENRE_SQL = _q("""
SELECT s.genre, s.totalCount, s.uniqueMovies, s.meanMonths, s.medianMonths,
       CAST(p.monthsSinceRelease AS INTEGER) AS peakMonth
FROM (SELECT genre, count(*) AS totalCount, count(DISTINCT imdbId) AS uniqueMovies,
             avg(monthsSinceRelease) AS meanMonths,
             quantile_cont(monthsSinceRelease, 0.5) AS medianMonths
      FROM facts_genres GROUP BY genre) s
JOIN (SELECT genre, monthsSinceRelease FROM (
        SELECT genre, monthsSinceRelease,
               row_number() OVER (PARTITION BY genre ORDER BY count(*) DESC, monthsSinceRelease) AS r
        FROM facts_genres GROUP BY genre, monthsSinceRelease) WHERE r = 1) p
  ON s.genre = p.genre""")

AGE_CURVE_BY_GENRE_SQL = _q("""
SELECT genre, monthsSinceRelease, avg(ratingDelta) AS avgRatingDelta, count(*) AS count
FROM facts_genres GROUP BY genre, monthsSinceRelease HAVING count(*) >= 10""")

AGE_SELECTION_EXTENT_SQL = _q("""
SELECT CAST(floor(min(monthsSinceRelease) / 12) AS INTEGER) AS lo,
       CAST(ceil(max(monthsSinceRelease) / 12) AS INTEGER) AS hi,
       CAST(coalesce(sum(count), 0) AS BIGINT) AS n
FROM curve""")

RUNTIME_STATS_SQL = _q("""
SELECT count(*) AS count, coalesce(avg(runtimeMinutes), 0) AS mean,
       coalesce(quantile_cont(runtimeMinutes, 0.5), 0) AS median,
       coalesce(min(runtimeMinutes), 0) AS min, coalesce(max(runtimeMinutes), 0) AS max,
       coalesce(max(runtimeMinutes) - min(runtimeMinutes), 0) AS range,
       coalesce(stddev_pop(runtimeMinutes), 0) AS sd,
       coalesce(stddev_pop(runtimeMinutes) / avg(runtimeMinutes) * 100, 0) AS cv
FROM runtime_base""")

RUNTIME_STATS_BY_GENRE_SQL = _q("""
SELECT genre, count(*) AS count, avg(runtimeMinutes) AS mean,
       quantile_cont(runtimeMinutes, 0.5) AS median,
       min(runtimeMinutes) AS min, max(runtimeMinutes) AS max,
       max(runtimeMinutes) - min(runtimeMinutes) AS range,
       stddev_pop(runtimeMinutes) AS sd,
       stddev_pop(runtimeMinutes) / avg(runtimeMinutes) * 100 AS cv
FROM runtime_genres GROUP BY genre""")

RUNTIME_BUCKETS_SQL = _q("""
SELECT category, CAST(position AS INTEGER) AS position, count, avgRating FROM buckets""")

RUNTIME_BUCKETS_BY_GENRE_SQL = _q("""
SELECT genre, category, CAST(position AS INTEGER) AS position, count, avgRating FROM buckets_by_genre""")

RUNTIME_VERDICT_SQL = _q("""
SELECT bestCategory, diff,
       CASE WHEN diff > 0.1 THEN 'positive' WHEN diff < -0.1 THEN 'negative' ELSE 'neutral' END
         AS correlation
FROM (SELECT coalesce((SELECT category FROM buckets WHERE count > 0
                 ORDER BY round(avgRating, 9) DESC, position LIMIT 1), '—') AS bestCategory,
       (SELECT avgRating FROM buckets WHERE position = 3 AND count > 0)
         - (SELECT avgRating FROM buckets WHERE position = 1 AND count > 0) AS diff)""")

RUNTIME_VERDICT_BY_GENRE_SQL = _q("""
SELECT genre, bestCategory, diff,
       CASE WHEN diff > 0.1 THEN 'positive' WHEN diff < -0.1 THEN 'negative' ELSE 'neutral' END
         AS correlation
FROM (SELECT g.genre,
       coalesce((SELECT b.category FROM buckets_by_genre b WHERE b.genre = g.genre AND b.count > 0
                 ORDER BY round(b.avgRating, 9) DESC, b.position LIMIT 1), '—') AS bestCategory,
       (SELECT b.avgRating FROM buckets_by_genre b WHERE b.genre = g.genre AND b.position = 3 AND b.count > 0)
         - (SELECT b.avgRating FROM buckets_by_genre b WHERE b.genre = g.genre AND b.position = 1 AND b.count > 0)
         AS diff
FROM (SELECT DISTINCT genre FROM buckets_by_genre) g)""")

RUNTIME_SELECTION_EXTENT_SQL = _q("""
SELECT min(runtimeMinutes) AS lo, max(runtimeMinutes) AS hi, count(*) AS n FROM runtime_base""")

RUNTIME_CHART_POINTS_SQL = _q("""
SELECT id, title, runtimeMinutes, avgRating FROM runtime_base
WHERE list_contains(genres, 'Action') AND runtimeMinutes BETWEEN 60 AND 180""")

SEARCH_TITLES_SQL = _q("""
SELECT id, title, coalesce(contains(lower(title), 'ka'), false) AS matched FROM rated""")

EXACT_TITLE_SEARCH_SQL = _q("""
SELECT id, title, coalesce(lower(title) = 'kalo', false) AS matched FROM rated""")

SUGGEST_TITLES_SQL = _q("""
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS rank, id, title, year, genres, avgRating
FROM rated WHERE contains(lower(title), 'ka') ORDER BY id LIMIT 10""")

NEAREST_YEAR_POINT_SQL = _q("""
, probes AS (
  SELECT CAST(y.range AS INTEGER) AS probeYear, CAST(s.range AS INTEGER) AS probeRating
  FROM range(1900, 2026) y, range(1, 6) s),
candidates AS (
  SELECT p.probeYear, p.probeRating, r.id,
         sqrt(pow(10 * (r.year - p.probeYear - 0.5), 2) + pow(60 * (r.avgRating - p.probeRating), 2))
           AS distance
  FROM probes p, rated r WHERE r.year IS NOT NULL)
SELECT probeYear, probeRating, id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY probeYear, probeRating ORDER BY distance, id) AS r
  FROM candidates WHERE distance < 30) WHERE r = 1""")

NEAREST_RUNTIME_POINT_SQL = _q("""
, probes AS (
  SELECT CAST(m.range AS INTEGER) AS probeMinutes, CAST(s.range AS INTEGER) AS probeRating
  FROM range(5, 601, 5) m, range(1, 6) s),
candidates AS (
  SELECT p.probeMinutes, p.probeRating, r.id,
         sqrt(pow(2 * (r.runtimeMinutes - p.probeMinutes), 2) + pow(60 * (r.avgRating - p.probeRating), 2))
           AS distance
  FROM probes p, runtime_base r)
SELECT probeMinutes, probeRating, id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY probeMinutes, probeRating ORDER BY distance, id) AS r
  FROM candidates WHERE distance < 30) WHERE r = 1""")

AGE_CURVE_FOR_SELECTION_SQL = _q("""
SELECT CAST(12 * floor(monthsSinceRelease / 12) AS INTEGER) AS monthsSinceRelease,
       sum(avgRatingDelta * count) / sum(count) AS avgRatingDelta, CAST(sum(count) AS BIGINT) AS count
FROM (SELECT monthsSinceRelease, avg(ratingDelta) AS avgRatingDelta, count(*) AS count
      FROM facts WHERE list_contains(genres, 'Drama')
      GROUP BY monthsSinceRelease HAVING count(*) >= 10)
WHERE monthsSinceRelease BETWEEN 0 AND 240
GROUP BY 12 * floor(monthsSinceRelease / 12)""")

AGE_SELECTION_KPIS_SQL = _q("""
, sel AS (SELECT * FROM facts WHERE list_contains(genres, 'Drama') AND list_contains(genres, 'Comedy'))
SELECT count(*) FILTER (WHERE monthsSinceRelease <= 2) AS earlyCount,
       coalesce(avg(ratingDelta) FILTER (WHERE monthsSinceRelease <= 2), 0) AS earlyMean,
       coalesce(stddev_pop(ratingDelta) FILTER (WHERE monthsSinceRelease <= 2), 0) AS earlySd,
       count(*) FILTER (WHERE monthsSinceRelease > 24) AS lateCount,
       coalesce(avg(ratingDelta) FILTER (WHERE monthsSinceRelease > 24), 0) AS lateMean,
       coalesce(stddev_pop(ratingDelta) FILTER (WHERE monthsSinceRelease > 24), 0) AS lateSd,
       CASE WHEN coalesce(avg(ratingDelta) FILTER (WHERE monthsSinceRelease <= 2), 0) > 0.02 THEN 'up'
            WHEN coalesce(avg(ratingDelta) FILTER (WHERE monthsSinceRelease <= 2), 0) < -0.02 THEN 'down'
            ELSE 'neutral' END AS trend,
       count(*) AS totalCount, count(DISTINCT imdbId) AS uniqueMovies,
       coalesce(avg(monthsSinceRelease), 0) AS meanMonths,
       coalesce(quantile_cont(monthsSinceRelease, 0.5), 0) AS medianMonths,
       CAST(coalesce((SELECT monthsSinceRelease FROM sel GROUP BY monthsSinceRelease
                      ORDER BY count(*) DESC, monthsSinceRelease LIMIT 1), 0) AS INTEGER) AS peakMonth
FROM sel""")

RUNTIME_SELECTION_KPIS_SQL = _q("""
, sel AS (SELECT *, CASE WHEN runtimeMinutes < 90 THEN 1 WHEN runtimeMinutes <= 150 THEN 2 ELSE 3 END
            AS position FROM runtime_base WHERE list_contains(genres, 'Action')),
sel_buckets AS (
  SELECT l.category, l.position, count(c.id) AS count, coalesce(avg(c.avgRating), 0) AS avgRating
  FROM labels l LEFT JOIN sel c ON c.position = l.position GROUP BY l.category, l.position),
verdict AS (
  SELECT bestCategory, diff,
         CASE WHEN diff > 0.1 THEN 'positive' WHEN diff < -0.1 THEN 'negative' ELSE 'neutral' END
           AS correlation
  FROM (SELECT coalesce((SELECT category FROM sel_buckets WHERE count > 0
                         ORDER BY round(avgRating, 9) DESC, position LIMIT 1), '—') AS bestCategory,
               (SELECT avgRating FROM sel_buckets WHERE position = 3 AND count > 0)
                 - (SELECT avgRating FROM sel_buckets WHERE position = 1 AND count > 0) AS diff))
SELECT count(*) AS count, coalesce(avg(runtimeMinutes), 0) AS mean,
       coalesce(quantile_cont(runtimeMinutes, 0.5), 0) AS median,
       coalesce(min(runtimeMinutes), 0) AS min, coalesce(max(runtimeMinutes), 0) AS max,
       coalesce(max(runtimeMinutes) - min(runtimeMinutes), 0) AS range,
       coalesce(stddev_pop(runtimeMinutes), 0) AS sd,
       coalesce(stddev_pop(runtimeMinutes) / avg(runtimeMinutes) * 100, 0) AS cv,
       (SELECT bestCategory FROM verdict) AS bestCategory, (SELECT diff FROM verdict) AS diff,
       (SELECT correlation FROM verdict) AS correlation
FROM sel""")

YEAR_CHART_SEARCH_POINTS_SQL = _q("""
SELECT id, title, year, avgRating, coalesce(contains(lower(title), 'ka'), false) AS matched
FROM rated
WHERE list_contains(genres, 'Drama') AND list_contains(genres, 'Romance')
  AND year BETWEEN 1970 AND 2015""")

RUNTIME_CHART_SEARCH_POINTS_SQL = _q("""
SELECT id, title, runtimeMinutes, avgRating, coalesce(contains(lower(title), 'ka'), false) AS matched
FROM runtime_base WHERE list_contains(genres, 'Action') AND runtimeMinutes BETWEEN 60 AND 180""")

SELECTION_TOP_TITLES_SQL = _q("""
, sel AS (
  SELECT *, row_number() OVER (ORDER BY avgRating DESC, id) AS top,
         row_number() OVER (ORDER BY avgRating, id) AS bottom
  FROM rated WHERE list_contains(genres, 'Comedy') AND list_contains(genres, 'Drama'))
SELECT 'top' AS list, CAST(top AS INTEGER) AS rank, id, title, year, avgRating AS rating
FROM sel WHERE top <= 3
UNION ALL
SELECT 'bottom', CAST(bottom AS INTEGER), id, title, year, avgRating FROM sel WHERE bottom <= 3""")

SELECTION_SUGGESTIONS_SQL = _q("""
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS rank, id, title, year, genres, avgRating
FROM rated
WHERE list_contains(genres, 'Drama') AND list_contains(genres, 'Romance')
  AND year BETWEEN 1970 AND 2015 AND contains(lower(title), 'ka')
ORDER BY id LIMIT 10""")

NEAREST_AGE_POINT_SQL = _q("""
, candidates AS (
  SELECT CAST(m.range AS INTEGER) AS probeMonth, CAST(h.range AS INTEGER) AS probeHundredths,
         monthsSinceRelease, avgRatingDelta,
         sqrt(pow(20 * (monthsSinceRelease - m.range - 0.5), 2)
              + pow(600 * (avgRatingDelta - h.range / 100), 2)) AS distance
  FROM range(0, 25) m, range(-50, 51, 5) h,
       (SELECT * FROM curve WHERE monthsSinceRelease BETWEEN 0 AND 24) c)
SELECT probeMonth, probeHundredths, monthsSinceRelease, avgRatingDelta, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY probeMonth, probeHundredths
                               ORDER BY round(distance, 9), monthsSinceRelease) AS r
  FROM candidates WHERE round(distance, 9) < 30) WHERE r = 1""")
