"""Reference SQL of the curation queries, for DuckDB over the raw tables.

Each constant states what one query returns, independently of the Spark plan,
over views named ``raw_ratings``, ``links`` and ``raw_titles``.  The tests run
them in DuckDB and compare with the Spark results.  Integer arithmetic keeps the
truncated monthly rating exact: floor(10 x mean) = (5 x half-star sum) div votes.
"""

# Shared building blocks: valid votes, monthly reduction, clean titles,
# reconciliation, activity counts and the exact threshold.
CURATION_CTES = """
valid_votes AS (
  SELECT * FROM raw_ratings
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) AND "timestamp" IS NOT NULL
),
vote_months AS (
  SELECT l.imdbId,
         CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(v."timestamp" / 86400) AS INTEGER)) AS DATE) AS date,
         CAST(v.rating * 2 AS BIGINT) AS h
  FROM valid_votes v LEFT JOIN links l ON v.movieId = l.movieId
),
monthly AS (
  SELECT imdbId, date, CAST((5 * sum(h)) // count(*) AS SMALLINT) AS rating, count(*) AS votes
  FROM vote_months GROUP BY imdbId, date
),
clean_titles AS (
  SELECT * FROM (
    SELECT CAST(regexp_replace(tconst, '^tt', '') AS BIGINT) AS id,
           primaryTitle AS title,
           CAST(startYear AS INTEGER) AS year,
           runtimeMinutes,
           list_filter(list_distinct(string_split(genres, ',')),
                       lambda g: g NOT IN ('Adult', 'Film-Noir', 'Game-Show', 'Music', 'News',
                                      'Reality-TV', 'Short', 'Talk-Show')) AS genres
    FROM raw_titles
    WHERE titleType IN ('movie', 'tvMovie') AND genres IS NOT NULL)
  WHERE len(genres) > 0
),
reconciled AS (
  SELECT imdbId, date, rating FROM monthly WHERE imdbId IN (SELECT id FROM clean_titles)
),
activity AS (
  SELECT imdbId, count(*) AS cnt, min(date) AS first, max(date) AS last
  FROM reconciled GROUP BY imdbId
),
threshold AS (
  SELECT min(cnt) AS threshold, max(n) AS titles FROM (
    SELECT cnt, row_number() OVER (ORDER BY cnt) - 1 AS pos, count(*) OVER () AS n FROM activity)
  WHERE pos = CAST(floor((n - 1) * 0.75 + 0.5) AS BIGINT)
),
active AS (
  SELECT * FROM activity WHERE cnt >= (SELECT threshold FROM threshold)
),
curated_ratings AS (
  SELECT imdbId, date, rating FROM reconciled WHERE imdbId IN (SELECT imdbId FROM active)
),
curated_titles AS (
  SELECT id, title, year, runtimeMinutes, genres FROM clean_titles
  WHERE id IN (SELECT imdbId FROM active)
)
"""

MONTHLY_RATINGS_SQL = "WITH " + CURATION_CTES + """
SELECT imdbId, date, rating, votes FROM monthly
"""

CLEAN_TITLES_SQL = "WITH " + CURATION_CTES + """
SELECT id, title, year, runtimeMinutes, genres FROM clean_titles
"""

ACTIVITY_THRESHOLD_SQL = "WITH " + CURATION_CTES + """
SELECT CAST(threshold AS BIGINT) AS threshold, CAST(coalesce(titles, 0) AS BIGINT) AS titles
FROM threshold
"""

MOST_ACTIVE_TITLES_SQL = "WITH " + CURATION_CTES + """
SELECT imdbId, cnt AS months, first, last FROM active
"""

CURATED_MONTHLY_RATINGS_SQL = "WITH " + CURATION_CTES + """
SELECT imdbId, date, rating FROM curated_ratings
"""

CURATED_TITLE_BASICS_SQL = "WITH " + CURATION_CTES + """
SELECT id, title, year, runtimeMinutes, genres FROM curated_titles
"""

CURATION_AUDIT_SQL = "WITH " + CURATION_CTES + """
SELECT 'reduced' AS stage, 'ratings' AS "table", count(*) AS rows FROM monthly
UNION ALL SELECT 'reduced', 'titles', count(*) FROM clean_titles
UNION ALL SELECT 'reconciled', 'ratings', count(*) FROM reconciled
UNION ALL SELECT 'reconciled', 'titles', count(*) FROM clean_titles
  WHERE id IN (SELECT imdbId FROM reconciled)
UNION ALL SELECT 'active', 'ratings', count(*) FROM curated_ratings
UNION ALL SELECT 'active', 'titles', count(*) FROM curated_titles
"""

QUARANTINED_VOTES_SQL = """
SELECT userId, movieId, rating, "timestamp",
       CASE WHEN rating IS NULL THEN 'null_rating'
            WHEN rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'off_scale'
            ELSE 'null_time' END AS reason
FROM raw_ratings
WHERE rating IS NULL
   OR rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
   OR "timestamp" IS NULL
"""

UNLINKED_VOTES_SQL = """
SELECT movieId, count(*) AS votes, to_timestamp(min("timestamp")) AS first,
       to_timestamp(max("timestamp")) AS last
FROM raw_ratings
WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) AND "timestamp" IS NOT NULL
  AND movieId NOT IN (SELECT movieId FROM links)
GROUP BY movieId
"""

LINKS_WITHOUT_TITLES_SQL = """
SELECT l.movieId, l.imdbId,
       l.imdbId NOT IN (SELECT CAST(regexp_replace(tconst, '^tt', '') AS BIGINT) FROM raw_titles)
         AS missing,
       (SELECT count(*) FROM links x WHERE x.imdbId = l.imdbId) AS shared
FROM links l
WHERE l.imdbId NOT IN (SELECT CAST(regexp_replace(tconst, '^tt', '') AS BIGINT) FROM raw_titles)
   OR (SELECT count(*) FROM links x WHERE x.imdbId = l.imdbId) > 1
"""

MONTHLY_RATINGS_LINKED_SQL = "WITH " + CURATION_CTES + """
SELECT imdbId, date, rating, votes FROM monthly WHERE imdbId IS NOT NULL
"""

TITLE_ACTIVITY_SQL = "WITH " + CURATION_CTES + """
SELECT l.imdbId,
       count(DISTINCT CAST(date_trunc('month', DATE '1970-01-01'
             + CAST(floor(v."timestamp" / 86400) AS INTEGER)) AS DATE)) AS months,
       count(*) AS votes, to_timestamp(max(v."timestamp")) AS lastVote
FROM valid_votes v JOIN links l ON v.movieId = l.movieId
GROUP BY l.imdbId
"""

VERIFY_LANDED_CHECKSUMS_SQL = """
SELECT coalesce(f.path, m.path) AS path, md5(f.content) AS md5, lower(m.md5) AS expected,
       coalesce(f.path IS NOT NULL AND (m.md5 IS NULL OR lower(m.md5) = md5(f.content)), false) AS ok
FROM landed_files f FULL OUTER JOIN file_manifest m ON f.path = m.path
"""

CURATED_WITH_TITLES_SQL = "WITH " + CURATION_CTES + """
SELECT r.imdbId, r.date, r.rating, t.title FROM curated_ratings r JOIN curated_titles t ON r.imdbId = t.id
"""

# Rated months of every clean title up to the end of each year with a valid vote.
YEAR_ENDS_SQL = "WITH " + CURATION_CTES + """,
years AS (SELECT DISTINCT CAST(year(date) AS INTEGER) AS year FROM monthly),
counts AS (
  SELECT y.year, r.imdbId, count(*) AS cnt, avg(r.rating) / 10 AS mean
  FROM years y JOIN reconciled r ON year(r.date) <= y.year GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY cnt) - 1 AS pos, count(*) OVER (PARTITION BY year) AS n FROM counts
),
limits AS (
  SELECT year, cnt AS threshold, n AS candidates FROM ranked WHERE pos = CAST(floor((n - 1) * 0.75 + 0.5) AS BIGINT)
)
SELECT y.year, l.threshold, coalesce(l.candidates, 0) AS candidates, count(c.imdbId) AS titles,
       CAST(coalesce(sum(c.cnt), 0) AS BIGINT) AS months, coalesce(avg(c.mean), 0) AS avgRating
FROM years y LEFT JOIN limits l USING (year) LEFT JOIN counts c ON c.year = y.year AND c.cnt >= l.threshold
GROUP BY y.year, l.threshold, l.candidates
"""
