"""Reference SQL of looked-up tables, for DuckDB over the raw tables."""

from reelstats.plans.dashboard_sql import _q

BULK_TITLE_SEARCH_SQL = _q("""
SELECT search, CAST(place AS INTEGER) AS rank, id, title, matches FROM (
  SELECT s.search, r.id, r.title, row_number() OVER (PARTITION BY s.search ORDER BY r.id) AS place,
         count(*) OVER (PARTITION BY s.search) AS matches
  FROM (SELECT DISTINCT unnest(string_split(lower(primaryTitle), ' ')) AS search FROM raw_titles) s
  JOIN rated r ON contains(lower(r.title), s.search)
  WHERE trim(s.search) <> '')
WHERE place <= 10""")
