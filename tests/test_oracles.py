"""Every query with reference SQL, compared with DuckDB over the same tables."""

import os

import pytest

from oracle import assert_same
from reelstats.plans import curation_job as job
from reelstats.plans import curation_sql as csql
from reelstats.plans import dashboard as dash
from reelstats.plans import dashboard_sql as dsql
from reelstats.plans import landing_job as landing
from reelstats.plans import history, lookups
from reelstats.plans.lookups_sql import BULK_TITLE_SEARCH_SQL
from reelstats.streaming import votes as stream
from reelstats.streaming.merges import monthly_ratings_upsert

CASES = {
    "curated_monthly_ratings": (job.curated_monthly_ratings, csql.CURATED_MONTHLY_RATINGS_SQL),
    "curated_title_basics": (job.curated_title_basics, csql.CURATED_TITLE_BASICS_SQL),
    "curation_audit": (job.curation_audit_table, csql.CURATION_AUDIT_SQL),
    "monthly_ratings": (job.monthly_ratings_report, csql.MONTHLY_RATINGS_SQL),
    "clean_titles": (job.clean_titles_report, csql.CLEAN_TITLES_SQL),
    "activity_threshold": (job.activity_threshold_report, csql.ACTIVITY_THRESHOLD_SQL),
    "most_active_titles": (job.most_active_titles_report, csql.MOST_ACTIVE_TITLES_SQL),
    "quarantined_votes": (job.quarantined_votes_report, csql.QUARANTINED_VOTES_SQL),
    "unlinked_votes": (job.unlinked_votes_report, csql.UNLINKED_VOTES_SQL),
    "links_without_titles": (job.links_without_titles_report, csql.LINKS_WITHOUT_TITLES_SQL),
    "verify_landed_checksums": (landing.verify_landed_checksums,
                                csql.VERIFY_LANDED_CHECKSUMS_SQL),
    "monthly_ratings_upsert": (monthly_ratings_upsert, csql.MONTHLY_RATINGS_LINKED_SQL),
    "stream_monthly_ratings": (stream.stream_monthly_ratings, csql.MONTHLY_RATINGS_LINKED_SQL),
    "stream_title_activity": (stream.stream_title_activity, csql.TITLE_ACTIVITY_SQL),
    "stream_genre_nodes": (stream.stream_genre_nodes, dsql.GENRE_NODES_SQL),
    "stream_curated_tables": (stream.stream_curated_tables, csql.CURATED_WITH_TITLES_SQL),
    "backfill_curation": (history.backfill_curation, csql.YEAR_ENDS_SQL),
    "bulk_title_search": (lookups.bulk_title_search, BULK_TITLE_SEARCH_SQL),
}
for _name in dir(dsql):
    if _name.endswith("_SQL"):
        CASES[_name[:-4].lower()] = (getattr(dash, _name[:-4].lower()), getattr(dsql, _name))


def _dirs():
    root = os.environ["TEST_DATA_DIR"]
    return [d for d in ("sf0.01", "odd") if os.path.isdir(os.path.join(root, d))]


@pytest.mark.parametrize("folder", _dirs())
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    fn, sql = CASES[name]
    tables = os.path.join(data_root, folder)
    assert_same(fn(spark, tables), sql, tables)
