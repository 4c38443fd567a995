"""Each job with a reference SQL statement must return the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from emplens.operators import analytics, catalog, extract, routing, status
from emplens.plans import jobs
from emplens.sources import files, snapshots

from .conftest import duckdb_rows, spark_rows

CASES = [
    ("normalize_constituents", catalog.NORMALIZED_CONSTITUENTS_SQL),
    ("extract_employer_keys", catalog.EMPLOYER_KEYS_SQL),
    ("apply_catalog_overrides", catalog.OVERRIDDEN_CATALOG_SQL),
    ("catalog_collisions", catalog.CATALOG_COLLISIONS_SQL),
    ("catalog_name_clusters", catalog.CATALOG_NAME_CLUSTERS_SQL),
    ("type_company_profiles", catalog.TYPED_PROFILES_SQL),
    ("profile_country_counts", catalog.PROFILE_COUNTRY_COUNTS_SQL),
    ("section_start_urls", catalog.SECTION_START_URLS_SQL),
    ("shard_catalog", catalog.CATALOG_SHARDS_SQL),
    ("route_pages", routing.ROUTED_PAGES_SQL),
    ("run_summary", status.RUN_SUMMARY_SQL),
    ("merge_work_status", status.CURRENT_WORK_STATUS_SQL),
    ("select_pending_companies", status.PENDING_COMPANIES_SQL),
    ("latest_capture_per_url", analytics.LATEST_CAPTURE_PER_URL_SQL),
    ("write_catalog_output", files.NONEMPTY_URL_CATALOG_SQL),
    ("read_catalog_csv", files.CATALOG_CSV_ROWS_SQL),
    ("load_page_snapshots", snapshots.VALID_SNAPSHOTS_SQL),
    ("extract_app_state", extract.APP_STATE_SQL),
    ("extract_review_subratings", extract.REVIEW_SUBRATINGS_SQL),
    ("extract_overall_ratings", extract.OVERALL_RATINGS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_crawler_sql(spark, request, which, name, sql):
    root = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, root)
    expected = duckdb_rows(root, sql, df.columns)
    got = spark_rows(df)
    assert got == expected
