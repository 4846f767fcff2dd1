"""Jobs on the small tables with NULLs, repeated rows and repeated keys.

Where a key carries two different images of one change, the jobs keep the
greatest image (NULL fields lowest); the reference SQL breaks such ties the
same way.  Jobs without a fixed result are only run.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.conftest import TABLES, assert_same_rows
from tidemark.plans import hr, hr_sql

COMPARED = {
    "key_violations": hr_sql.KEY_VIOLATIONS_SQL,
    "extract_validation": hr_sql.EXTRACT_VALIDATION_SQL,
    "quarantine_bad_rows": hr_sql.QUARANTINE_BAD_ROWS_SQL,
    "scd1_merge": hr_sql.SCD1_MERGE_SQL,
    "snapshot_diff": hr_sql.SNAPSHOT_DIFF_SQL,
    "changed_rows_sql_nulls": hr_sql.CHANGED_ROWS_SQL_NULLS_SQL,
    "feed_ingest": hr_sql.FEED_INGEST_SQL,
    "change_summary": hr_sql.CHANGE_SUMMARY_SQL,
    "late_change_detection": hr_sql.LATE_CHANGE_DETECTION_SQL,
    "feed_consistency_check": hr_sql.FEED_CONSISTENCY_CHECK_SQL,
    "legacy_history_check": hr_sql.LEGACY_HISTORY_CHECK_SQL,
    "legacy_reconciliation": hr_sql.LEGACY_RECONCILIATION_SQL,
    "incremental_sync": hr_sql.INCREMENTAL_SYNC_SQL,
    "sync_change_feed": hr_sql.SYNC_CHANGE_FEED_SQL,
    "sync_history": hr_sql.SYNC_HISTORY_SQL,
    "temporal_join": hr_sql.TEMPORAL_JOIN_SQL,
    "headcount_by_extract": hr_sql.HEADCOUNT_BY_EXTRACT_SQL,
    "untracked_drift": hr_sql.UNTRACKED_DRIFT_SQL,
    "audit_trail": hr_sql.AUDIT_TRAIL_SQL,
    "net_changes": hr_sql.NET_CHANGES_SQL,
    "scd2_rebuild": hr_sql.SCD2_REBUILD_SQL,
    "cutover_current": hr_sql.CUTOVER_CURRENT_SQL,
    "history_after_cutover": hr_sql.HISTORY_AFTER_CUTOVER_SQL,
    "employment_spells": hr_sql.EMPLOYMENT_SPELLS_SQL,
    "scd2_merge": hr_sql.SCD2_MERGE_SQL,
    "extract_landing": hr_sql.EXTRACT_LANDING_SQL,
}
RUN_ONLY = ["history_continuation", "salary_change_anomalies", "approx_salary_quantiles", "approx_changed_keys"]


@pytest.fixture(scope="module")
def odd(data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    return folder


@pytest.fixture(scope="module")
def odd_duck(odd):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(COMPARED))
def test_matches_reference_sql_on_odd_tables(spark, odd, odd_duck, name):
    assert_same_rows(getattr(hr, name)(spark, odd), odd_duck, COMPARED[name])


@pytest.mark.parametrize("name", RUN_ONLY)
def test_runs_on_odd_tables(spark, odd, name):
    getattr(hr, name)(spark, odd).count()
