"""Each HR job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows
from tidemark.plans import hr, hr_sql

CASES = {
    "scd1_merge": hr_sql.SCD1_MERGE_SQL,
    "scd1_update": hr_sql.SCD1_UPDATE_SQL,
    "scd1_insert": hr_sql.SCD1_INSERT_SQL,
    "scd1_delete": hr_sql.SCD1_DELETE_SQL,
    "changed_rows": hr_sql.CHANGED_ROWS_SQL,
    "changed_rows_sql_nulls": hr_sql.CHANGED_ROWS_SQL_NULLS_SQL,
    "snapshot_diff": hr_sql.SNAPSHOT_DIFF_SQL,
    "scd1_initial_load": hr_sql.SCD1_INITIAL_LOAD_SQL,
    "scd2_initial_load": hr_sql.SCD2_INITIAL_LOAD_SQL,
    "key_violations": hr_sql.KEY_VIOLATIONS_SQL,
    "extract_validation": hr_sql.EXTRACT_VALIDATION_SQL,
    "quarantine_bad_rows": hr_sql.QUARANTINE_BAD_ROWS_SQL,
    "update_where": hr_sql.UPDATE_WHERE_SQL,
    "delete_where": hr_sql.DELETE_WHERE_SQL,
    "typed_load": hr_sql.TYPED_LOAD_SQL,
    "table_scan": hr_sql.TABLE_SCAN_SQL,
    "scd2_current_rows": hr_sql.SCD2_CURRENT_ROWS_SQL,
    "history_as_of": hr_sql.HISTORY_AS_OF_SQL,
    "feed_ingest": hr_sql.FEED_INGEST_SQL,
    "feed_version_range": hr_sql.FEED_VERSION_RANGE_SQL,
    "feed_latest": hr_sql.FEED_LATEST_SQL,
    "feed_without_preimages": hr_sql.FEED_WITHOUT_PREIMAGES_SQL,
    "feed_by_type": hr_sql.FEED_BY_TYPE_SQL,
    "change_summary": hr_sql.CHANGE_SUMMARY_SQL,
    "late_change_detection": hr_sql.LATE_CHANGE_DETECTION_SQL,
    "audit_trail": hr_sql.AUDIT_TRAIL_SQL,
    "scd2_rebuild": hr_sql.SCD2_REBUILD_SQL,
    "sync_change_feed": hr_sql.SYNC_CHANGE_FEED_SQL,
    "incremental_sync": hr_sql.INCREMENTAL_SYNC_SQL,
    "sync_history": hr_sql.SYNC_HISTORY_SQL,
    "initial_migration": hr_sql.INITIAL_MIGRATION_SQL,
    "net_changes": hr_sql.NET_CHANGES_SQL,
    "feed_consistency_check": hr_sql.FEED_CONSISTENCY_CHECK_SQL,
    "legacy_history_check": hr_sql.LEGACY_HISTORY_CHECK_SQL,
    "legacy_reconciliation": hr_sql.LEGACY_RECONCILIATION_SQL,
    "extract_landing": hr_sql.EXTRACT_LANDING_SQL,
    "history_between_times": hr_sql.HISTORY_BETWEEN_TIMES_SQL,
    "temporal_join": hr_sql.TEMPORAL_JOIN_SQL,
    "hours_by_department_month": hr_sql.HOURS_BY_DEPARTMENT_MONTH_SQL,
    "employment_spells": hr_sql.EMPLOYMENT_SPELLS_SQL,
    "headcount_by_extract": hr_sql.HEADCOUNT_BY_EXTRACT_SQL,
    "incremental_aggregate": hr_sql.INCREMENTAL_AGGREGATE_SQL,
    "untracked_drift": hr_sql.UNTRACKED_DRIFT_SQL,
    "history_snapshot_reconciliation": hr_sql.HISTORY_SNAPSHOT_RECONCILIATION_SQL,
    "cutover_current": hr_sql.CUTOVER_CURRENT_SQL,
    "scd2_merge": hr_sql.SCD2_MERGE_SQL,
    "scd2_close_deleted": hr_sql.SCD2_CLOSE_DELETED_SQL,
    "scd2_close_updated": hr_sql.SCD2_CLOSE_UPDATED_SQL,
    "scd2_open_inserted": hr_sql.SCD2_OPEN_INSERTED_SQL,
    "scd2_open_versions": hr_sql.SCD2_OPEN_VERSIONS_SQL,
    "history_after_cutover": hr_sql.HISTORY_AFTER_CUTOVER_SQL,
    "timesheet_department_as_of_submission": hr_sql.TIMESHEET_DEPARTMENT_AS_OF_SUBMISSION_SQL,
    "department_flows": hr_sql.DEPARTMENT_FLOWS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf001, duck, name):
    df = getattr(hr, name)(spark, sf001)
    assert_same_rows(df, duck, CASES[name])


def test_backfill_equals_batch_sync(spark, sf001, duck):
    from tidemark.plans.hr import employee_backfill

    feed, current, history = employee_backfill(spark, sf001)
    assert_same_rows(feed, duck, hr_sql.SYNC_CHANGE_FEED_SQL)
    assert_same_rows(current, duck, hr_sql.INCREMENTAL_SYNC_SQL)
    assert_same_rows(history, duck, hr_sql.SYNC_HISTORY_SQL)
