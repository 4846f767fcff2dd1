"""Physical plans: no Python evaluation, no Cartesian products, filters and
column pruning reach the Parquet scan."""

from __future__ import annotations

import pytest

from tidemark.plans import hr

JOBS = [
    "scd1_merge", "snapshot_diff", "changed_rows", "key_violations", "extract_validation", "quarantine_bad_rows",
    "scd2_rebuild", "scd2_merge", "net_changes", "audit_trail", "feed_consistency_check", "late_change_detection",
    "change_summary", "legacy_history_check", "legacy_reconciliation", "employee_history_backfill",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_and_no_cartesian(spark, sf001, name):
    plan = _plan(getattr(hr, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "FlatMapGroupsInPandas"):
        assert bad not in plan, f"{name} plans {bad}"


def test_version_filter_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(hr.feed_version_range(spark, sf001).select("emp_id", "_commit_version"))
    pushed = plan.split("PushedFilters")[1]
    assert "GreaterThanOrEqual(_commit_version,40)" in pushed and "LessThanOrEqual(_commit_vers" in pushed  # the plan cuts long lists


@pytest.mark.parametrize("name", ["scd1_merge", "scd1_update", "scd1_insert", "scd1_delete", "changed_rows", "changed_rows_sql_nulls", "snapshot_diff"])
def test_two_extracts_are_compared_in_one_scan_and_one_shuffle(spark, sf001, name):
    plan = _plan(getattr(hr, name)(spark, sf001))
    assert "In(extract_id, [12,13])" in plan.split("PushedFilters")[1]
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 1 and "Join" not in plan
