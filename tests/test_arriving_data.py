"""Stored results continue when data arrives, and tables may be folders of files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of
from tidemark.plans import hr
from tidemark.streaming import hr_streams

STREAMS = [
    "publish_changes", "feed_ingest", "stream_current_state", "stream_history", "stream_department_net_change", "stream_change_counts",
]


def _copy(spark, source, target, tables, **filters):
    for name in tables:
        rows = spark.read.parquet(f"{source}/{name}.parquet")
        rows.where(filters.get(name, "true")).coalesce(1).write.mode("append").parquet(f"{target}/{name}.parquet")


@pytest.mark.parametrize("job", STREAMS)
def test_streams_read_a_log_of_several_files(spark, data_root, tmp_path, job):
    small = os.path.join(data_root, "sf0.001")
    log = spark.read.parquet(f"{small}/employee_changes.parquet")
    log.repartition(3).write.parquet(f"{tmp_path}/employee_changes.parquet")
    one, several = (getattr(hr_streams, job)(spark, str(d)) for d in (small, tmp_path))
    assert one.dtypes == several.dtypes
    assert rows_of(one) == rows_of(several)
    if "_commit_version" in several.columns:
        assert dict(several.dtypes)["_commit_version"] == "bigint"


def test_sync_continues_with_a_new_extract_and_puts_a_late_one_in_its_place(spark, data_root, tmp_path):
    small, tables = os.path.join(data_root, "sf0.001"), ["employee_extracts", "extract_runs"]
    late, *ids = hr.succeeded_attempts(spark, small)[1:5]

    def land(*attempts):
        some = f"extract_id in ({', '.join(map(str, attempts))})"
        _copy(spark, small, tmp_path, tables, employee_extracts=some, extract_runs=some)

    land(*ids[:2])
    first = hr.run_sync(spark, str(tmp_path))
    land(ids[2])
    written = []
    engine = hr.employee_sync(spark, str(tmp_path), on_output=lambda name, version: written.append(version))
    hr.run_sync(spark, str(tmp_path), engine=engine)
    assert engine.root == first.root and set(written) == {ids[2]}

    land(late)
    corrected = hr.run_sync(spark, str(tmp_path))
    assert [b["version"] for b in corrected.batches()] == [late, *ids]
    in_order = tmp_path / "in_order"
    _copy(spark, tmp_path, in_order, tables)
    want = hr.run_sync(spark, str(in_order))
    for table in ("feed", "current", "history", "drift"):
        assert rows_of(getattr(corrected, table)()) == rows_of(getattr(want, table)())
    assert hr.run_sync(spark, str(tmp_path)).batches() == corrected.batches()


def test_only_new_and_changed_files_are_read_to_find_changed_extracts(spark, data_root, tmp_path):
    small, tables = os.path.join(data_root, "sf0.001"), ["employee_extracts"]
    for attempts in ("extract_id <= 2", "extract_id = 3 and emp_id % 2 = 0", "extract_id = 3 and not emp_id % 2 <=> 0"):
        _copy(spark, small, tmp_path, tables, employee_extracts=attempts)
    at_once = hr._landings(spark, str(tmp_path), [])
    first = {"files": {}, "digests": {"1": [-1, 0, 0]}}
    first["files"] = dict(list(at_once[0]["files"].items())[:1])
    # What is known of a file is used as it is; the digest of -1 rows is made up to show that.
    later = hr._landings(spark, str(tmp_path), [first])
    assert later[0] == first and not first["files"].keys() & later[1]["files"].keys()
    assert hr._landings(spark, str(tmp_path), later) == later
    changed = {"files": dict.fromkeys(first["files"], "another size"), "digests": first["digests"]}
    assert hr._landings(spark, str(tmp_path), [changed]) == at_once
    one_file = hr._landings(spark, small, [])
    assert hr._digest(at_once, 3) == hr._digest(one_file, 3) and hr._digest(one_file, 99) == [0, 0, 0]


def test_cutover_applies_only_new_versions(spark, data_root, tmp_path):
    small = os.path.join(data_root, "sf0.001")
    _copy(spark, small, tmp_path, ["employee_extracts", "extract_runs"])
    _copy(spark, small, tmp_path, ["employee_changes"], employee_changes="_commit_version <= 100")
    hr.cutover_current(spark, str(tmp_path))
    _copy(spark, small, tmp_path, ["employee_changes"], employee_changes="_commit_version > 100")
    assert rows_of(hr.cutover_current(spark, str(tmp_path))) == rows_of(hr.cutover_current(spark, small))
    assert hr.change_log(spark, str(tmp_path)).agg(F.max("_commit_version")).first()[0] > 100


def test_extracts_are_shuffled_before_they_are_sorted(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    cleaned = hr.clean_snapshots(spark, small, hr.succeeded_attempts(spark, small))
    plan = cleaned._jdf.queryExecution().executedPlan().toString()
    after, exchange, before = plan.partition("Exchange")
    assert exchange and "Aggregate" in after
    assert "Exchange" not in before and "Sort" not in before and "Aggregate" not in before
