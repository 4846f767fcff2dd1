"""Streaming jobs give the same result as their batch counterparts, also when
files land out of order and rows are delivered twice."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of
from tidemark.operators import changes, current, history
from tidemark.plans import hr
from tidemark.sources.tables import CHANGE_LOG_SCHEMA, LOG_IMAGE_COLUMNS
from tidemark.streaming import changes as streams
from tidemark.streaming import hr_streams
from tidemark.streaming.deltas import DeltaTable

VALUES = [c for c in LOG_IMAGE_COLUMNS if c != "emp_id"]


def test_stream_history_equals_rebuild(spark, sf001):
    assert rows_of(hr_streams.stream_history(spark, sf001)) == rows_of(hr.scd2_rebuild(spark, sf001))


def test_stream_current_state_equals_applying_the_log(spark, sf001):
    log = hr.log_feed(spark, sf001)
    empty = spark.createDataFrame([], log.select(*LOG_IMAGE_COLUMNS).schema)
    want = current.apply_feed(empty, log, ["emp_id"], VALUES)
    assert rows_of(hr_streams.stream_current_state(spark, sf001)) == rows_of(want)


def test_publish_forwards_each_change_once(spark, sf001):
    assert rows_of(hr_streams.publish_changes(spark, sf001)) == rows_of(hr.log_feed(spark, sf001))


def test_department_net_change_matches_batch(spark, sf001):
    log = hr.clean_log(spark, sf001)
    w = F.when(F.col("_change_type").isin("insert", "update_postimage"), 1).otherwise(-1)
    want = log.groupBy("dept_id").agg(
        F.sum(w).cast("bigint").alias("net_employees"),
        F.coalesce(F.sum(F.when(F.col("salary").isNotNull(), w * F.col("salary"))), F.lit(0)).cast("bigint").alias("net_salary"),
    )
    assert rows_of(hr_streams.stream_department_net_change(spark, sf001)) == rows_of(want)


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, CHANGE_LOG_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def test_late_files_and_redeliveries(spark):
    # Made-up change rows for two employees, landing in three files out of version order.
    t = [datetime(2025, 1, d) for d in range(1, 8)]

    def r(emp, fname, kind, v, landed):
        return (emp, fname, "L", None, 1000, 10, None, None, None, None, kind, v, t[v], landed)

    landing = tempfile.mkdtemp(prefix="tidemark-landing-")
    _land(spark, landing, "a", [r(1, "a", "insert", 1, t[1]), r(1, "a", "update_preimage", 3, t[3]),
                                r(1, "c", "update_postimage", 3, t[3])])
    _land(spark, landing, "b", [r(2, "x", "insert", 4, t[4]), r(1, "a", "insert", 1, t[5])])
    _land(spark, landing, "c", [r(1, "a", "update_preimage", 2, t[6]), r(1, "b", "update_postimage", 2, t[6]),
                                r(1, "b", "update_preimage", 3, t[6])])
    work = tempfile.mkdtemp(prefix="tidemark-stream-")

    def stream():
        return streams.read_landed(spark, f"{landing}/*", CHANGE_LOG_SCHEMA, files_per_trigger=1)

    q = streams.maintain_history(stream(), f"{work}/h", f"{work}/h_ck", hr.EMPLOYEE, buckets=4, compact_every=2)
    q.awaitTermination()
    log = spark.read.parquet(f"{landing}/*")
    want = history.build_history(changes.deduplicate_deliveries(log), hr.EMPLOYEE)
    got = streams.history_rows(spark, f"{work}/h", CHANGE_LOG_SCHEMA, hr.EMPLOYEE)
    assert rows_of(got) == rows_of(want)
    assert got.count() == 4

    q = streams.ingest_feed(stream(), f"{work}/feed", f"{work}/feed_ck")
    q.awaitTermination()
    feed = streams.feed_table(spark, f"{work}/feed", CHANGE_LOG_SCHEMA).read()
    assert rows_of(feed) == rows_of(changes.deduplicate_deliveries(log))
    # A restart from the checkpoint finds nothing new and changes nothing.
    q = streams.ingest_feed(stream(), f"{work}/feed", f"{work}/feed_ck")
    q.awaitTermination()
    assert rows_of(streams.feed_table(spark, f"{work}/feed", CHANGE_LOG_SCHEMA).read()) == rows_of(feed)

    q = streams.maintain_current_state(stream(), f"{work}/cur", f"{work}/cur_ck", ["emp_id"], VALUES, compact_every=2)
    q.awaitTermination()
    live = streams.live_rows(spark, f"{work}/cur", CHANGE_LOG_SCHEMA, ["emp_id"], VALUES)
    assert sorted((r.emp_id, r.fname) for r in live.collect()) == [(1, "c"), (2, "x")]


@pytest.mark.parametrize("stop_after", ["rows", "content"])
def test_a_stopped_micro_batch_is_repeated_without_loss_or_doubles(spark, monkeypatch, stop_after):
    landing, work = tempfile.mkdtemp(prefix="tidemark-landing-"), tempfile.mkdtemp(prefix="tidemark-stream-")
    # Made-up inserts of one employee each, one file each.
    for n in range(1, 5):
        at = datetime(2025, 1, n)
        _land(spark, landing, str(n), [(n, "a", "L", None, 1000, 10, None, None, None, None, "insert", n, at, at)])

    def run():
        stream = streams.read_landed(spark, f"{landing}/*", CHANGE_LOG_SCHEMA, files_per_trigger=1)
        streams.ingest_feed(stream, f"{work}/feed", f"{work}/checkpoint", compact_every=2).awaitTermination()

    write = DeltaTable._write

    def stopping(table, rows, path):
        write(table, rows, path)
        if path.endswith("=1" if stop_after == "rows" else "content/1"):
            raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(DeltaTable, "_write", stopping)
        with pytest.raises(Exception, match="stopped for the test"):
            run()
    run()
    feed = streams.feed_table(spark, f"{work}/feed", CHANGE_LOG_SCHEMA).read()
    assert rows_of(feed) == rows_of(spark.read.parquet(f"{landing}/*"))


def _change(emp, kind, version, at, landed, fname="a", dept=10):
    """A made-up change row."""
    return (emp, fname, "L", None, 1000, dept, None, None, None, None, kind, version, at, landed)


def test_a_micro_batch_adds_the_history_of_its_own_keys_only(spark, tmp_path):
    landing, home = tmp_path / "landing", tmp_path / "home"
    at = [datetime(2025, 1, d) for d in range(1, 6)]

    def run():
        stream = streams.read_landed(spark, f"{landing}/*", CHANGE_LOG_SCHEMA)
        streams.maintain_history(stream, str(home), f"{tmp_path}/checkpoint", hr.EMPLOYEE, buckets=1).awaitTermination()
        return {(r.emp_id, r.start_date, r.end_date) for r in streams.history_rows(spark, str(home), CHANGE_LOG_SCHEMA, hr.EMPLOYEE).collect()}

    _land(spark, landing, "a", [_change(n, "insert", 1, at[1], at[1]) for n in range(1, 20)] + [_change(None, "insert", 1, at[1], at[1]),
                                                                                               _change(50, "update_postimage", 2, at[2], at[2])])
    others = {(n, at[1], None) for n in range(2, 20)}
    assert run() == others | {(1, at[1], None), (None, at[1], None), (50, at[2], None)}
    # The late before image shows that employee 50 did not change after all, which leaves no version.
    _land(spark, landing, "b", [_change(1, "delete", 3, at[3], at[3]), _change(None, "delete", 3, at[3], at[3]),
                                _change(50, "update_preimage", 2, at[2], at[4])])
    assert run() == others | {(1, at[1], at[3]), (None, at[1], at[3])}
    added = spark.read.parquet(f"{home}/history/added").where("_epoch = 1")
    assert {r.emp_id for r in added.collect()} == {1, None, 50}


@pytest.mark.parametrize("files", [None, 1])
def test_hourly_counts_drop_rows_that_land_too_late(spark, tmp_path, files):
    noon = datetime(2025, 1, 1, 12, 10)
    punctual, late, next_day = noon.replace(hour=18), noon.replace(hour=18, minute=11), noon.replace(day=2)
    _land(spark, tmp_path / "landing", "a", [_change(1, "insert", 1, noon, noon), _change(2, "insert", 1, noon, punctual)])
    _land(spark, tmp_path / "landing", "b", [_change(3, "insert", 1, noon, late), _change(1, "delete", 2, next_day, next_day),
                                             _change(2, "delete", 2, next_day, None)])
    stream = streams.read_landed(spark, f"{tmp_path}/landing/*", CHANGE_LOG_SCHEMA, files_per_trigger=files)
    streams.hourly_counts(stream, f"{tmp_path}/counts", f"{tmp_path}/checkpoint").awaitTermination()
    got = streams.latest_counts(spark, f"{tmp_path}/counts").orderBy("hour_start").collect()
    assert [(r.hour_start, r.changes, r.inserts, r.deletes) for r in got] == [
        (noon.replace(minute=0), 2, 2, 0), (next_day.replace(minute=0), 2, 0, 2),
    ]


def test_running_totals_count_a_redelivered_change_once(spark, tmp_path):
    at = [datetime(2025, 1, d) for d in range(1, 29)]

    def run():
        log = streams.read_landed(spark, f"{tmp_path}/landing/*", CHANGE_LOG_SCHEMA)
        streams.publish(log, f"{tmp_path}/sink", f"{tmp_path}/published").awaitTermination()
        changes = streams.read_landed(spark, f"{tmp_path}/sink", hr_streams.PUBLISHED_SCHEMA)
        query = streams.running_totals(changes, f"{tmp_path}/totals", f"{tmp_path}/totalled", ["dept_id"], "salary")
        query.awaitTermination()
        totals = spark.read.parquet(f"{tmp_path}/totals").collect()
        return {(r.dept_id, r.net_employees, r.net_salary) for r in totals}, query.lastProgress

    _land(spark, tmp_path / "landing", "a", [_change(n, "insert", 1, at[1], at[1], dept=n % 2) for n in range(10)])
    assert run()[0] == {(0, 5, 5000), (1, 5, 5000)}
    _land(spark, tmp_path / "landing", "b", [_change(0, "insert", 1, at[1], at[27], dept=0), _change(1, "delete", 2, at[2], at[27], dept=1)])
    totals, progress = run()
    assert totals == {(0, 5, 5000), (1, 4, 4000)}
    assert sum(s["numRowsTotal"] for s in progress["stateOperators"]) == 2
