"""SCD Type 1 and Type 2 semantics on small hand-built tables."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tidemark import TableSpec
from tidemark.operators import changes, current, history, snapshot
from tidemark.plans.sync import SnapshotSync

T1, T2, T3 = datetime(2024, 1, 1), datetime(2024, 1, 11), datetime(2024, 1, 21)
EMP = "emp_id int, fname string, lname string, salary int, dept_id int"
EMP_SPEC = TableSpec(["emp_id"], ["fname", "lname", "salary", "dept_id"])
KV = "k int, v string, note string"
KV_SPEC = TableSpec(["k"], ["v"])


def _sync(spark, spec, schema):
    root = f"{tempfile.mkdtemp(prefix='tidemark-test-')}/{uuid.uuid4().hex}"
    return SnapshotSync(spark, root, spec, spark.createDataFrame([], schema).schema)


def _clean(df, spec):
    return snapshot.one_row_per_key(df, spec.keys)


def test_two_snapshots_of_a_staff_table(spark):
    # Made-up staff: between the snapshots, Ines moves, Odo leaves, Pia joins and Kai stays as he is.
    first = [(7, "Ines", "Varga", 3100, 4), (8, "Odo", "Lind", 2700, 4), (9, "Kai", "Moreau", 3900, 6)]
    second = [(7, "Ines", "Varga", 3100, 6), (9, "Kai", "Moreau", 3900, 6), (12, "Pia", "Sorel", 2500, 4)]
    s = _sync(spark, EMP_SPEC, EMP)
    s.sync(_clean(spark.createDataFrame(first, EMP), EMP_SPEC), 1, T1)
    assert {tuple(r) for r in s.current().select("emp_id", "dept_id").collect()} == {(7, 4), (8, 4), (9, 6)}
    s.sync(_clean(spark.createDataFrame(second, EMP), EMP_SPEC), 2, T2)
    assert {tuple(r) for r in s.current().select("emp_id", "dept_id").collect()} == {(7, 6), (9, 6), (12, 4)}
    changed = {(r.emp_id, r.dept_id, r._change_type) for r in s.feed().where("_commit_version = 2").collect()}
    assert changed == {(7, 4, "update_preimage"), (7, 6, "update_postimage"), (8, 4, "delete"), (12, 4, "insert")}
    rows = {(r.emp_id, r.dept_id, r.start_date, r.end_date, r.is_current) for r in s.history().collect()}
    assert rows == {
        (7, 4, T1, T2, False),
        (7, 6, T2, None, True),
        (8, 4, T1, T2, False),
        (9, 6, T1, None, True),
        (12, 4, T2, None, True),
    }


def _run(spark, snapshots, spec=KV_SPEC, schema=KV):
    s = _sync(spark, spec, schema)
    for n, (rows, at) in enumerate(zip(snapshots, [T1, T2, T3]), start=1):
        s.sync(_clean(spark.createDataFrame(rows, schema), spec), n, at)
    return s


def _hist(s):
    return sorted((r.k, r.v, r.start_date, r.end_date, r.is_current) for r in s.history().collect())


def test_change_to_and_from_null_counts(spark):
    s = _run(spark, [[(1, "a", None), (2, None, None)], [(1, None, None), (2, "b", None)]])
    kinds = sorted((r.k, r._change_type) for r in s.feed().where("_commit_version = 2").collect())
    assert kinds == [(1, "update_postimage"), (1, "update_preimage"), (2, "update_postimage"), (2, "update_preimage")]


def test_sql_null_comparison_misses_null_changes(spark):
    spec = TableSpec(["k"], ["v"], null_safe=False)
    s = _run(spark, [[(1, "a", None), (2, None, None)], [(1, None, None), (2, "b", None)]], spec=spec)
    assert s.feed().where("_commit_version = 2").count() == 0


def test_null_keys_never_enter(spark):
    s = _run(spark, [[(None, "a", None), (1, "x", None)], [(None, "a", None), (1, "x", None)]])
    assert s.current().where("k is null").count() == 0
    assert s.history().count() == 1


def test_conflicting_key_is_skipped_and_keeps_its_state(spark):
    # key 1 new with two different rows: not inserted; key 2 present, then conflicting: kept.
    s = _run(spark, [[(1, "a", None), (1, "b", None), (2, "x", None)], [(2, "y", None), (2, "z", None)]])
    assert s.current(1).where("k = 1").count() == 0
    assert {(r.k, r.v) for r in s.current().collect()} == {(2, "x")}
    assert s.feed().where("_commit_version = 2").count() == 0


def test_untracked_change_alone_is_not_an_update(spark):
    s = _run(spark, [[(1, "a", "old"), (2, "a", "old")], [(1, "a", "new"), (2, "b", "new")]])
    cur = {(r.k, r.v, r.note) for r in s.current().collect()}
    assert cur == {(1, "a", "old"), (2, "b", "new")}
    drift = {(r.k, tuple(r.columns)) for r in s.drift().collect()}
    assert drift == {(1, ("note",))}


def test_empty_snapshot_deletes_everything(spark):
    s = _run(spark, [[(1, "a", None), (2, "b", None)], []])
    assert s.current().count() == 0
    assert s.feed().where("_change_type = 'delete'").count() == 2


def test_delete_closes_only_the_open_version(spark):
    s = _run(spark, [[(1, "a", None)], [(1, "b", None)], []])
    assert _hist(s) == [(1, "a", T1, T2, False), (1, "b", T2, T3, False)]


def test_returning_key_gets_a_new_version(spark):
    s = _run(spark, [[(1, "a", None)], [], [(1, "c", None)]])
    assert _hist(s) == [(1, "a", T1, T2, False), (1, "c", T3, None, True)]


def test_replaying_a_batch_changes_nothing(spark):
    s = _sync(spark, KV_SPEC, KV)
    s.sync(_clean(spark.createDataFrame([(1, "a", None)], KV), KV_SPEC), 1, T1)
    snap2 = _clean(spark.createDataFrame([(1, "b", None)], KV), KV_SPEC)
    assert s.sync(snap2, 2, T2) is True
    assert s.sync(snap2, 2, T2) is False
    assert _hist(s) == [(1, "a", T1, T2, False), (1, "b", T2, None, True)]
    assert s.sync(snap2, 1, T1) is False
    with pytest.raises(ValueError):
        s.sync(snap2, 0, T1)
    with pytest.raises(ValueError):
        s.sync(snap2, -3, T1)


def test_interrupted_batch_is_redone(spark):
    class Stop(RuntimeError):
        pass

    def stop(name, version):
        if version == 2 and name == "rows":
            raise Stop()

    root = f"{tempfile.mkdtemp(prefix='tidemark-test-')}/run"
    schema = spark.createDataFrame([], KV).schema
    first = SnapshotSync(spark, root, KV_SPEC, schema, on_output=stop)
    snaps = [[(1, "a", None), (2, "x", None)], [(1, "b", None), (3, "z", None)]]
    first.sync(_clean(spark.createDataFrame(snaps[0], KV), KV_SPEC), 1, T1)
    with pytest.raises(Stop):
        first.sync(_clean(spark.createDataFrame(snaps[1], KV), KV_SPEC), 2, T2)
    assert [r["version"] for r in first.batches()] == [1]
    again = SnapshotSync(spark, root, KV_SPEC, schema)
    again.sync(_clean(spark.createDataFrame(snaps[1], KV), KV_SPEC), 2, T2)
    clean = _run(spark, snaps)
    assert sorted(map(tuple, again.feed().collect())) == sorted(map(tuple, clean.feed().collect()))
    assert _hist(again) == _hist(clean)


def test_build_history_chains_versions_in_order(spark):
    feed = spark.createDataFrame(
        [
            (1, "b", "update_postimage", 2, T2),
            (1, "a", "insert", 1, T1),
            (1, "a", "update_preimage", 2, T2),
            (1, "b", "update_preimage", 3, T3),
            (1, "c", "update_postimage", 3, T3),
        ],
        "k int, v string, _change_type string, _commit_version bigint, _commit_timestamp timestamp_ntz",
    )
    rows = sorted(tuple(r) for r in history.build_history(feed, KV_SPEC).collect())
    assert rows == [
        (1, "a", T1, T2, False),
        (1, "b", T2, T3, False),
        (1, "c", T3, None, True),
    ]


def _history_df(spark, rows):
    return spark.createDataFrame(
        rows, "k int, v string, start_date timestamp_ntz, end_date timestamp_ntz, is_current boolean"
    )


def _feed_df(spark, rows):
    return spark.createDataFrame(
        rows, "k int, v string, _change_type string, _commit_version bigint, _commit_timestamp timestamp_ntz"
    )


def test_merge_history_matches_columns_by_name(spark):
    h = _history_df(spark, [(1, "a", T1, None, True)]).select("is_current", "end_date", "v", "start_date", "k")
    f = _feed_df(spark, [(1, "a", "update_preimage", 2, T2), (1, "b", "update_postimage", 2, T2)])
    out = sorted(tuple(r) for r in history.merge_history(h, f, KV_SPEC).select("k", "v", "start_date", "end_date", "is_current").collect())
    assert out == [(1, "a", T1, T2, False), (1, "b", T2, None, True)]


def test_merge_history_edge_cases(spark):
    h = _history_df(spark, [(1, "a", T1, None, True), (9, "old", T1, T2, False)])
    f = _feed_df(spark, [
        (2, "p", "update_preimage", 3, T3), (2, "q", "update_postimage", 3, T3),   # no history: opens
        (3, "d", "delete", 3, T3),                                                  # no history: nothing
        (1, "z", "insert", 3, T3),                                                  # open key: nothing
        (9, "new", "insert", 3, T3),                                                # closed key returns: opens
    ])
    out = sorted(tuple(r) for r in history.merge_history(h, f, KV_SPEC).collect())
    assert out == [
        (1, "a", T1, None, True),
        (2, "q", T3, None, True),
        (9, "new", T3, None, True),
        (9, "old", T1, T2, False),
    ]


def test_continue_history_equals_merging_version_by_version(spark):
    h = _history_df(spark, [(1, "a", T1, None, True), (2, "x", T1, None, True)])
    t4, t5 = datetime(2024, 2, 1), datetime(2024, 2, 11)
    f = _feed_df(spark, [
        (1, "a", "update_preimage", 4, t4), (1, "b", "update_postimage", 4, t4),
        (2, "x", "delete", 4, t4), (2, "y", "insert", 5, t5), (1, "b", "delete", 5, t5),
        (3, "n", "insert", 5, t5), (3, "n2", "insert", 5, t5),
    ])
    one_pass = sorted(tuple(r) for r in history.continue_history(h, f, KV_SPEC).collect())
    step = h
    for v in (4, 5):
        step = history.merge_history(step, f.where(F.col("_commit_version") == v), KV_SPEC)
    assert one_pass == sorted(tuple(r) for r in step.collect())


def test_spec_validation():
    with pytest.raises(ValueError):
        TableSpec([], ["v"])
    with pytest.raises(ValueError):
        TableSpec(["k"], [])
    with pytest.raises(ValueError):
        TableSpec(["k"], ["k"])


def test_diff_of_a_table_with_itself_is_empty(spark):
    df = spark.createDataFrame([(1, "a", None), (2, None, "n")], KV)
    assert changes.diff(df, df, KV_SPEC, 1, T1).count() == 0
    merged = current.merge_current(df, df, KV_SPEC)
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_apply_feed_lets_the_latest_version_win(spark):
    cur = spark.createDataFrame([(1, "a", None), (2, "b", None)], KV)
    feed = spark.createDataFrame(
        [
            (1, "late", None, "update_postimage", 3),
            (1, "newest", None, "update_postimage", 5),
            (2, "b", None, "delete", 4),
            (3, "c", None, "insert", 2),
            (3, "c", None, "delete", 6),
        ],
        "k int, v string, note string, _change_type string, _commit_version bigint",
    )
    out = sorted(tuple(r) for r in current.apply_feed(cur, feed, ["k"], ["v", "note"]).collect())
    assert out == [(1, "newest", None)]


def test_batch_time_defaults_to_one_reading_of_the_clock(spark):
    s = _sync(spark, KV_SPEC, KV)
    s.sync(_clean(spark.createDataFrame([(1, "a", None)], KV), KV_SPEC), 1)
    s.sync(_clean(spark.createDataFrame([(1, "b", None), (2, "c", None)], KV), KV_SPEC), 2)
    feed_times = {r._commit_timestamp for r in s.feed().where("_commit_version = 2").collect()}
    assert len(feed_times) == 1
    (t2,) = feed_times
    h = s.history()
    assert {r.start_date for r in h.where("is_current").collect()} == {t2}
    assert {r.end_date for r in h.where("not is_current").collect()} == {t2}
