"""Properties of the sync over random snapshot sequences.

Snapshots are small and random: keys come and go, values move between NULL
and non-NULL, rows repeat exactly and some keys carry two different rows.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timedelta
from functools import reduce

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import TableSpec
from tidemark.operators import history as hist
from tidemark.operators.replay import replay_snapshots
from tidemark.operators.snapshot import one_row_per_key
from tidemark.plans.sync import SnapshotSync

SCHEMA = "k int, v string, w int, note string"
SPEC = TableSpec(["k"], ["v", "w"])
BASE = datetime(2024, 1, 1)

row = st.tuples(
    st.one_of(st.none(), st.integers(0, 5)),
    st.one_of(st.none(), st.sampled_from(["a", "b", "A", "a "])),
    st.one_of(st.none(), st.integers(0, 2)),
    st.one_of(st.none(), st.sampled_from(["x", "y"])),
)
snapshots = st.lists(st.lists(row, max_size=8), min_size=1, max_size=4)


def _tuples(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(snaps=snapshots)
def test_batch_sync_equals_backfill_and_keeps_history_valid(spark, snaps):
    schema = spark.createDataFrame([], SCHEMA).schema
    root = f"{tempfile.mkdtemp(prefix='tidemark-prop-')}/{uuid.uuid4().hex}"
    engine = SnapshotSync(spark, root, SPEC, schema)
    times = [BASE + timedelta(days=10 * i) for i in range(len(snaps))]
    cleaned = []
    for n, (rows, at) in enumerate(zip(snaps, times), start=1):
        c = one_row_per_key(spark.createDataFrame(rows, schema), SPEC.keys)
        cleaned.append(c.withColumn("batch", F.lit(n).cast("bigint")))
        engine.sync(c, n, at)

    all_snaps = cleaned[0]
    for c in cleaned[1:]:
        all_snaps = all_snaps.unionByName(c)
    batches = spark.createDataFrame([(n, n, t) for n, t in enumerate(times, start=1)], "batch bigint, version bigint, at timestamp_ntz")
    feed, current, history = replay_snapshots(all_snaps, batches, SPEC)

    assert _tuples(engine.feed()) == _tuples(feed.select(*engine.feed().columns))
    assert _tuples(engine.current()) == _tuples(current.select(*engine.current().columns))
    h = engine.history()
    assert _tuples(h) == _tuples(history.select(*h.columns))

    # At most one open row per key, is_current exactly when end_date is NULL.
    assert h.groupBy("k").agg(F.count_if(F.col("end_date").isNull()).alias("n")).where("n > 1").count() == 0
    assert h.where(F.col("is_current") != F.col("end_date").isNull()).count() == 0
    # Versions of a key never overlap.
    overlaps = h.alias("a").join(h.alias("b"), "k").where(
        (F.col("a.start_date") < F.col("b.start_date"))
        & (F.col("a.end_date").isNull() | (F.col("a.end_date") > F.col("b.start_date")))
    )
    assert overlaps.count() == 0
    # The history as of each batch time reproduces the current table's tracked values then.
    for n, at in enumerate(times, start=1):
        state = hist.as_of(h, F.lit(at).cast("timestamp_ntz")).select("k", "v", "w")
        assert _tuples(state) == _tuples(engine.current(n).select("k", "v", "w"))


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(snaps=st.lists(st.lists(row, max_size=8), min_size=3, max_size=5), late=st.lists(st.integers(1, 5), min_size=1, max_size=2, unique=True))
def test_late_batches_leave_the_tables_as_if_they_had_come_in_order(spark, snaps, late):
    schema = spark.createDataFrame([], SCHEMA).schema
    cleaned = {n: one_row_per_key(spark.createDataFrame(rows, schema), SPEC.keys) for n, rows in enumerate(snaps, start=1)}

    def sync(order):
        engine = SnapshotSync(spark, f"{tempfile.mkdtemp(prefix='tidemark-prop-')}/{uuid.uuid4().hex}", SPEC, schema)
        done = []
        for n in order:
            at, later = BASE + timedelta(days=10 * n), [m for m in done if m > n]
            if later:
                after = [cleaned[m].withColumn("_batch", F.lit(m).cast("bigint")) for m in later]
                assert engine.insert(cleaned[n], n, at, reduce(DataFrame.unionByName, after))
                assert not engine.insert(cleaned[n], n, at, after[0])
            else:
                engine.sync(cleaned[n], n, at)
            done.append(n)
        return SnapshotSync(spark, engine.root, SPEC, schema)

    late = [n for n in late if n < len(snaps)]
    # One more batch follows the late ones, to show that the sync continues from the corrected tables.
    *first, last = [n for n in cleaned if n not in late]
    found, want = sync([*first, *late, last]), sync(sorted(cleaned))
    for table in ("feed", "current", "history", "drift"):
        assert _tuples(getattr(found, table)()) == _tuples(getattr(want, table)())
    for n in cleaned:
        assert _tuples(found.current(n)) == _tuples(want.current(n))
