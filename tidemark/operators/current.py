"""SCD Type 1: keep a current table in line with full snapshots of the source.

The current table holds one row per live key.  A sync against a new full
snapshot inserts new keys, overwrites rows whose tracked columns changed
(every column is overwritten, tracked or not), keeps rows without a tracked
change exactly as stored, and deletes keys the snapshot lacks.

Everything derives from one full outer join of the current table and the
snapshot on the keys (:func:`compare`).  The join shuffles both sides on the
keys once; the insert, update, delete and merged outputs are projections of
it, so a sync reads each side once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.compare import images_differ, keys_not_null, row_struct
from tidemark.operators.snapshot import CONFLICT
from tidemark.spec import TableSpec

OLD, NEW, ACTION, CARRY = "_old", "_new", "_action", "_carry"
INSERT, UPDATE, UNCHANGED, DELETE, SKIP = "insert", "update", "unchanged", "delete", "skip"


def _check_same_columns(current: DataFrame, snapshot: DataFrame, spec: TableSpec) -> list[str]:
    spec.check(current, "current table")
    spec.check(snapshot, "snapshot")
    values = [c for c in current.columns if c not in spec.keys]
    snap_values = [c for c in snapshot.columns if c not in spec.keys and c != CONFLICT]
    missing = [c for c in values if c not in snap_values]
    if missing:
        raise ValueError(f"snapshot lacks columns of the current table: {missing}")
    return values


def compare(current: DataFrame, snapshot: DataFrame, spec: TableSpec, carry=()) -> DataFrame:
    """Pair current rows with snapshot rows by key and classify each key.

    ``snapshot`` may carry a ``_conflict`` flag (see
    :func:`tidemark.operators.snapshot.one_row_per_key`); such keys get the
    action ``skip`` and keep their prior state, present or absent.  NULL keys
    in the snapshot are rejected.

    Output columns: the keys, ``_old`` (stored row, NULL when absent),
    ``_new`` (snapshot row, NULL when absent) and ``_action``, one of
    ``insert``, ``update``, ``unchanged``, ``delete`` and ``skip``.
    ``carry`` names bookkeeping columns of ``current`` that are neither
    compared nor expected in the snapshot; they come out packed in
    ``_carry``.
    """
    carry = list(carry)
    stored = current.drop(*carry) if carry else current
    values = _check_same_columns(stored, snapshot, spec)
    keys = list(spec.keys)
    conflict = F.col(CONFLICT) if CONFLICT in snapshot.columns else F.lit(False)
    extra = [row_struct(carry).alias(CARRY)] if carry else []
    old = current.select(*keys, row_struct(values).alias(OLD), *extra)
    new = snapshot.where(keys_not_null(keys)).select(
        *keys, row_struct(values).alias(NEW), conflict.alias("_skip")
    )
    joined = old.join(new, keys, "full_outer")
    action = F.when(F.coalesce(F.col("_skip"), F.lit(False)), F.lit(SKIP)).otherwise(_action(spec))
    return joined.select(*keys, OLD, NEW, action.alias(ACTION), *([CARRY] if carry else []))


def _action(spec: TableSpec) -> Column:
    """What a sync does with a key, from its stored and its snapshot row."""
    has_old, has_new = F.col(OLD).isNotNull(), F.col(NEW).isNotNull()
    return (
        F.when(has_old & ~has_new, F.lit(DELETE))
        .when(~has_old & has_new, F.lit(INSERT))
        .when(images_differ(OLD, NEW, spec.tracked, spec.null_safe), F.lit(UPDATE))
        .otherwise(F.lit(UNCHANGED))
    )


def compare_within(rows: DataFrame, spec: TableSpec, group: str, first, second) -> DataFrame:
    """Like :func:`compare`, for two raw snapshots that are stored in one table
    and told apart by the column ``group``.

    NULL keys are dropped, exact repeats count once, and a key with several
    distinct rows in either snapshot is left out.  One aggregation by key
    cleans both snapshots and pairs their rows, so there is one scan, one
    shuffle and no join.
    """
    keys = list(spec.keys)
    spec.check(rows, "snapshots")
    image = row_struct([c for c in rows.columns if c not in keys and c != group])
    old, new = (F.when(F.col(group) == F.lit(g), image) for g in (first, second))
    pairs = rows.where(keys_not_null(keys) & F.col(group).isin(first, second)).groupBy(*keys).agg(
        F.min(old).alias(OLD), F.max(old).alias("_old_max"), F.min(new).alias(NEW), F.max(new).alias("_new_max")
    )
    single = F.col(OLD).eqNullSafe(F.col("_old_max")) & F.col(NEW).eqNullSafe(F.col("_new_max"))
    return pairs.where(single).select(*keys, OLD, NEW, _action(spec).alias(ACTION))


def _values(compared: DataFrame, keys: list[str]) -> list[str]:
    return [f.name for f in compared.schema[OLD].dataType.fields]


def merged(compared: DataFrame, keys) -> DataFrame:
    """The current table after the sync: new and changed keys take the
    snapshot row, unchanged and skipped keys keep the stored row, deleted keys
    disappear."""
    keys = list(keys)
    values = _values(compared, keys)
    take_new = F.col(ACTION).isin(INSERT, UPDATE)
    keep_old = F.col(ACTION).isin(UNCHANGED, SKIP) & F.col(OLD).isNotNull()
    image = F.when(take_new, F.col(NEW)).otherwise(F.col(OLD))
    return compared.where(take_new | keep_old).select(*keys, *[image[c].alias(c) for c in values])


def merge_current(current: DataFrame, snapshot: DataFrame, spec: TableSpec) -> DataFrame:
    """Sync ``current`` to the full ``snapshot``; see :func:`compare` and :func:`merged`."""
    out = merged(compare(current, snapshot, spec), spec.keys)
    return out.select(*current.columns)


def rows_with(compared: DataFrame, keys, action: str) -> DataFrame:
    """Rows of the keys with the given action: the stored row for ``delete``, otherwise the snapshot's."""
    image = F.col(OLD if action == DELETE else NEW)
    return compared.where(F.col(ACTION) == action).select(*keys, *[image[c].alias(c) for c in _values(compared, keys)])


def initial_current(snapshot: DataFrame, spec: TableSpec) -> DataFrame:
    """The current table created from a first snapshot into an empty target:
    one row per key.  The snapshot must already be clean (one row per
    non-NULL key); conflicting keys are left out."""
    spec.check(snapshot, "snapshot")
    rows = snapshot.where(keys_not_null(list(spec.keys)))
    if CONFLICT in snapshot.columns:
        rows = rows.where(~F.col(CONFLICT)).drop(CONFLICT)
    return rows


def apply_feed(current: DataFrame, feed: DataFrame, keys, columns) -> DataFrame:
    """Apply a change feed of many versions to a current table.

    Per key, the last change in version order decides: an insert or after
    image sets the key's row to that image (whether or not the key exists),
    a delete removes the key; before images are ignored.  Keys without a
    change keep their row.  The last change per key comes from one
    aggregation (``max_by``), combined map-side, and is joined with the table
    once.
    """
    from tidemark.operators.changes import CHANGE_TYPE, POST, PRE, VERSION

    keys = list(keys)
    columns = list(columns)
    t = F.col(CHANGE_TYPE)
    image = row_struct(columns)
    order = F.struct(F.col(VERSION), F.when(t == DELETE, 1).when(t == INSERT, 2).otherwise(3), image)
    last = (
        feed.where(t != PRE)
        .groupBy(*keys)
        .agg(F.max_by(F.struct(t.alias("t"), image.alias("i")), order).alias("_last"))
    )
    old = current.select(*keys, row_struct(columns).alias(OLD))
    j = old.join(last, keys, "full_outer")
    sets = F.col("_last.t").isin(INSERT, POST)
    removes = F.col("_last.t") == DELETE
    image_out = F.when(sets, F.col("_last.i")).otherwise(F.col(OLD))
    return j.where(sets | (~F.coalesce(removes, F.lit(False)) & F.col(OLD).isNotNull())).select(
        *keys, *[image_out[c].alias(c) for c in columns]
    )
