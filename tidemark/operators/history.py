"""SCD Type 2: history tables with validity intervals.

A history table holds one row per version of a key: the keys, the tracked
columns, ``start_date`` (inclusive), ``end_date`` (exclusive, NULL while the
version is open) and ``is_current`` (true exactly when ``end_date`` is NULL).
A deleted key keeps its closed rows and leaves no tombstone.

Two ways to maintain one:

* :func:`merge_history` applies one version of a change feed to an existing
  history, touching only the open rows: only a key's open row is closed, and
  a key that returns after a delete matches no closed row and gets a new
  version.
* :func:`build_history` builds the whole history from a feed of many
  versions at once, in version order, whatever order the rows arrived in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.compare import images_differ, keys_not_null, row_struct
from tidemark.operators.changes import CHANGE_TYPE, DELETE, INSERT, POST, PRE, TIMESTAMP, VERSION
from tidemark.spec import TableSpec

START, END, CURRENT = "start_date", "end_date", "is_current"
# Start of the history version that a current row or a change belongs to, kept beside it.
VALID_FROM = "_valid_from"


def history_columns(spec: TableSpec) -> list[str]:
    """Columns of a history table in their stored order."""
    return [*spec.keys, *spec.tracked, START, END, CURRENT]


def open_rows(rows: DataFrame, spec: TableSpec, start) -> DataFrame:
    """Open history rows for ``rows``: keys, tracked columns, ``start`` as the
    start date, no end date, current."""
    start_col = start if isinstance(start, Column) else F.lit(start)
    return rows.select(
        *spec.keys,
        *spec.tracked,
        start_col.alias(START),
        F.lit(None).cast(start_col_type(rows, start_col)).alias(END),
        F.lit(True).alias(CURRENT),
    )


def start_col_type(rows: DataFrame, start_col: Column) -> str:
    """Type name of the start-date expression, used for the NULL end date."""
    return rows.select(start_col.alias("_s")).schema["_s"].dataType.simpleString()


def initial_history(snapshot: DataFrame, spec: TableSpec, at) -> DataFrame:
    """History created from a first, clean snapshot: one open version per key
    starting at ``at``."""
    spec.check(snapshot, "snapshot")
    return open_rows(snapshot.where(keys_not_null(list(spec.keys))), spec, at)


def version_events(changes: DataFrame, spec: TableSpec, by_version: bool = True) -> DataFrame:
    """Collapse change rows to one event per key (and version).

    Columns: keys, (``_commit_version``,) ``_ts``, ``_ins`` (insert image),
    ``_del`` (true on a delete), ``_pre`` / ``_post`` (update images) and
    ``_counted``: the update has both images and they differ in a tracked
    column.  Images hold the tracked columns only.  One aggregation per key,
    combined map-side.
    """
    keys = list(spec.keys)
    image = row_struct(list(spec.tracked))
    t = F.col(CHANGE_TYPE)
    group = [*keys, VERSION] if by_version else keys
    events = changes.groupBy(*group).agg(
        F.max(TIMESTAMP).alias("_ts"),
        F.max(F.when(t == INSERT, image)).alias("_ins"),
        F.coalesce(F.max(t == DELETE), F.lit(False)).alias("_del"),
        F.max(F.when(t == PRE, image)).alias("_pre"),
        F.max(F.when(t == POST, image)).alias("_post"),
    )
    counted = (
        F.col("_pre").isNotNull()
        & F.col("_post").isNotNull()
        & images_differ("_pre", "_post", spec.tracked, spec.null_safe)
    )
    return events.withColumn("_counted", counted)


def merge_history(history: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply one version of a change feed to ``history``.

    * The open row of a key is closed (``end_date`` = the version's
      timestamp, ``is_current`` false) on a delete or a counted update.
    * A counted update opens a row with the after image, also for a key
      without an open row.
    * An insert opens a row only when the key has no open row.
    * Anything else changes nothing; closed rows are never touched.

    Only open rows take part in the join with the changes, so the work grows
    with the number of live keys and changes, not with the length of history.
    """
    spec.check(history, "history")
    keys = list(spec.keys)
    cols = history_columns(spec)
    events = version_events(changes, spec, by_version=False)
    is_open = F.col(END).isNull()
    closed_before = history.where(~is_open)
    live = history.where(is_open).select(*keys, row_struct([c for c in cols if c not in keys]).alias("_row"))
    joined = live.join(events, keys, "full_outer")
    has_open = F.col("_row").isNotNull()
    closes = has_open & (F.coalesce(F.col("_del"), F.lit(False)) | F.coalesce(F.col("_counted"), F.lit(False)))
    kept = joined.where(has_open).select(
        *keys,
        *[F.col("_row")[c].alias(c) for c in spec.tracked],
        F.col("_row")[START].alias(START),
        F.when(closes, F.col("_ts")).otherwise(F.col("_row")[END]).alias(END),
        F.when(closes, F.lit(False)).otherwise(F.col("_row")[CURRENT]).alias(CURRENT),
    )
    opened_image = (
        F.when(F.coalesce(F.col("_counted"), F.lit(False)), F.col("_post"))
        .when(~has_open & F.col("_ins").isNotNull(), F.col("_ins"))
    )
    opened = joined.where(opened_image.isNotNull()).select(
        *keys,
        *[opened_image[c].alias(c) for c in spec.tracked],
        F.col("_ts").alias(START),
        F.lit(None).cast(history.schema[END].dataType).alias(END),
        F.lit(True).alias(CURRENT),
    )
    return closed_before.select(*cols).unionByName(kept).unionByName(opened)


def close_deleted(history: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Open rows that a version's deletes close, as they are after closing."""
    return _closed_by(history, changes, spec, F.col("_del"))


def close_updated(history: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Open rows that a version's counted updates close, as they are after closing."""
    return _closed_by(history, changes, spec, F.col("_counted"))


def _closed_by(history: DataFrame, changes: DataFrame, spec: TableSpec, cond: Column) -> DataFrame:
    keys = list(spec.keys)
    events = version_events(changes, spec, by_version=False).where(cond).select(*keys, "_ts")
    live = history.where(F.col(END).isNull())
    return live.join(events, keys, "inner").select(
        *keys, *spec.tracked, START, F.col("_ts").alias(END), F.lit(False).alias(CURRENT)
    )


def opened_by_inserts(history: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """New open rows for a version's inserts of keys without an open row."""
    keys = list(spec.keys)
    events = version_events(changes, spec, by_version=False).where(F.col("_ins").isNotNull())
    live_keys = history.where(F.col(END).isNull()).select(*keys)
    fresh = events.join(live_keys, keys, "left_anti")
    return fresh.select(
        *keys,
        *[F.col("_ins")[c].alias(c) for c in spec.tracked],
        F.col("_ts").alias(START),
        F.lit(None).cast(history.schema[END].dataType).alias(END),
        F.lit(True).alias(CURRENT),
    )


def opened_by_updates(changes: DataFrame, spec: TableSpec, end_type) -> DataFrame:
    """New open rows for a version's counted updates, whether or not the key
    has an open row."""
    keys = list(spec.keys)
    events = version_events(changes, spec, by_version=False).where(F.col("_counted"))
    return events.select(
        *keys,
        *[F.col("_post")[c].alias(c) for c in spec.tracked],
        F.col("_ts").alias(START),
        F.lit(None).cast(end_type).alias(END),
        F.lit(True).alias(CURRENT),
    )


def build_history(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Build a full history from a change feed of many versions.

    Per key in version order, an insert or the after image of an update
    opens a version at its commit timestamp; the version ends at the key's
    next insert, update or delete.  Updates whose before image shows that no
    tracked column changed open and close nothing.  An after image counts
    even if its before image was lost in delivery, since it still tells the
    new values; a before image alone changes nothing.  Versions of a key
    never overlap, and arrival order does not matter.

    One aggregation per (key, version) collapses each version's images; a
    window per key then finds the next boundary.  A key's rows are bounded
    by the number of versions, since a key changes at most once per version.
    """
    keys = list(spec.keys)
    lone = F.col("_pre").isNull() & F.col("_post").isNotNull()
    events = version_events(feed, spec, by_version=True).withColumn("_counted", F.col("_counted") | lone)
    opens = F.col("_counted") | F.col("_ins").isNotNull()
    boundary = events.where(opens | F.col("_del"))
    w = Window.partitionBy(*keys).orderBy(VERSION)
    image = F.when(F.col("_counted"), F.col("_post")).otherwise(F.col("_ins"))
    ts_type = feed.schema[TIMESTAMP].dataType
    staged = boundary.select(
        *keys,
        F.col("_ts").alias(START),
        F.lead("_ts").over(w).alias(END),
        F.when(opens, image).alias("_img"),
    )
    return staged.where(F.col("_img").isNotNull()).select(
        *keys,
        *[F.col("_img")[c].alias(c) for c in spec.tracked],
        F.col(START),
        F.col(END).cast(ts_type).alias(END),
        F.col(END).isNull().alias(CURRENT),
    )


def as_of(history: DataFrame, at) -> DataFrame:
    """The rows in force at ``at``: ``start_date <= at`` and (``end_date`` NULL
    or ``at < end_date``).  A NULL start never matches; ``is_current`` is not
    consulted."""
    at_col = at if isinstance(at, Column) else F.lit(at)
    return history.where((F.col(START) <= at_col) & (F.col(END).isNull() | (at_col < F.col(END))))


def current_rows(history: DataFrame) -> DataFrame:
    """Rows the history marks as current."""
    return history.where(F.col(CURRENT))


def between_times(history: DataFrame, spec: TableSpec, t1, t2) -> DataFrame:
    """Keys whose state differs between ``t1`` and ``t2``: ``insert`` (absent at
    ``t1``), ``delete`` (absent at ``t2``) or ``update`` (tracked values differ);
    ``<col>_before`` and ``<col>_after`` hold the tracked values at each time."""
    keys = list(spec.keys)
    tracked = list(spec.tracked)
    s1 = as_of(history, t1).select(*keys, row_struct(tracked).alias("_b"))
    s2 = as_of(history, t2).select(*keys, row_struct(tracked).alias("_a"))
    j = s1.join(s2, keys, "full_outer")
    change = (
        F.when(F.col("_b").isNull(), F.lit("insert"))
        .when(F.col("_a").isNull(), F.lit("delete"))
        .when(images_differ("_b", "_a", tracked, spec.null_safe), F.lit("update"))
    )
    cols = []
    for c in tracked:
        cols += [F.col("_b")[c].alias(f"{c}_before"), F.col("_a")[c].alias(f"{c}_after")]
    return j.withColumn("change", change).where(F.col("change").isNotNull()).select(*keys, "change", *cols)


def spells(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Periods of continuous presence per key: maximal chains of versions where
    each version's end equals the next one's start.  ``spell_end`` is NULL
    while the last version is open."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(START, END)
    prev_end = F.lag(END).over(w)
    breaks = F.when(prev_end.isNull() | (prev_end != F.col(START)), 1).otherwise(0)
    chained = history.select(*keys, START, END, breaks.alias("_brk")).withColumn(
        "_chain", F.sum("_brk").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return chained.groupBy(*keys, "_chain").agg(
        F.min(START).alias("spell_start"),
        F.max_by(F.col(END), F.col(START)).alias("spell_end"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
    ).drop("_chain")


def continue_history(history: DataFrame, feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply a feed of many versions to a history, one version after another.

    Equivalent to :func:`merge_history` applied version by version, in one
    pass: per key, a delete or counted update closes the open row at its
    timestamp; a counted update then opens a row with the after image; an
    insert opens a row only when the key has no open row.  Whether a key is
    open before a change depends only on the change before it (open after an
    insert or counted update, closed after a delete) or, for its first
    change, on the history's open row, so a window per key resolves the
    whole sequence.  Closed rows of ``history`` are kept as they are.
    """
    keys = list(spec.keys)
    cols = history_columns(spec)
    ts_type = history.schema[END].dataType
    ev = version_events(feed, spec, by_version=True)
    closes_kind = F.col("_del") | F.col("_counted")
    ev = ev.where(closes_kind | F.col("_ins").isNotNull())
    live = history.where(F.col(END).isNull())
    live_keys = live.select(*keys, F.lit(True).alias("_was_open")).dropDuplicates(keys)
    ev = ev.join(live_keys, keys, "left")
    w = Window.partitionBy(*keys).orderBy(VERSION)
    prev_open = F.coalesce(
        F.lag(F.when(F.col("_del"), F.lit(False)).otherwise(F.lit(True))).over(w),
        F.coalesce(F.col("_was_open"), F.lit(False)),
    )
    after = w.rowsBetween(1, Window.unboundedFollowing)
    staged = ev.select(
        "*",
        prev_open.alias("_prev_open"),
        F.first(F.when(closes_kind, F.col("_ts")), ignorenulls=True).over(after).alias("_next_close"),
    )
    opens = F.col("_counted") | (F.col("_ins").isNotNull() & ~F.col("_prev_open"))
    image = F.when(F.col("_counted"), F.col("_post")).otherwise(F.col("_ins"))
    opened = staged.where(opens).select(
        *keys,
        *[image[c].alias(c) for c in spec.tracked],
        F.col("_ts").alias(START),
        F.col("_next_close").cast(ts_type).alias(END),
        F.col("_next_close").isNull().alias(CURRENT),
    )
    first_close = ev.where(closes_kind).groupBy(*keys).agg(F.min_by("_ts", VERSION).alias("_close"))
    kept_open = live.join(first_close, keys, "left").select(
        *keys,
        *spec.tracked,
        START,
        F.col("_close").cast(ts_type).alias(END),
        F.col("_close").isNull().alias(CURRENT),
    )
    return history.where(F.col(END).isNotNull()).select(*cols).unionByName(kept_open).unionByName(opened)
