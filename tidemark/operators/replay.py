"""Backfill: replay a series of full snapshots in one pass.

Syncing N archived snapshots batch by batch runs N joins and rewrites the
current table N times.  The same feed, current table and history follow
directly from each key's sequence of observations, so a backfill computes
them with one shuffle by key and a few windows:

* the batches a key appears in form *runs* of consecutive batches; before a
  run the key is absent;
* in a run, the first batch where the key has one distinct row inserts it,
  and a later such batch updates it when a tracked column differs from the
  previous one (which is exactly what the current table would hold);
  batches where the key is conflicting change nothing;
* the batch after a run deletes the key, if the run inserted it;
* the current row is always the image of the latest insert or update, so
  untracked columns keep their old values when nothing tracked changed.

A key's rows are bounded by the number of batches, so the per-key windows
stay small however large the table grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.compare import changed_columns, images_differ, row_struct
from tidemark.operators.changes import CHANGE_TYPE, DELETE, INSERT, POST, PRE, TIMESTAMP, VERSION
from tidemark.operators.history import CURRENT, END, START, VALID_FROM
from tidemark.operators.snapshot import CONFLICT
from tidemark.spec import TableSpec

# Version given to rows that were there before the first replayed batch.
BEFORE = -1


def replay_snapshots(snapshots: DataFrame, batches: DataFrame, spec: TableSpec, batch: str = "batch"):
    """Replay cleaned snapshots of many batches.

    ``snapshots``: the ``batch`` column, the keys, the value columns and
    ``_conflict`` (see :func:`tidemark.operators.snapshot.one_row_per_key`
    grouped by batch).  ``batches``: one row per batch with ``batch``,
    ``version`` and ``at`` (its time), in the order they are applied by
    ``version``.  ``batches`` is bounded by the number of batches, so it is
    broadcast.

    Returns ``(feed, current, history)``.
    """
    keys = list(spec.keys)
    values = [c for c in snapshots.columns if c not in keys and c not in (batch, CONFLICT)]
    tracked = list(spec.tracked)
    order = batches.select(batch, "version", "at", F.row_number().over(Window.orderBy("version")).alias("_seq"))
    last_seq = batches.count()
    obs = snapshots.join(F.broadcast(order), batch, "inner").select(
        *keys, "_seq", F.col(CONFLICT).alias("_conf"), row_struct(values).alias("_img")
    )
    by_key = Window.partitionBy(*keys).orderBy("_seq")
    gaps = F.when(F.lag("_seq").over(by_key).isNull() | (F.col("_seq") - F.lag("_seq").over(by_key) > 1), 1).otherwise(0)
    obs = obs.withColumn("_gap", gaps).withColumn(
        "_run", F.sum("_gap").over(by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    runs = obs.groupBy(*keys, "_run").agg(F.max("_seq").alias("_last_seq"))

    by_run = Window.partitionBy(*keys, "_run").orderBy("_seq")
    clean = obs.where(~F.col("_conf")).withColumn("_prev", F.lag("_img").over(by_run))
    kind = F.when(F.col("_prev").isNull(), F.lit(INSERT)).when(
        images_differ("_prev", "_img", tracked, spec.null_safe), F.lit("update")
    )
    events = clean.withColumn("_kind", kind).where(F.col("_kind").isNotNull())
    events = events.select(
        *keys, "_run", "_seq", "_kind", "_img",
        F.lag("_img").over(by_run).alias("_pre"),
        F.lead("_seq").over(by_run).alias("_next"),
    )
    last_event = events.groupBy(*keys, "_run").agg(F.max_by("_img", "_seq").alias("_last_img"))
    ends = runs.join(last_event, [*keys, "_run"], "inner")
    deletes = ends.where(F.col("_last_seq") < F.lit(last_seq)).select(
        *keys, "_run", (F.col("_last_seq") + 1).alias("_del_seq"), "_last_img"
    )

    def stamp(df: DataFrame, seq_col: str) -> DataFrame:
        o = order.select(F.col("_seq").alias(seq_col), F.col("version").alias(VERSION), F.col("at").alias(TIMESTAMP))
        return df.join(F.broadcast(o), seq_col, "inner")

    def image_rows(df: DataFrame, image: str, change: str) -> DataFrame:
        return df.select(*keys, *[F.col(image)[c].alias(c) for c in values], F.lit(change).alias(CHANGE_TYPE), VERSION, TIMESTAMP)

    ev = stamp(events, "_seq")
    feed = (
        image_rows(ev.where(F.col("_kind") == INSERT), "_img", INSERT)
        .unionByName(image_rows(ev.where(F.col("_kind") == "update"), "_pre", PRE))
        .unionByName(image_rows(ev.where(F.col("_kind") == "update"), "_img", POST))
        .unionByName(image_rows(stamp(deletes, "_del_seq"), "_last_img", DELETE))
    )

    current = ends.where(F.col("_last_seq") == F.lit(last_seq)).select(
        *keys, *[F.col("_last_img")[c].alias(c) for c in values]
    )

    nxt = order.select(F.col("_seq").alias("_next"), F.col("at").alias("_next_at"))
    dl = stamp(deletes, "_del_seq").select(*keys, "_run", F.col(TIMESTAMP).alias("_del_at"))
    h = ev.join(F.broadcast(nxt), "_next", "left").join(dl, [*keys, "_run"], "left")
    end = F.coalesce(F.col("_next_at"), F.when(F.col("_next").isNull(), F.col("_del_at")))
    history = h.select(
        *keys, *[F.col("_img")[c].alias(c) for c in tracked],
        F.col(TIMESTAMP).alias(START), end.alias(END), end.isNull().alias(CURRENT),
    )
    return feed, current, history


def replay_onto(held: DataFrame, snapshots: DataFrame, batches: DataFrame, spec: TableSpec, batch: str = "batch") -> DataFrame:
    """Replay cleaned snapshots of many batches, starting from stored rows.

    ``held``: the keys' rows before the first of the ``batches`` with the start of
    their history version in ``_valid_from``.  The other arguments are those of
    :func:`replay_snapshots`.  Returns the feed, each row with the start of the
    history version that it belongs to.  The held rows come first, as inserts
    of version ``BEFORE``.
    """
    keys = list(spec.keys)
    start = F.lit(BEFORE).cast("bigint")
    first = held.drop(VALID_FROM).select("*", F.lit(False).alias(CONFLICT), start.alias(batch))
    before = batches.sparkSession.range(1).select(
        start.alias(batch), start.alias("version"), F.lit(None).cast(batches.schema["at"].dataType).alias("at")
    )
    feed, _, _ = replay_snapshots(snapshots.unionByName(first), batches.unionByName(before), spec, batch)
    feed = feed.join(held.select(*keys, F.col(VALID_FROM).alias("_held")), keys, "left")
    t = F.col(CHANGE_TYPE)
    opened = F.when(F.col(VERSION) == BEFORE, F.col("_held")).when(t.isin(INSERT, POST), F.col(TIMESTAMP))
    in_order = Window.partitionBy(*keys).orderBy(VERSION, t.isin(INSERT, POST))
    return feed.withColumn(VALID_FROM, F.last(opened, ignorenulls=True).over(in_order)).drop("_held")


def rows_after(changes: DataFrame, keys, values) -> DataFrame:
    """The live rows that a feed starting from an empty table leads to, each with its ``_valid_from``."""
    last = F.max_by(F.struct(CHANGE_TYPE, *values, VALID_FROM), VERSION).alias("_last")
    rows = changes.where(F.col(CHANGE_TYPE) != PRE).groupBy(*keys).agg(last)
    return rows.where(F.col("_last")[CHANGE_TYPE] != DELETE).select(*keys, *[F.col("_last")[c].alias(c) for c in (*values, VALID_FROM)])


def drift_in_replay(changes: DataFrame, snapshots: DataFrame, spec: TableSpec, untracked, batch: str = "batch") -> DataFrame:
    """Per batch, keys whose row the replay kept although ``untracked`` columns
    differ from the snapshot, with the names of those ``columns``.

    ``changes`` is the result of :func:`replay_onto`, ``snapshots`` what it replayed.
    """
    keys, untracked = list(spec.keys), list(untracked)
    states = changes.where(F.col(CHANGE_TYPE).isin(INSERT, POST)).select(
        *keys, VERSION, F.lit(0).alias("_step"), row_struct(untracked).alias("_stored")
    )
    seen = snapshots.where(~F.col(CONFLICT)).select(
        *keys, F.col(batch).alias(VERSION), F.lit(1).alias("_step"), row_struct(untracked).alias("_seen")
    )
    in_order = Window.partitionBy(*keys).orderBy(VERSION, "_step")
    both = states.unionByName(seen, allowMissingColumns=True).withColumn("_stored", F.last("_stored", ignorenulls=True).over(in_order))
    return both.where(F.col("_seen").isNotNull() & images_differ("_stored", "_seen", untracked)).select(
        *keys, VERSION, changed_columns("_stored", "_seen", untracked).alias("columns")
    )
