"""Row-level change feeds: deriving them from snapshots and reading them.

A change feed holds row images tagged by ``_change_type``: ``insert`` (the new
row), ``delete`` (the old row) and, for an update, ``update_preimage`` (old)
and ``update_postimage`` (new).  Every row carries the ``_commit_version`` and
``_commit_timestamp`` of the batch that produced it.

A delivered change log may also carry ``_ingested_at`` (landing time) and
redeliveries: rows equal in every column but ``_ingested_at``.
:func:`deduplicate_deliveries` removes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.compare import as_text, column_differs, images_differ, row_struct
from tidemark.operators.current import ACTION, DELETE, INSERT, NEW, OLD, UPDATE, compare
from tidemark.spec import TableSpec

CHANGE_TYPE = "_change_type"
VERSION = "_commit_version"
TIMESTAMP = "_commit_timestamp"
INGESTED = "_ingested_at"
PRE, POST = "update_preimage", "update_postimage"
CHANGE_TYPES = (INSERT, DELETE, PRE, POST)
# Up to so many versions, a table with a few numbers for each (some 50 MB) is broadcast.
BROADCAST_VERSIONS = 1_000_000


def feed_from_comparison(compared: DataFrame, keys: Sequence[str], version, timestamp) -> DataFrame:
    """Turn the output of :func:`tidemark.operators.current.compare` into feed rows.

    Inserts give the new row, deletes the old row, updates both images;
    unchanged and skipped keys give nothing.  ``version`` and ``timestamp``
    may be Python values or Columns.
    """
    keys = list(keys)
    values = [f.name for f in compared.schema[OLD].dataType.fields]
    act = F.col(ACTION)

    def entry(cond: Column, kind: str, image: str) -> Column:
        return F.when(cond, F.struct(F.lit(kind).alias("t"), F.col(image).alias("i")))

    images = F.array_compact(F.array(
        entry(act == INSERT, INSERT, NEW),
        entry(act == DELETE, DELETE, OLD),
        entry(act == UPDATE, PRE, OLD),
        entry(act == UPDATE, POST, NEW),
    ))
    version_col = version if isinstance(version, Column) else F.lit(version).cast("bigint")
    ts_col = timestamp if isinstance(timestamp, Column) else F.lit(timestamp)
    exploded = compared.where(act.isin(INSERT, DELETE, UPDATE)).select(*keys, F.explode(images).alias("_e"))
    return exploded.select(
        *keys,
        *[F.col("_e.i")[c].alias(c) for c in values],
        F.col("_e.t").alias(CHANGE_TYPE),
        version_col.alias(VERSION),
        ts_col.alias(TIMESTAMP),
    )


def diff(current: DataFrame, snapshot: DataFrame, spec: TableSpec, version, timestamp) -> DataFrame:
    """Change feed of syncing ``current`` to the full ``snapshot``.

    A snapshot diffed against itself gives no rows.
    """
    feed = feed_from_comparison(compare(current, snapshot, spec), spec.keys, version, timestamp)
    return feed.select(*current.columns, CHANGE_TYPE, VERSION, TIMESTAMP)


def deduplicate_deliveries(log: DataFrame, ingested: str = INGESTED) -> DataFrame:
    """Collapse redeliveries: rows equal in every column but ``ingested`` count
    once, keeping the earliest landing time.  The result does not depend on
    the order or number of deliveries.

    A group of copies is combined map-side before the shuffle, so a change
    delivered very many times costs no more than a single one.
    """
    others = [c for c in log.columns if c != ingested]
    return log.groupBy(*others).agg(F.min(ingested).alias(ingested)).select(*log.columns)


def without_ingest_time(log: DataFrame) -> DataFrame:
    """The feed without its landing-time column."""
    return log.drop(INGESTED) if INGESTED in log.columns else log


def version_range(feed: DataFrame, lo: int, hi: int) -> DataFrame:
    """Changes of versions ``lo`` to ``hi``, both ends included.  On a feed
    stored partitioned by version this prunes to the partitions read."""
    return feed.where(F.col(VERSION).between(F.lit(lo), F.lit(hi)))


def latest_version(feed: DataFrame):
    """The greatest version present in ``feed`` (a scalar; None when empty)."""
    row = feed.agg(F.max(VERSION).alias("v")).first()
    return None if row is None else row["v"]


def latest(feed: DataFrame) -> DataFrame:
    """Changes of the latest version present.  The version is found first
    (a one-column aggregate) so the read of the changes prunes to it."""
    v = latest_version(feed)
    if v is None:
        return feed.limit(0)
    return feed.where(F.col(VERSION) == F.lit(v))


def without_preimages(feed: DataFrame) -> DataFrame:
    """Inserts, deletes and postimages; before-images dropped."""
    return feed.where(F.col(CHANGE_TYPE) != F.lit(PRE))


def by_type(feed: DataFrame, types: Sequence[str]) -> DataFrame:
    """Changes whose type is one of ``types`` (exact match)."""
    return feed.where(F.col(CHANGE_TYPE).isin(*types))


def summary(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per version present: its timestamp and the number of inserts,
    deletes, updates (postimages), rows and distinct keys."""
    keys = list(keys)
    key = F.struct(*keys) if len(keys) > 1 else F.col(keys[0])
    t = F.col(CHANGE_TYPE)
    return feed.groupBy(VERSION, TIMESTAMP).agg(
        F.count_if(t == INSERT).cast("bigint").alias("inserts"),
        F.count_if(t == DELETE).cast("bigint").alias("deletes"),
        F.count_if(t == POST).cast("bigint").alias("updates"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct(key).cast("bigint").alias("keys"),
    )


def pair_updates(feed: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Pair the before and after images of each update.

    One row per (keys, version) with at least one image: ``_pre`` and
    ``_post`` structs of ``columns`` (NULL when that image is missing) and the
    version's timestamp.  One aggregation per (key, version), no self-join.
    Should a redelivered image disagree with its first delivery, the
    greater image is taken so the pairing stays deterministic.
    """
    keys = list(keys)
    image = row_struct(columns)
    t = F.col(CHANGE_TYPE)
    return (
        feed.where(t.isin(PRE, POST))
        .groupBy(*keys, VERSION)
        .agg(
            F.max(TIMESTAMP).alias(TIMESTAMP),
            F.max(F.when(t == PRE, image)).alias("_pre"),
            F.max(F.when(t == POST, image)).alias("_post"),
        )
    )


def audit_trail(feed: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per column changed by each update: the column name and its old
    and new value as text.  Unpaired images, inserts and deletes give no
    rows.  NULL equals NULL; strings compare exactly."""
    keys = list(keys)
    types = {f.name: f.dataType for f in feed.schema.fields}
    pairs = pair_updates(feed, keys, columns).where(F.col("_pre").isNotNull() & F.col("_post").isNotNull())
    entries = F.array_compact(F.array(*[
        F.when(
            column_differs(F.col("_pre")[c], F.col("_post")[c]),
            F.struct(
                F.lit(c).alias("column_name"),
                as_text(F.col("_pre")[c], types[c]).alias("old_value"),
                as_text(F.col("_post")[c], types[c]).alias("new_value"),
            ),
        )
        for c in columns
    ]))
    return pairs.select(*keys, VERSION, F.col(TIMESTAMP).alias("changed_at"), F.explode(entries).alias("_e")).select(
        *keys, VERSION, "changed_at", "_e.column_name", "_e.old_value", "_e.new_value"
    )


def _order_in_version() -> Column:
    """Order of change types inside one version: a before-image precedes the after-image."""
    t = F.col(CHANGE_TYPE)
    return F.when(t == PRE, 0).when(t == DELETE, 1).when(t == INSERT, 2).otherwise(3)


def net_changes(feed: DataFrame, keys: Sequence[str], columns: Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """Collapse a feed to the net change per key.

    Per key in version order, the state before is absent when the first row
    is an insert and otherwise that row's image; the state after is the last
    row's image when it is an insert or postimage, otherwise absent.  Keys
    whose states differ give ``insert`` (with the after image), ``delete``
    (before image) or ``update`` (tracked values differ; after image).

    The first and last rows come from one aggregation per key (``min_by`` and
    ``max_by`` over (version, order in version, row)), so a key with many
    changes is reduced map-side.
    """
    keys = list(keys)
    image = row_struct(columns)
    order = F.struct(F.col(VERSION), _order_in_version(), image)
    rec = F.struct(F.col(CHANGE_TYPE).alias("t"), image.alias("i"))
    firsts = feed.groupBy(*keys).agg(F.min_by(rec, order).alias("_first"), F.max_by(rec, order).alias("_last"))
    before_present = F.col("_first.t") != F.lit(INSERT)
    after_present = F.col("_last.t").isin(INSERT, POST)
    change = (
        F.when(~before_present & after_present, F.lit("insert"))
        .when(before_present & ~after_present, F.lit("delete"))
        .when(before_present & after_present & images_differ("_first.i", "_last.i", tracked), F.lit("update"))
    )
    out_image = F.when(change == "delete", F.col("_first.i")).otherwise(F.col("_last.i"))
    return (
        firsts.withColumn("net_change", change)
        .where(F.col("net_change").isNotNull())
        .select(*keys, *[out_image[c].alias(c) for c in columns], "net_change")
    )


def late_rows(log: DataFrame, ingested: str = INGESTED) -> DataFrame:
    """Rows that landed after a row of a later version had already landed.

    A row (version v, landed at t) is late when some row with a greater
    version landed strictly before t; ``overtaken_by`` is the greatest version
    among rows that landed before t.  Rows with equal landing times do not
    overtake each other.  Repeats are kept.

    Only each version's first landing time matters: a version overtakes t
    exactly when its first row landed before t.  So the lookup table has one
    row per version.  A running maximum over that table gives, between
    consecutive first-landing times, the greatest version landed so far;
    each delivered row finds its interval through an equi-join on the landing
    day plus a range condition (the usual bucketed range join), so no row is
    compared with every version.
    """
    first = log.groupBy(VERSION).agg(F.min(ingested).alias("_f"))
    steps = first.groupBy("_f").agg(F.max(VERSION).alias("_v"))
    # One row per distinct first-landing time: bounded by the number of
    # versions in the log, not by its size, so ordering it in one window is cheap.
    w = Window.orderBy("_f")
    steps = steps.select(
        F.col("_f").alias("_lo"),
        F.lead("_f").over(w).alias("_hi"),
        F.max("_v").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("overtaken_by"),
    )
    last_landing, versions = log.agg(F.max(ingested), F.approx_count_distinct(VERSION)).first()
    if last_landing is None:
        return log.limit(0).withColumn("overtaken_by", F.lit(None).cast("bigint"))
    days = steps.select(
        "_lo", "_hi", "overtaken_by",
        F.explode(F.sequence(F.to_date("_lo"), F.to_date(F.coalesce(F.col("_hi"), F.lit(last_landing))))).alias("_day"),
    )
    if versions <= BROADCAST_VERSIONS:
        # The log then stays where it is, instead of being shuffled by day.
        days = F.broadcast(days)
    rows = log.withColumn("_day", F.to_date(ingested))
    matched = rows.join(days, "_day", "inner").where(
        (F.col(ingested) > F.col("_lo")) & (F.col("_hi").isNull() | (F.col(ingested) <= F.col("_hi")))
    )
    return matched.where(F.col("overtaken_by") > F.col(VERSION)).select(*log.columns, "overtaken_by")


def approx_changed_keys(log: DataFrame, keys: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """Per month of ``_commit_timestamp``: the exact number of changes after
    removing redeliveries and an estimate (HyperLogLog++, relative standard
    deviation ``rsd``) of the number of distinct keys changed."""
    keys = list(keys)
    key = F.struct(*keys) if len(keys) > 1 else F.col(keys[0])
    deduped = deduplicate_deliveries(log) if INGESTED in log.columns else log
    return deduped.groupBy(F.trunc(TIMESTAMP, "month").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct(key, rsd).cast("bigint").alias("keys"),
    )
