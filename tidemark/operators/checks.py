"""Consistency checks for change logs and history tables.

Each check returns one row per problem found, so an empty result means the
input passed.  They run before data is migrated or applied, to find rows a
later step would silently mishandle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.compare import epoch_micros, images_differ, row_struct
from tidemark.operators.changes import CHANGE_TYPE, DELETE, INSERT, POST, PRE, VERSION
from tidemark.operators.history import CURRENT, END, START
from tidemark.operators.snapshot import CONFLICT, one_row_per_key
from tidemark.spec import TableSpec


def _problems(df: DataFrame, cols: Sequence[str], checks: list[tuple[str, Column]]) -> DataFrame:
    """One row per (cols, problem) for every check whose condition holds."""
    flagged = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return df.select(*cols, F.explode(flagged).alias("problem"))


def feed_consistency(feed: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Check that a change feed tells a consistent story per key.

    Problems, one row per (key, version, problem):

    * ``conflicting_rows``: two rows of one key, version and type differ;
    * ``unpaired_preimage`` / ``unpaired_postimage``: an update image without
      its partner in the version;
    * ``insert_while_live``: an insert while the key's latest earlier row is
      an insert or postimage;
    * ``change_while_absent``: a preimage or delete while the latest earlier
      row is a delete;
    * ``preimage_mismatch``: a preimage or delete image differs (NULL equal to
      NULL) from the image of the key's latest earlier insert or postimage.

    A key's first version is only checked for pairing.  Rows are first
    collapsed to one event per (key, version); a window per key then looks
    back at earlier versions.
    """
    keys = list(keys)
    image = row_struct(columns)
    t = F.col(CHANGE_TYPE)
    kinds = {"_pre": PRE, "_post": POST, "_ins": INSERT, "_del": DELETE}
    events = feed.groupBy(*keys, VERSION).agg(
        *[F.max(F.when(t == kind, image)).alias(name) for name, kind in kinds.items()],
        *[F.min(F.when(t == kind, image)).alias(f"{name}_least") for name, kind in kinds.items()],
    )
    # Rows of one type differ exactly when their least and greatest images do.
    conflicting = reduce(or_, [~F.col(name).eqNullSafe(F.col(f"{name}_least")) for name in kinds])
    events = events.withColumn("_conflicting", conflicting).drop(*[f"{name}_least" for name in kinds])
    last_type = (
        F.when(F.col("_post").isNotNull(), F.lit(POST))
        .when(F.col("_ins").isNotNull(), F.lit(INSERT))
        .when(F.col("_del").isNotNull(), F.lit(DELETE))
        .otherwise(F.lit(PRE))
    )
    live_image = F.coalesce(F.col("_post"), F.col("_ins"))
    w = Window.partitionBy(*keys).orderBy(VERSION)
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    staged = events.select(
        "*",
        F.lag(last_type).over(w).alias("_prev_type"),
        F.last(live_image, ignorenulls=True).over(earlier).alias("_prev_image"),
    )
    first = F.col("_prev_type").isNull()
    has = {k: F.col(k).isNotNull() for k in ("_pre", "_post", "_ins", "_del")}
    prev_image = F.col("_prev_image")
    mismatch = ~first & prev_image.isNotNull() & (
        (has["_pre"] & images_differ("_pre", prev_image, columns))
        | (has["_del"] & images_differ("_del", prev_image, columns))
    )
    checks = [
        ("conflicting_rows", F.col("_conflicting")),
        ("unpaired_preimage", has["_pre"] & ~has["_post"]),
        ("unpaired_postimage", has["_post"] & ~has["_pre"]),
        ("insert_while_live", ~first & has["_ins"] & F.col("_prev_type").isin(INSERT, POST)),
        ("change_while_absent", ~first & (has["_pre"] | has["_del"]) & (F.col("_prev_type") == DELETE)),
        ("preimage_mismatch", mismatch),
    ]
    return _problems(staged, [*keys, VERSION], checks)


def history_rules(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of a history table that break a history rule.

    One row per (key, start, end, problem); identical input rows count once.
    ``null_start``, ``end_before_start``, ``flag_mismatch`` (``is_current``
    disagrees with a NULL end), ``many_open`` (the key has two or more distinct
    open rows; each is listed), ``overlap`` (another distinct row of the key
    with a non-NULL start not later than this row's start ends after it or
    not at all; rows without a start skip this test) and ``repeated`` (the row
    occurs more than once).

    The overlap test needs no pairing of rows: per key, in start order, the
    latest end among rows that start strictly earlier, plus the count of open
    or later-ending rows sharing this start, decide it.
    """
    keys = list(keys)
    counted = history.groupBy(*history.columns).agg(F.count(F.lit(1)).alias("_copies"))
    open_row = F.col(END).isNull()
    by_key = Window.partitionBy(*keys)
    ts_type = history.schema[START].dataType
    start_us = epoch_micros(F.col(START), ts_type)
    by_start = by_key.orderBy(start_us).rangeBetween(Window.unboundedPreceding, -1)
    peers = Window.partitionBy(*keys, START)
    far = F.lit(1 << 62)
    end_us = F.coalesce(epoch_micros(F.col(END), ts_type), far)
    valid_start = F.col(START).isNotNull()
    reaches = F.when(valid_start & (end_us > start_us), 1).otherwise(0)
    staged = counted.select(
        "*",
        F.count_if(open_row).over(by_key).alias("_open"),
        F.max(F.when(valid_start, end_us)).over(by_start).alias("_prior_end"),
        (F.sum(reaches).over(peers) - reaches).alias("_peer_reach"),
    )
    overlap = valid_start & (
        F.coalesce(F.col("_prior_end") > start_us, F.lit(False)) | (F.col("_peer_reach") > 0)
    )
    checks = [
        ("null_start", ~valid_start),
        ("end_before_start", F.coalesce(F.col(END) < F.col(START), F.lit(False))),
        ("flag_mismatch", (F.col(CURRENT) & ~open_row) | (~F.col(CURRENT) & open_row)),
        ("many_open", open_row & (F.col("_open") > 1)),
        ("overlap", overlap),
        ("repeated", F.col("_copies") > 1),
    ]
    return _problems(staged, [*keys, START, END], checks).distinct()


def reconcile_open_rows(history: DataFrame, snapshot: DataFrame, spec: TableSpec) -> DataFrame:
    """Compare a history's open rows with a snapshot of the source, per key.

    Open rows (NULL end) have exact repeats collapsed; the snapshot has NULL
    keys dropped, repeats collapsed and conflicting keys left out.  Problems:
    ``many_open`` (several distinct open rows; no other test), ``only_legacy``,
    ``only_extract`` and ``mismatch`` (tracked values differ, NULL equal to
    NULL, strings exact).  Keys that agree are omitted.
    """
    keys = list(spec.keys)
    tracked = list(spec.tracked)
    open_rows = history.where(F.col(END).isNull())
    l_side = one_row_per_key(open_rows, keys).select(*keys, row_struct(tracked).alias("_l"), F.col(CONFLICT).alias("_many"))
    s_clean = one_row_per_key(snapshot, keys)
    s_side = s_clean.where(~F.col(CONFLICT)).select(*keys, row_struct(tracked).alias("_s"))
    j = l_side.join(s_side, keys, "full_outer")
    problem = (
        F.when(F.coalesce(F.col("_many"), F.lit(False)), F.lit("many_open"))
        .when(F.col("_s").isNull(), F.lit("only_legacy"))
        .when(F.col("_l").isNull(), F.lit("only_extract"))
        .when(images_differ("_l", "_s", tracked, spec.null_safe), F.lit("mismatch"))
    )
    return j.select(*keys, problem.alias("problem")).where(F.col("problem").isNotNull())


def reconcile_history_with_snapshots(history: DataFrame, snapshots: DataFrame, times: DataFrame,
                                     spec: TableSpec, batch: str) -> DataFrame:
    """Check a history against the snapshots it was built from.

    ``snapshots`` holds one cleaned snapshot per ``batch`` value (keys, tracked
    columns and a ``_conflict`` flag; conflicting keys are skipped), ``times``
    one row per batch with its time ``at``.  For each batch, the history rows
    in force at its time must reproduce the snapshot.  Problems per (batch,
    key): ``missing`` (in the snapshot, no row in force), ``extra`` (a row in
    force, key not in the snapshot) and ``mismatch`` (tracked values differ).

    ``times`` has one row per batch, so it is turned into a constant array.
    Each history row is repeated for the times at which it was in force, which
    gives as many rows as the snapshots have, without a join by range.
    """
    keys = list(spec.keys)
    tracked = list(spec.tracked)
    types = {c: times.schema[c].dataType.simpleString() for c in (batch, "at")}
    moments = times.select(F.col(batch).cast("string"), F.col("at").cast("string")).collect()
    stamps = F.array(*[F.struct(F.lit(b).cast(types[batch]).alias("b"), F.lit(at).cast(types["at"]).alias("at")) for b, at in moments])
    stamps = stamps.cast(f"array<struct<b:{types[batch]},at:{types['at']}>>")
    in_force = history.select(
        *keys, row_struct(tracked).alias("_h"),
        F.explode(F.filter(stamps, lambda t: (F.col(START) <= t["at"]) & (F.col(END).isNull() | (t["at"] < F.col(END))))).alias("_t"),
    ).select(F.col("_t.b").alias(batch), *keys, "_h")
    snap = snapshots.select(batch, *keys, row_struct(tracked).alias("_s"), F.col(CONFLICT).alias("_skip"))
    j = in_force.join(snap, [batch, *keys], "full_outer")
    problem = (
        F.when(F.coalesce(F.col("_skip"), F.lit(False)), F.lit(None))
        .when(F.col("_h").isNull(), F.lit("missing"))
        .when(F.col("_s").isNull(), F.lit("extra"))
        .when(images_differ("_h", "_s", tracked, spec.null_safe), F.lit("mismatch"))
    )
    return j.select(batch, *keys, problem.alias("problem")).where(F.col("problem").isNotNull())
