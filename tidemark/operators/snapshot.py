"""Checking and cleaning full snapshots of a keyed source table.

A snapshot (one full read of the source) may carry NULL keys, exact repeats
and keys with several different rows.  These operators find such rows and
reduce a snapshot to one row per key.

All of them aggregate with partial (map-side) aggregation, so a key or a group
of copies holding a large share of the rows is combined before the shuffle
instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.compare import keys_not_null, row_struct

CONFLICT = "_conflict"


def one_row_per_key(df: DataFrame, keys: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """Reduce a snapshot to one row per key, flagging conflicting keys.

    Rows with a NULL key are dropped and exact repeats collapse.  A key that
    still has two or more distinct rows gets ``_conflict = true``; its other
    columns then hold one of those rows and must not be used.  ``group``
    columns (for example an attempt id) are grouped on as well, so several
    snapshots can be cleaned in one pass.

    One aggregation per (group, key): the smallest and the largest row image
    agree exactly when the key has a single distinct row.
    """
    group = list(group)
    keys = list(keys)
    values = [c for c in df.columns if c not in keys and c not in group]
    image = row_struct(values)
    agg = (
        df.where(keys_not_null(keys))
        .groupBy(*group, *keys)
        .agg(F.min(image).alias("_lo"), F.max(image).alias("_hi"))
    )
    return agg.select(
        *group,
        *keys,
        *[F.col("_lo")[c].alias(c) for c in values],
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias(CONFLICT),
    )


def usable_rows(df: DataFrame, keys: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """Rows of keys that have exactly one distinct row, in the input's column order."""
    cleaned = one_row_per_key(df, keys, group)
    return cleaned.where(~F.col(CONFLICT)).select(*df.columns)


def copies(df: DataFrame) -> DataFrame:
    """Distinct rows of ``df`` with ``_copies``, the number of times each occurs
    (NULL equal to NULL)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def key_violations(df: DataFrame, keys: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """Per group, one row per key value that is NULL or occurs in more than one row.

    ``rows`` counts the rows of the key, ``distinct_rows`` its distinct rows
    (all columns compared, NULL equal to NULL).  A key repeated only by exact
    copies has ``distinct_rows = 1``.  All NULL keys of a group form one row.
    """
    group = list(group)
    keys = list(keys)
    per_key = (
        copies(df)
        .groupBy(*group, *keys)
        .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    )
    any_null = None
    for k in keys:
        c = F.col(k).isNull()
        any_null = c if any_null is None else (any_null | c)
    return per_key.where(any_null | (F.col("rows") > 1)).select(
        *group, *keys, F.col("rows").cast("bigint"), F.col("distinct_rows").cast("bigint")
    )


def attempt_profile(df: DataFrame, keys: Sequence[str], attempt: str) -> DataFrame:
    """Per attempt: rows, NULL-key rows, distinct keys, repeated rows among rows
    with a key, and keys with two or more distinct rows."""
    keys = list(keys)
    key_null = None
    for k in keys:
        c = F.col(k).isNull()
        key_null = c if key_null is None else (key_null | c)
    per_key = (
        copies(df)
        .groupBy(attempt, *keys)
        .agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
        .withColumn("_null_key", key_null)
    )
    return per_key.groupBy(attempt).agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_null_key"), F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
        F.count_if(~F.col("_null_key")).cast("bigint").alias("distinct_keys"),
        F.coalesce(
            F.sum(F.when(~F.col("_null_key"), F.col("_rows") - F.col("_distinct"))), F.lit(0)
        ).cast("bigint").alias("repeated_rows"),
        F.count_if(~F.col("_null_key") & (F.col("_distinct") > 1)).cast("bigint").alias("conflicting_keys"),
    )


def validate_attempts(rows: DataFrame, runs: DataFrame, keys: Sequence[str], attempt: str = "extract_id") -> DataFrame:
    """Check every extract attempt before it is synced.

    One row per attempt found in ``runs`` or in ``rows``: its recorded status
    (NULL when it was never recorded), the counts of :func:`attempt_profile`
    (0 for an attempt without rows) and ``usable``, true exactly when the
    status is ``succeeded``.  ``runs`` holds one row per attempt, so the
    join's other side is as small as the number of attempts.
    """
    profile = attempt_profile(rows, keys, attempt)
    status = runs.select(attempt, "status")
    joined = status.join(profile, attempt, "full_outer")
    counts = ["rows", "null_key_rows", "distinct_keys", "repeated_rows", "conflicting_keys"]
    return joined.select(
        F.col(attempt).cast("bigint").alias(attempt),
        "status",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.coalesce(F.col("status") == F.lit("succeeded"), F.lit(False)).alias("usable"),
    )


def quarantine(rows: DataFrame, runs: DataFrame, keys: Sequence[str], attempt: str = "extract_id") -> DataFrame:
    """Split off the rows a sync must not use, with the first reason that applies.

    ``failed_extract``: the attempt's status is not ``succeeded`` or was never
    recorded; ``null_key``: a key column is NULL; ``conflicting_key``: within
    its attempt the key has two or more distinct rows.  Exact repeats of an
    otherwise good row are not rejected.  Returns the rejected rows, repeats
    kept, with a ``reason`` column.
    """
    keys = list(keys)
    status = runs.select(attempt, F.col("status").alias("_status"))
    conflicts = (
        one_row_per_key(rows, keys, [attempt])
        .where(F.col(CONFLICT))
        .select(attempt, *keys, F.lit(True).alias("_conflicting"))
    )
    key_null = None
    for k in keys:
        c = F.col(k).isNull()
        key_null = c if key_null is None else (key_null | c)
    # Rows with a NULL key never match a conflict; keeping them out of that
    # join stops them from all hashing to one task.
    with_status = rows.join(status, attempt, "left")
    keyed = with_status.where(~key_null).join(conflicts, [attempt, *keys], "left")
    unkeyed = with_status.where(key_null).withColumn("_conflicting", F.lit(None).cast("boolean"))
    tagged = keyed.unionByName(unkeyed)
    reason = (
        F.when(F.coalesce(F.col("_status") != F.lit("succeeded"), F.lit(True)), F.lit("failed_extract"))
        .when(key_null, F.lit("null_key"))
        .when(F.col("_conflicting"), F.lit("conflicting_key"))
    )
    return tagged.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*rows.columns, "reason")
