"""Analytics over history tables and change feeds.

* :func:`temporal_join`: attach to each fact the version in force at its time.
* :func:`group_totals` / :func:`refresh_totals` / :func:`refresh_totals_through`:
  per-group counts and sums of a current table, maintained from a change
  feed (one batch, or several in one pass) instead of recomputed.
* :func:`approx_quantiles`: approximate percentiles per group.
* :func:`salary_change_scores`: score changes of a numeric column against
  comparable changes, to flag likely data-entry errors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.changes import CHANGE_TYPE, DELETE, INSERT, POST, PRE, VERSION
from tidemark.operators.history import END, START


def temporal_join(facts: DataFrame, history: DataFrame, fact_keys: Sequence[str], history_keys: Sequence[str],
                  at: Column, columns: Sequence[str]) -> DataFrame:
    """Left-join each fact to the history version of its key in force at
    ``at``: ``start_date <= at`` and (``end_date`` NULL or ``at < end_date``).

    Facts without a version in force keep NULLs.  The join is an equi-join on
    the key with the interval as an extra condition, so Spark plans a hash
    or sort-merge join, not a nested loop; a key's versions are few.  A key
    holding a large share of the facts is split by adaptive skew-join
    handling, which replicates that key's few versions.  Versions must not
    overlap, or a fact matches more than one.
    """
    fact_keys = list(fact_keys)
    history_keys = list(history_keys)
    h = history.select(
        *[F.col(k).alias(f"_hk{i}") for i, k in enumerate(history_keys)],
        F.col(START).alias("_hs"),
        F.col(END).alias("_he"),
        *[F.col(c).alias(f"_hv_{c}") for c in columns],
    )
    f = facts.withColumn("_at", at)
    cond = None
    for i, k in enumerate(fact_keys):
        c = f[k] == h[f"_hk{i}"]
        cond = c if cond is None else (cond & c)
    cond = cond & (h["_hs"] <= f["_at"]) & (h["_he"].isNull() | (f["_at"] < h["_he"]))
    joined = f.join(h, cond, "left")
    return joined.select(*facts.columns, *[F.col(f"_hv_{c}").alias(c) for c in columns])


def group_totals(table: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Per group: ``employees`` (rows), ``<value>_total`` (sum of non-NULL
    values, NULL when there is none) and ``<value>_count`` (non-NULL values).
    NULL group values form their own group."""
    return table.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("employees"),
        F.sum(value).cast("bigint").alias(f"{value}_total"),
        F.count(value).cast("bigint").alias(f"{value}_count"),
    )


def change_weight() -> Column:
    """+1 for rows that enter a table (inserts, after images), -1 for rows
    that leave it (deletes, before images)."""
    t = F.col(CHANGE_TYPE)
    return F.when(t.isin(INSERT, POST), F.lit(1)).when(t.isin(DELETE, PRE), F.lit(-1)).otherwise(F.lit(0))


def totals_delta(changes: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Signed per-group deltas of :func:`group_totals` from a change feed."""
    w = change_weight()
    v = F.col(value).cast("bigint")
    return changes.groupBy(*by).agg(
        F.sum(w).cast("bigint").alias("employees"),
        F.sum(F.when(v.isNotNull(), w * v)).cast("bigint").alias(f"{value}_total"),
        F.sum(F.when(v.isNotNull(), w).otherwise(0)).cast("bigint").alias(f"{value}_count"),
    )


def refresh_totals(totals: DataFrame, changes: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Bring stored :func:`group_totals` up to date with one batch's changes.

    Counts and sums are additive, so the stored totals plus the signed
    deltas equal a full recomputation.  The non-NULL count keeps an all-NULL
    sum NULL, and groups that empty out disappear.  Only the changes are
    aggregated; the stored totals have one row per group.
    """
    total, count = f"{value}_total", f"{value}_count"
    both = totals.select(*by, "employees", total, count).unionByName(totals_delta(changes, by, value))
    summed = both.groupBy(*by).agg(
        F.sum("employees").cast("bigint").alias("employees"),
        F.sum(total).cast("bigint").alias(total),
        F.sum(count).cast("bigint").alias(count),
    )
    return summed.where(F.col("employees") != 0).select(
        *by, "employees", F.when(F.col(count) > 0, F.col(total)).alias(total), count
    )


def approx_quantiles(table: DataFrame, by: Sequence[str], value: str, probabilities: Sequence[float],
                     names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of ``value`` per group (Greenwald-Khanna
    sketches merged across partitions; rank error about ``1/accuracy`` of
    the group size).  Groups without a non-NULL value are left out."""
    q = F.percentile_approx(F.col(value), list(probabilities), accuracy)
    out = table.groupBy(*by).agg(F.count(value).cast("bigint").alias("employees"), q.alias("_q"))
    dtype = table.schema[value].dataType
    return out.where(F.col("employees") > 0).select(
        *by, "employees", *[F.col("_q")[i].cast(dtype).alias(n) for i, n in enumerate(names)]
    )


def salary_change_scores(history: DataFrame, keys: Sequence[str], value: str, group: str,
                         threshold: float = 3.5, least_deviation: float = 0.02) -> DataFrame:
    """Score each change of ``value`` between consecutive versions of a key.

    The change is measured as a log ratio (new / old).  Each change is
    scored by a robust z-score against the changes in the same ``group``
    (at the new version): ``0.6745 * (x - median) / MAD``, with median and
    median absolute deviation estimated by approximate percentiles per
    group.  Where most changes are alike, ``least_deviation`` stands in for
    the deviation, so that an outlier among equal raises still scores high.
    NULL groups are compared among themselves.  ``flagged`` is true when the score's magnitude exceeds
    ``threshold``, or when the value drops to or below zero, which no ratio
    describes.  Groups are small in number, so their statistics are joined
    back without a skewed shuffle of the changes.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(START)
    steps = history.select(
        *keys, START, group, F.col(value).alias("new_value"),
        F.lag(value).over(w).alias("old_value"), F.lag(END).over(w).alias("_prev_end"),
    )
    changed = steps.where(
        F.col("old_value").isNotNull() & F.col("new_value").isNotNull()
        & (F.col("old_value") != F.col("new_value")) & (F.col("_prev_end") == F.col(START))
    )
    ratio = F.when((F.col("old_value") > 0) & (F.col("new_value") > 0), F.log(F.col("new_value") / F.col("old_value")))
    changed = changed.withColumn("log_ratio", ratio)

    def with_median(rows: DataFrame, column: str, name: str) -> DataFrame:
        """``rows`` with the median of ``column`` in their group; NULL is a group, too."""
        medians = rows.groupBy(F.col(group).alias("_group")).agg(F.percentile_approx(column, 0.5, 10000).alias(name))
        return rows.join(medians, F.col(group).eqNullSafe(F.col("_group")), "left").drop("_group")

    deviation = F.col("log_ratio") - F.col("_med")
    dev = with_median(changed, "log_ratio", "_med").withColumn("_absdev", F.abs(deviation))
    scored = with_median(dev, "_absdev", "_mad").withColumn(
        "score", F.lit(0.6745) * deviation / F.greatest(F.col("_mad"), F.lit(least_deviation))
    )
    flagged = F.coalesce(F.abs(F.col("score")) > threshold, F.lit(False)) | F.col("log_ratio").isNull()
    return scored.select(
        *keys, F.col(START).alias("changed_at"), group, "old_value", "new_value",
        F.round(F.exp("log_ratio") - 1, 6).alias("pct_change"), F.round("score", 4).alias("score"),
        flagged.alias("flagged"),
    )


def refresh_totals_through(totals: DataFrame, changes: DataFrame, by: Sequence[str], value: str,
                           versions: Sequence[int]) -> DataFrame:
    """:func:`refresh_totals` applied batch after batch for several batches in
    one pass.

    ``totals`` are the stored totals before the first of ``versions``;
    ``changes`` the feed rows of those versions.  Returns the totals after
    each version, with a ``version`` column: per group, the stored totals
    plus the running sum of the signed deltas of each version's feed.  A
    group's totals are carried to the versions that do not change it; groups
    that empty out disappear.  Only the changes are aggregated, and the
    per-group window holds one row per version that touches the group.
    """
    by = list(by)
    versions = sorted(int(v) for v in versions)
    total, count = f"{value}_total", f"{value}_count"
    order = F.array(*[F.lit(v).cast("bigint") for v in versions])
    delta = totals_delta(changes, [*by, VERSION], value).select(
        *by, (F.array_position(order, F.col(VERSION)) - 1).cast("int").alias("_pos"), "employees", total, count
    )
    base = totals.select(*by, F.lit(-1).alias("_pos"), "employees", F.coalesce(F.col(total), F.lit(0)).alias(total), count)
    steps = base.unionByName(delta)
    w = Window.partitionBy(*by).orderBy("_pos")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = steps.select(
        *by, "_pos",
        F.coalesce(F.lead("_pos").over(w), F.lit(len(versions))).alias("_next"),
        F.sum("employees").over(upto).alias("employees"),
        F.sum(total).over(upto).alias(total),
        F.sum(count).over(upto).alias(count),
    )
    spans = running.where(F.col("_next") > F.greatest(F.col("_pos"), F.lit(0))).select(
        *by, "employees", total, count,
        F.explode(F.sequence(F.greatest(F.col("_pos"), F.lit(0)), F.col("_next") - 1)).alias("_p"),
    )
    return spans.where(F.col("employees") != 0).select(
        F.element_at(order, F.col("_p") + 1).alias("version"),
        *by,
        F.col("employees").cast("bigint").alias("employees"),
        F.when(F.col(count) > 0, F.col(total)).cast("bigint").alias(total),
        F.col(count).cast("bigint").alias(count),
    )


def group_flows(feed: DataFrame, keys: Sequence[str], group: str) -> DataFrame:
    """Per version and group value: keys that joined and keys that left.

    An insert joins its group and a delete leaves it; an update whose group
    value changed (NULL equal to NULL) leaves the old group and joins the
    new one, while an update inside one group moves nobody.  ``net`` is
    joiners minus leavers.  One aggregation per (key, version) pairs the
    update images; the flows are then summed per (version, group).
    """
    keys = list(keys)
    t = F.col(CHANGE_TYPE)
    per_change = feed.groupBy(*keys, VERSION).agg(
        F.max(F.when(t == INSERT, F.struct(F.col(group).alias("g")))).alias("_ins"),
        F.max(F.when(t == DELETE, F.struct(F.col(group).alias("g")))).alias("_del"),
        F.max(F.when(t == PRE, F.struct(F.col(group).alias("g")))).alias("_pre"),
        F.max(F.when(t == POST, F.struct(F.col(group).alias("g")))).alias("_post"),
    )
    moved = F.col("_pre").isNotNull() & F.col("_post").isNotNull() & ~F.col("_pre.g").eqNullSafe(F.col("_post.g"))
    moves = F.array_compact(F.array(
        F.when(F.col("_ins").isNotNull(), F.struct(F.col("_ins.g").alias("g"), F.lit(1).alias("d"))),
        F.when(F.col("_del").isNotNull(), F.struct(F.col("_del.g").alias("g"), F.lit(-1).alias("d"))),
        F.when(moved, F.struct(F.col("_post.g").alias("g"), F.lit(1).alias("d"))),
        F.when(moved, F.struct(F.col("_pre.g").alias("g"), F.lit(-1).alias("d"))),
    ))
    flows = per_change.select(VERSION, F.explode(moves).alias("_m")).select(VERSION, F.col("_m.g").alias(group), F.col("_m.d").alias("d"))
    return flows.groupBy(VERSION, group).agg(
        F.count_if(F.col("d") > 0).cast("bigint").alias("joiners"),
        F.count_if(F.col("d") < 0).cast("bigint").alias("leavers"),
        F.sum("d").cast("bigint").alias("net"),
    )
