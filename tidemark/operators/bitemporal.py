"""Histories with two time axes: what was valid when, and on which days it was known."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.changes import INGESTED
from tidemark.operators.history import build_history, history_columns
from tidemark.spec import TableSpec


def history_as_known(log: DataFrame, spec: TableSpec) -> DataFrame:
    """The history rebuilt for every day from the changes that had landed by its end.

    ``log`` is a clean change log with the time at which each change first landed.  One row per history row and unbroken
    run of days on which it was known: the history columns, ``known_from`` and ``known_to`` (the day after the
    run, NULL while it lasts).

    A key's history only changes on days on which changes of that key land, so it is rebuilt for those days
    only; a key's changes are few, since it changes at most once per version.
    """
    keys = list(spec.keys)
    landed = log.withColumn("_day", F.to_date(INGESTED))
    by_day = Window.partitionBy(*keys).orderBy("_known")
    days = landed.select(*keys, F.col("_day").alias("_known")).distinct().select(
        *keys, "_known", F.row_number().over(by_day).alias("_number"), F.lead("_known").over(by_day).alias("_next")
    )
    known = landed.join(days.select(*keys, "_known"), keys).where(F.col("_day") <= F.col("_known")).drop("_day", INGESTED)
    daily = build_history(known, TableSpec([*keys, "_known"], spec.tracked, spec.null_safe)).join(days, [*keys, "_known"])
    columns = history_columns(spec)
    run = F.col("_number") - F.row_number().over(Window.partitionBy(*columns).orderBy("_number"))
    return daily.withColumn("_run", run).groupBy(*columns, "_run").agg(
        F.min("_known").alias("known_from"), F.max_by("_next", "_number").alias("known_to")
    ).drop("_run")
