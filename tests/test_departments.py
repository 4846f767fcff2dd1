"""Histories of employees and departments combined, against reference SQL and worked by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of
from tidemark.operators.changes import deduplicate_deliveries
from tidemark.operators.history import build_history
from tidemark.plans import hr

VERSION = "dept_id long, parent_dept_id long, start_date timestamp_ntz, end_date timestamp_ntz"


def day(n: int) -> datetime:
    return datetime(2024, 1, n)


def test_history_as_known_equals_a_rebuild_of_every_day(spark, sf001):
    # One department's employees keep the number of rebuilds small.
    log = hr.change_log(spark, sf001).where("emp_id % 7 = 3").cache()
    known = hr.bitemporal.history_as_known(deduplicate_deliveries(log), hr.EMPLOYEE).cache()
    days = sorted(r[0] for r in log.select(F.to_date("_ingested_at")).distinct().collect())
    for d in (days[0], days[len(days) // 3], days[len(days) // 2], days[-2], days[-1]):
        then = log.where(F.to_date("_ingested_at") <= F.lit(d))
        held = known.where((F.col("known_from") <= F.lit(d)) & (F.col("known_to").isNull() | (F.lit(d) < F.col("known_to"))))
        assert rows_of(held.drop("known_from", "known_to")) == rows_of(build_history(hr.feedops.without_ingest_time(deduplicate_deliveries(then)), hr.EMPLOYEE))


def test_a_late_change_splits_what_was_known(spark):
    rows = [
        (1, "a", "insert", 1, day(1), day(1)), (1, "c", "update_postimage", 3, day(3), day(3)),
        (1, "b", "update_postimage", 2, day(2), day(6)),  # landed late, without its before image
    ]
    log = spark.createDataFrame(rows, "id long, name string, _change_type string, _commit_version long, _commit_timestamp timestamp_ntz, _ingested_at timestamp_ntz")
    found = hr.bitemporal.history_as_known(log, hr.TableSpec(["id"], ["name"])).select("name", "start_date", "end_date", "known_from", "known_to")
    assert {tuple(r) for r in found.collect()} == {
        ("a", day(1), None, date(2024, 1, 1), date(2024, 1, 3)), ("a", day(1), day(3), date(2024, 1, 3), date(2024, 1, 6)),
        ("a", day(1), day(2), date(2024, 1, 6), None), ("b", day(2), day(3), date(2024, 1, 6), None), ("c", day(3), None, date(2024, 1, 3), None),
    }
