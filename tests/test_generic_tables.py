"""The operators on tables other than the HR ones: composite keys, decimals,
arrays, NaN and signed zeros, and a map column that cannot be compared."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from tidemark import TableSpec
from tidemark.operators import changes, current, history

SCHEMA = "region string, shop int, price decimal(12,2), tags array<string>, ratio double, note string"
SPEC = TableSpec(["region", "shop"], ["price", "tags", "ratio"])
T1, T2 = datetime(2024, 1, 1), datetime(2024, 2, 1)


def test_composite_keys_and_rich_types(spark):
    before = spark.createDataFrame([
        ("north", 1, Decimal("10.00"), ["a", "b"], float("nan"), "x"),
        ("north", 2, Decimal("5.50"), ["a"], 0.0, "x"),
        ("south", 1, Decimal("1.00"), None, 1.5, "x"),
        ("south", 2, Decimal("7.00"), ["z"], 2.0, "x"),
    ], SCHEMA)
    after = spark.createDataFrame([
        ("north", 1, Decimal("10.00"), ["a", "b"], float("nan"), "y"),   # NaN equals NaN: no change
        ("north", 2, Decimal("5.50"), ["a"], -0.0, "x"),                 # -0.0 equals 0.0: no change
        ("south", 1, Decimal("1.00"), [], 1.5, "x"),                      # NULL array to empty array
        ("east", 1, Decimal("3.00"), ["n"], 0.5, "x"),
    ], SCHEMA)
    feed = changes.diff(before, after, SPEC, 2, T2)
    got = sorted((r.region, r.shop, r._change_type) for r in feed.collect())
    assert got == [
        ("east", 1, "insert"),
        ("south", 1, "update_postimage"),
        ("south", 1, "update_preimage"),
        ("south", 2, "delete"),
    ]
    merged = {(r.region, r.shop): r.note for r in current.merge_current(before, after, SPEC).collect()}
    assert merged == {("north", 1): "x", ("north", 2): "x", ("south", 1): "x", ("east", 1): "x"}
    built = history.build_history(
        changes.diff(before.limit(0), before, SPEC, 1, T1).unionByName(feed), SPEC
    )
    assert built.count() == 6
    assert built.where("is_current").count() == 4


def test_map_columns_are_rejected(spark):
    df = spark.createDataFrame([("a", {"k": 1})], "id string, attrs map<string,int>")
    with pytest.raises(ValueError):
        current.compare(df, df, TableSpec(["id"], ["attrs"]))
