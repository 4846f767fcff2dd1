"""Typed loads and landing extract attempts."""

from __future__ import annotations

import tempfile
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tidemark.sources import storage
from tidemark.sources.tables import CHANGE_LOG_SCHEMA, load_typed


def test_typed_load_rejects_a_disagreeing_file(spark):
    folder = tempfile.mkdtemp(prefix="tidemark-typed-")
    spark.range(3).select(F.col("id").cast("int").alias("emp_id")).write.parquet(f"{folder}/a")
    with pytest.raises(ValueError):
        load_typed(spark, f"{folder}/a", T.StructType([T.StructField("emp_id", T.LongType())]))


def test_typed_load_accepts_the_change_log(spark, sf001):
    df = load_typed(spark, f"{sf001}/employee_changes.parquet", CHANGE_LOG_SCHEMA)
    assert df.schema == CHANGE_LOG_SCHEMA


def test_only_intermediate_tables_of_this_process_are_removed(spark, monkeypatch):
    monkeypatch.setattr(storage, "_intermediate", set())
    ours, other = storage.intermediate_folder(spark), f"{storage.checkpoint_root(spark)}/stored-elsewhere"
    for path in (ours, other):
        spark.range(3).write.mode("overwrite").parquet(path)
    storage.remove_intermediate(spark)
    assert not storage.exists(spark, ours) and storage.exists(spark, other)
