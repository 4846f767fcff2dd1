"""Bulk row edits expressed as DataFrame transformations.

Parquet tables cannot be updated in place, so an edit produces the edited
table as a new DataFrame that the caller writes to a new location.  Each edit
is a single narrow projection or filter: no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def update_where(df: DataFrame, assignments: Mapping[str, Column], predicate: Column) -> DataFrame:
    """``UPDATE df SET col = value WHERE predicate``.

    Rows where the predicate is NULL are left unchanged, as in SQL.  Values
    are cast to the column's type; an unknown column raises.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    unknown = [c for c in assignments if c not in types]
    if unknown:
        raise ValueError(f"cannot update unknown columns {unknown}")
    hit = F.coalesce(predicate, F.lit(False))
    return df.withColumns({c: F.when(hit, v.cast(types[c])).otherwise(F.col(c)) for c, v in assignments.items()})


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """``DELETE FROM df WHERE predicate``: rows where it is NULL are kept."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def insert_rows(df: DataFrame, rows: DataFrame) -> DataFrame:
    """``INSERT INTO df``: append ``rows``, matched by column name.  Columns
    that ``rows`` lacks are NULL; a column ``df`` lacks raises.  No key check."""
    extra = [c for c in rows.columns if c not in df.columns]
    if extra:
        raise ValueError(f"rows carry unknown columns {extra}")
    types = {f.name: f.dataType for f in df.schema.fields}
    aligned = rows.select(*[
        (F.col(c) if c in rows.columns else F.lit(None)).cast(types[c]).alias(c) for c in df.columns
    ])
    return df.unionByName(aligned)


def rows_frame(spark: SparkSession, like: DataFrame, values: Sequence[Mapping[str, object]]) -> DataFrame:
    """A small DataFrame of literal rows with the schema of ``like``; columns
    not given are NULL."""
    schema = like.schema
    data = [tuple(v.get(f.name) for f in schema.fields) for v in values]
    return spark.createDataFrame(data, schema)
