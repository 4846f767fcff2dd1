"""Small helpers shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.storage import intermediate_folder

# A table is only sent whole to every executor when it has at most this many
# (narrow) rows; a larger one is joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table stored as ``<name>.parquet`` (a file or a folder) in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Cuts the lineage, so that a lost executor costs its own tasks only, and keeps
    several readers from computing ``df`` again.  ``storage.remove_intermediate`` frees
    the space once the results are saved.
    """
    spark = df.sparkSession
    path = intermediate_folder(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_small_side(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for a broadcast join if it has few ``rows``; otherwise unchanged."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df
