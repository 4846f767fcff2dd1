"""A table that micro-batches only ever add to.

Each micro-batch writes its rows to a folder of its own, named after its
number, so a small one costs little however large the table is.  Reading
reduces all rows to the table's content.  Now and then the content is written
to a new folder, from which later reads start.

Nothing is written where anything is read.  A micro-batch that was stopped
and is repeated replaces its own folder, and a new content folder counts once
a small record names it, so no row is lost or counted twice.  Folders that
are no longer read stay, since a reader may still be at work on them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources import storage

EPOCH = "_epoch"


class DeltaTable:
    """The table stored in ``root``.

    ``content`` turns all rows ever added into the table's rows, with the same
    columns.  It must not matter to it if rows are repeated, in which order
    they come, or if some were reduced before.  Files are partitioned by
    ``partition_by``.  After ``compact_every`` micro-batches the content is
    written anew.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, content: Callable[[DataFrame], DataFrame],
                 partition_by: Sequence[str] = (), compact_every: int = 50):
        self.spark, self.root, self.schema, self.content = spark, root, schema, content
        self.partition_by, self.compact_every = list(partition_by), compact_every

    def _compacted(self) -> int:
        """The last micro-batch whose rows are in the latest content folder, or -1."""
        return max((int(n.removesuffix(".json")) for n in storage.list_names(self.spark, f"{self.root}/_compacted")
                    if n.endswith(".json")), default=-1)

    def _write(self, rows: DataFrame, path: str) -> None:
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").partitionBy(*self.partition_by).parquet(path)

    def append(self, rows: DataFrame, epoch: int) -> None:
        """Add the rows of micro-batch ``epoch``."""
        self._write(rows, f"{self.root}/added/{EPOCH}={epoch}")
        if epoch - self._compacted() >= self.compact_every:
            self._write(self.read(), f"{self.root}/content/{epoch}")
            storage.write_json(self.spark, f"{self.root}/_compacted/{epoch}.json", {"through": epoch})

    def read(self) -> DataFrame:
        """The table's content."""
        through = self._compacted()
        if not storage.exists(self.spark, f"{self.root}/added"):
            return self.spark.createDataFrame([], self.schema)
        columns = self.schema.fieldNames()
        with_epoch = T.StructType([*self.schema.fields, T.StructField(EPOCH, T.LongType())])
        rows = self.spark.read.schema(with_epoch).parquet(f"{self.root}/added").where(F.col(EPOCH) > through).select(*columns)
        if through >= 0:
            rows = self.spark.read.schema(self.schema).parquet(f"{self.root}/content/{through}").select(*columns).unionByName(rows)
        return self.content(rows).select(*columns)
