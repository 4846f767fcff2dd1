"""Structured Streaming jobs over a landed change log.

The change log lands as Parquet files in a folder; each job reads it with
``readStream`` under a declared schema and keeps its output exact whatever
order rows arrive in and however often they are delivered:

* :func:`publish` forwards each change once to an append-only sink
  partitioned by version (downstream readers can follow it as a stream).
* :func:`ingest_feed` maintains a clean feed table partitioned by version:
  late rows land in their own version's partition, and each change keeps its
  earliest landing time.
* :func:`maintain_current_state` upserts each micro-batch into a current
  table so that a late, older change never overwrites newer state.
* :func:`maintain_history` keeps an SCD Type 2 history, re-closing versions
  when a late row lands between them.
* :func:`running_totals` keeps per-group running net counts and sums in
  Spark's state store, one row for each group.
* :func:`hourly_counts` counts changes per hour of commit time with a
  lateness limit, dropping rows that land too late.

The feed, the current table, the history and the log behind it are only ever
added to (:class:`~tidemark.streaming.deltas.DeltaTable`), so a micro-batch
that is stopped at any point and repeated neither loses nor doubles rows, and
a small one writes little.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.compare import row_struct
from tidemark.operators.changes import CHANGE_TYPE, DELETE, INGESTED, INSERT, POST, PRE, TIMESTAMP, VERSION
from tidemark.operators.history import CURRENT, END, START, build_history
from tidemark.sources import storage
from tidemark.spec import TableSpec
from tidemark.streaming.deltas import DeltaTable

BUCKET = "_bucket"
BUILT = "_built"


def read_landed(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None = None,
                files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files landing in ``folder`` (optionally only
    those whose name matches ``file_glob``), under a declared schema."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(folder)


def _start(stream_writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    trigger = trigger or {"availableNow": True}
    return stream_writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def key_bucket(keys: Sequence[str], buckets: int):
    """A stable bucket number for the key, used to partition upserted tables."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def _exists(spark: SparkSession, path: str) -> bool:
    return storage.exists(spark, path)


def _without_copies(batch: DataFrame) -> DataFrame:
    """Collapse redeliveries inside one micro-batch, keeping the earliest landing."""
    if INGESTED not in batch.columns:
        return batch.dropDuplicates()
    others = [c for c in batch.columns if c != INGESTED]
    return batch.groupBy(*others).agg(F.min(INGESTED).alias(INGESTED)).select(*batch.columns)


def _matching(rows: DataFrame, others: DataFrame, columns: Sequence[str], how: str) -> DataFrame:
    """A semi or anti join on ``columns``, in which NULLs are equal."""
    others = others.select(*[F.col(c).alias(f"_other_{c}") for c in columns])
    return rows.join(others, reduce(and_, (F.col(c).eqNullSafe(F.col(f"_other_{c}")) for c in columns)), how)


# ---- forwarding -------------------------------------------------------------

def publish(stream: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Forward every change once to ``sink``, partitioned by version.

    Landing times are dropped.  Each micro-batch collapses its own copies,
    then appends only rows not yet in the sink partitions of its versions
    (NULL-safe comparison of all columns), so redeliveries and replays of a
    micro-batch after a restart add nothing.  The sink is append-only.
    """
    spark = stream.sparkSession

    def forward(batch: DataFrame, epoch: int) -> None:
        rows = _without_copies(batch).drop(INGESTED) if INGESTED in batch.columns else batch.dropDuplicates()
        versions = [r[0] for r in rows.select(VERSION).distinct().collect()]
        if versions and _exists(spark, sink):
            have = spark.read.schema(rows.schema).parquet(sink).where(F.col(VERSION).isin(versions))
            rows = _matching(rows, have, rows.columns, "left_anti")
        rows.write.mode("append").partitionBy(VERSION).parquet(sink)

    return _start(stream.writeStream.foreachBatch(forward), checkpoint, trigger)


def _earliest_landing(rows: DataFrame) -> DataFrame:
    """Each change once, with its earliest landing time."""
    others = [c for c in rows.columns if c != INGESTED]
    return rows.groupBy(*others).agg(F.min(INGESTED).alias(INGESTED))


def feed_table(spark: SparkSession, table: str, schema: T.StructType, compact_every: int = 50) -> DeltaTable:
    """The clean feed kept by :func:`ingest_feed`, partitioned by version."""
    return DeltaTable(spark, table, schema, _earliest_landing, [VERSION], compact_every)


def ingest_feed(stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None, compact_every: int = 50) -> StreamingQuery:
    """Maintain a clean feed table partitioned by version; read it with :func:`feed_table`.

    Rows equal in all columns but the landing time count once and keep the
    earliest landing time.  A late row is added to its own version.
    """
    feed = feed_table(stream.sparkSession, table, stream.schema, compact_every)

    def add(batch: DataFrame, epoch: int) -> None:
        feed.append(_earliest_landing(batch), epoch)

    return _start(stream.writeStream.foreachBatch(add), checkpoint, trigger)


# ---- state maintained from the change log ------------------------------------

def _order_in_version():
    t = F.col(CHANGE_TYPE)
    return F.when(t == DELETE, 1).when(t == INSERT, 2).otherwise(3)


def state_table(spark: SparkSession, table: str, schema: T.StructType, keys: Sequence[str], columns: Sequence[str],
                compact_every: int = 50) -> DeltaTable:
    """The latest change of each key, kept by :func:`maintain_current_state` from
    a log with the given ``schema``; deleted keys are marked in ``_deleted``."""
    state = T.StructType([*[schema[c] for c in (*keys, *columns, VERSION)],
                          T.StructField("_order", T.IntegerType()), T.StructField("_deleted", T.BooleanType())])

    def latest(rows: DataFrame) -> DataFrame:
        last = F.max_by(row_struct([*columns, VERSION, "_order", "_deleted"]), F.struct(VERSION, "_order", row_struct(columns)))
        return rows.groupBy(*keys).agg(last.alias("_last")).select(*keys, "_last.*")

    return DeltaTable(spark, table, state, latest, (), compact_every)


def maintain_current_state(stream: DataFrame, table: str, checkpoint: str, keys: Sequence[str],
                           columns: Sequence[str], trigger: dict | None = None, compact_every: int = 50) -> StreamingQuery:
    """Keep a current table keyed by ``keys`` from a change-log stream.

    Inserts and after images set a key's row, deletes remove it, before
    images are ignored, and the change with the greatest (version, order in
    version) wins, whatever order changes arrive in.  Deleted keys keep a
    mark with their version, so a late, older insert cannot bring them back.
    Read the live rows with :func:`live_rows`.
    """
    state = state_table(stream.sparkSession, table, stream.schema, keys, columns, compact_every)
    t = F.col(CHANGE_TYPE)

    def upsert(batch: DataFrame, epoch: int) -> None:
        changes = batch.where(t != PRE).select(*keys, *columns, VERSION, _order_in_version().alias("_order"), (t == DELETE).alias("_deleted"))
        state.append(state.content(changes), epoch)

    return _start(stream.writeStream.foreachBatch(upsert), checkpoint, trigger)


def live_rows(spark: SparkSession, table: str, schema: T.StructType, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The live rows of a table kept by :func:`maintain_current_state` from a log with the given ``schema``."""
    return state_table(spark, table, schema, keys, columns).read().where(~F.col("_deleted")).select(*keys, *columns)


def history_table(spark: SparkSession, table: str, schema: T.StructType, spec: TableSpec, compact_every: int = 50) -> DeltaTable:
    """The versions of each key, kept by :func:`maintain_history` from a log with the given ``schema``.

    Each micro-batch adds the whole history of the keys it touched, and a
    key's latest one counts.  A row without ``_version`` marks the key as
    touched, since late rows can also leave a key without any version.
    """
    moment = schema[TIMESTAMP].dataType
    columns = T.StructType([*[schema[c] for c in (*spec.keys, *spec.tracked)], T.StructField(START, moment), T.StructField(END, moment),
                            T.StructField(CURRENT, T.BooleanType()), T.StructField("_version", T.BooleanType()), T.StructField(BUILT, T.LongType())])

    def latest(rows: DataFrame) -> DataFrame:
        newest = F.max(BUILT).over(Window.partitionBy(*spec.keys))
        return rows.withColumn("_newest", newest).where(F.col(BUILT) == F.col("_newest")).drop("_newest")

    return DeltaTable(spark, table, columns, latest, (), compact_every)


def maintain_history(stream: DataFrame, root: str, checkpoint: str, spec: TableSpec, buckets: int = 64,
                     trigger: dict | None = None, compact_every: int = 50) -> StreamingQuery:
    """Keep an SCD Type 2 history from a change-log stream; read it with :func:`history_rows`.

    Each micro-batch adds its changes to a log partitioned by key bucket,
    then builds the history of the keys it touched from all their changes
    (:func:`tidemark.operators.history.build_history`) and adds it to the
    table.  A late row that lands between two versions therefore re-closes
    them, and the history always equals a rebuild from the full log.
    ``root/log`` holds the log, ``root/history`` the history.
    """
    spark = stream.sparkSession
    keys = list(spec.keys)
    bucketed = T.StructType([*stream.schema.fields, T.StructField(BUCKET, T.IntegerType())])
    log = DeltaTable(spark, f"{root}/log", bucketed, _earliest_landing, [BUCKET], compact_every)
    history = history_table(spark, f"{root}/history", stream.schema, spec, compact_every)

    def apply(batch: DataFrame, epoch: int) -> None:
        rows = batch.withColumn(BUCKET, key_bucket(keys, buckets))
        touched = [r[0] for r in rows.select(BUCKET).distinct().collect()]
        log.append(_earliest_landing(rows), epoch)
        changed = _matching(log.read().where(F.col(BUCKET).isin(touched)), batch, keys, "left_semi")
        versions = build_history(changed, spec).withColumn("_version", F.lit(True))
        marks = batch.select(*keys).distinct()
        history.append(versions.unionByName(marks, allowMissingColumns=True).withColumn(BUILT, F.lit(epoch).cast("long")), epoch)

    return _start(stream.writeStream.foreachBatch(apply), checkpoint, trigger)


def history_rows(spark: SparkSession, root: str, schema: T.StructType, spec: TableSpec) -> DataFrame:
    """The history kept by :func:`maintain_history` from a log with the given ``schema``."""
    rows = history_table(spark, f"{root}/history", schema, spec).read().where("_version")
    return rows.select(*spec.keys, *spec.tracked, START, END, CURRENT)


def running_totals(changes: DataFrame, sink: str, checkpoint: str, by: Sequence[str], value: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Running net change per group, kept in Spark's state store.

    ``changes`` is a stream that holds each change once, such as one over the
    sink of :func:`publish`.  The state is then one row for each group, however
    long the stream runs and however late a change is delivered again.
    Inserts and after images weigh +1, deletes and before images -1; per group
    ``net_employees`` sums the weights and ``net_<value>`` the weighted values
    (0 when there are none).  The totals are written after every micro-batch.
    """
    t = F.col(CHANGE_TYPE)
    weight = F.when(t.isin(INSERT, POST), 1).when(t.isin(DELETE, PRE), -1).otherwise(0)
    totals = changes.groupBy(*by).agg(
        F.sum(weight).cast("bigint").alias("net_employees"),
        F.coalesce(F.sum(F.when(F.col(value).isNotNull(), weight * F.col(value).cast("bigint"))), F.lit(0))
        .cast("bigint").alias(f"net_{value}"),
    )

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    return _start(totals.writeStream.outputMode("complete").foreachBatch(write), checkpoint, trigger)


def hourly_counts(stream: DataFrame, sink: str, checkpoint: str, lateness: str = "6 hours",
                  trigger: dict | None = None) -> StreamingQuery:
    """Changes per hour of commit time, as a monitoring stream.

    A row that landed more than ``lateness`` after its commit is dropped,
    also when a backlog of many days is read in one micro-batch.  The
    watermark trails the greatest commit time seen by as much, so state is
    kept for the last hours only, and files that are read in the order of
    their landing lose no other rows.  Rows without a landing time count as
    punctual.  Each micro-batch writes the windows it updated into its own
    epoch partition; :func:`latest_counts` reads the newest count of each
    window.
    """
    t = F.col(CHANGE_TYPE)
    late = F.col(INGESTED) > F.col(TIMESTAMP) + F.expr(f"INTERVAL {lateness}")
    # Watermarks need a zoned timestamp; commit times carry no zone, so they
    # are read as session-zone times and converted back on output.
    counts = (
        stream.where(~F.coalesce(late, F.lit(False)))
        .withColumn("_event_time", F.col(TIMESTAMP).cast("timestamp"))
        .withWatermark("_event_time", lateness)
        .groupBy(F.window("_event_time", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.count_if(t == INSERT).alias("inserts"),
            F.count_if(t == DELETE).alias("deletes"),
            F.count_if(t == POST).alias("updates"),
        )
        .select(
            F.col("w.start").cast("timestamp_ntz").alias("hour_start"),
            F.col("w.end").cast("timestamp_ntz").alias("hour_end"),
            "changes", "inserts", "deletes", "updates",
        )
    )

    def write(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("epoch", F.lit(epoch).cast("bigint")).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(sink)

    return _start(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger)


def latest_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The newest count of each hour written by :func:`hourly_counts`."""
    df = spark.read.parquet(sink)
    payload = F.struct("hour_end", "changes", "inserts", "deletes", "updates")
    return df.groupBy("hour_start").agg(F.max_by(payload, F.col("epoch")).alias("_p")).select("hour_start", "_p.*")
