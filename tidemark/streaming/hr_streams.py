"""Streaming jobs over the HR change log.

The change log is a folder that Parquet files land in, or a single file.  Each
job follows it as a stream, runs until every landed file is processed, and
returns what its sink holds.  Sinks and checkpoints live under the checkpoint
folder, named after the data folder, so a later run resumes from its
checkpoint and reads only files that have landed since.  A log that is a
single file is replaced as a whole, and starts anew when it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.changes import INGESTED
from tidemark.plans.hr import EMPLOYEE, EMPLOYEE_KEYS
from tidemark.plans.sync import LAYOUT
from tidemark.sources import storage
from tidemark.sources.tables import CHANGE_LOG_SCHEMA, LOG_IMAGE_COLUMNS, table_path
from tidemark.streaming import changes as streams

LOG_FILE = "employee_changes.parquet"
PUBLISHED_SCHEMA = T.StructType([f for f in CHANGE_LOG_SCHEMA if f.name != INGESTED])


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = table_path(data_dir, "employee_changes")
    if storage.is_folder(spark, folder):
        return streams.read_landed(spark, folder, CHANGE_LOG_SCHEMA)
    return streams.read_landed(spark, data_dir, CHANGE_LOG_SCHEMA, file_glob=LOG_FILE)


def _home(spark: SparkSession, data_dir: str, name: str) -> str:
    log = table_path(data_dir, "employee_changes")
    place = storage.place_name(data_dir) if storage.is_folder(spark, log) else storage.fingerprint(spark, [log])
    return f"{storage.checkpoint_root(spark)}/tidemark/{LAYOUT}/streams/{name}-{place}"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _published(spark: SparkSession, data_dir: str) -> str:
    """The sink of published changes, brought up to date."""
    home = _home(spark, data_dir, "publish")
    _run(streams.publish(_landed(spark, data_dir), f"{home}/sink", f"{home}/_checkpoint"))
    return f"{home}/sink"


def publish_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change forwarded once to an append-only sink partitioned by version."""
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(_published(spark, data_dir)).select(*PUBLISHED_SCHEMA.fieldNames())


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean feed table: one row per change, earliest landing time kept,
    partitioned by version."""
    home = _home(spark, data_dir, "feed")
    _run(streams.ingest_feed(_landed(spark, data_dir), f"{home}/feed", f"{home}/_checkpoint"))
    return streams.feed_table(spark, f"{home}/feed", CHANGE_LOG_SCHEMA).read()


def stream_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current table maintained from the change-log stream."""
    home = _home(spark, data_dir, "current")
    columns = [c for c in LOG_IMAGE_COLUMNS if c not in EMPLOYEE_KEYS]
    _run(streams.maintain_current_state(_landed(spark, data_dir), f"{home}/table", f"{home}/_checkpoint",
                                        EMPLOYEE_KEYS, columns))
    return streams.live_rows(spark, f"{home}/table", CHANGE_LOG_SCHEMA, EMPLOYEE_KEYS, columns)


def stream_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history (SCD Type 2) maintained from the change-log stream."""
    home = _home(spark, data_dir, "history")
    _run(streams.maintain_history(_landed(spark, data_dir), home, f"{home}/_checkpoint", EMPLOYEE))
    return streams.history_rows(spark, home, CHANGE_LOG_SCHEMA, EMPLOYEE)


def stream_department_net_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running net change in headcount and salary per department, from the published changes."""
    changes = streams.read_landed(spark, _published(spark, data_dir), PUBLISHED_SCHEMA)
    home = _home(spark, data_dir, "department-net")
    _run(streams.running_totals(changes, f"{home}/totals", f"{home}/_checkpoint", ["dept_id"], "salary"))
    return spark.read.parquet(f"{home}/totals").select("dept_id", "net_employees", "net_salary")


def stream_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes per hour of commit time, without rows that landed over six hours after their commit."""
    home = _home(spark, data_dir, "hourly")
    _run(streams.hourly_counts(_landed(spark, data_dir), f"{home}/counts", f"{home}/_checkpoint"))
    return streams.latest_counts(spark, f"{home}/counts").orderBy(F.col("hour_start"))
