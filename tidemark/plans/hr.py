"""Jobs over the HR source: monthly full extracts of ``employee`` (2024), its
change log (from 2025), timesheets and the retired system's history.

Every job is a function of ``(spark, data_dir)`` that reads the tables stored
under ``data_dir`` and returns a DataFrame.  Jobs that maintain stored tables
(the sync, the cutover) keep them under the session's checkpoint folder,
named after a fingerprint of their inputs, and resume from what is already
recorded there.
"""

from __future__ import annotations

from functools import reduce
from operator import xor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.compare import changed_columns, keys_not_null
from tidemark.operators import analytics, bitemporal, edits
from tidemark.operators import changes as feedops
from tidemark.operators import current as scd1
from tidemark.operators import history as scd2
from tidemark.operators import snapshot as snap
from tidemark.operators.analytics import approx_quantiles, refresh_totals_through, salary_change_scores
from tidemark.operators.checks import (
    feed_consistency,
    history_rules,
    reconcile_history_with_snapshots,
    reconcile_open_rows,
)
from tidemark.operators.replay import replay_snapshots
from tidemark.plans.sync import LAYOUT, SnapshotSync, timestamp_literal
from tidemark.sources import storage
from tidemark.sources.jdbc import read_partitioned
from tidemark.sources.tables import (
    CHANGE_LOG_SCHEMA,
    EXTRACT_SCHEMA,
    EMPLOYEE_COLUMNS,
    EMPLOYEE_KEYS,
    EMPLOYEE_SCHEMA,
    EMPLOYEE_TRACKED,
    LOG_IMAGE_COLUMNS,
    load_typed,
    read_declared,
    scan,
    table_path,
)
from tidemark.spec import TableSpec

EMPLOYEE = TableSpec(EMPLOYEE_KEYS, EMPLOYEE_TRACKED)
EMPLOYEE_SQL_NULLS = TableSpec(EMPLOYEE_KEYS, EMPLOYEE_TRACKED, null_safe=False)
ATTEMPT = "extract_id"
SUCCEEDED = "succeeded"
SOURCE_TABLE = "hr.employee"

# The two consecutive extracts compared by the two-snapshot jobs, and the
# single extract used to seed a first load.
PREVIOUS_EXTRACT, NEXT_EXTRACT, FIRST_EXTRACT = 12, 13, 1


# ---- inputs ---------------------------------------------------------------

def extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row of every extract attempt."""
    return scan(spark, data_dir, "employee_extracts")


def extract_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per extract attempt with its status."""
    return scan(spark, data_dir, "extract_runs")


def extract_rows(spark: SparkSession, data_dir: str, extract_id: int) -> DataFrame:
    """Every row of one extract attempt as stored: the eleven source columns."""
    return extracts(spark, data_dir).where(F.col(ATTEMPT) == extract_id).select(*EMPLOYEE_COLUMNS)


def change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log as delivered (redeliveries included)."""
    return scan(spark, data_dir, "employee_changes")


def clean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log with redeliveries collapsed (earliest landing kept)."""
    return feedops.deduplicate_deliveries(change_log(spark, data_dir))


def log_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean change log without the landing time."""
    return feedops.without_ingest_time(clean_log(spark, data_dir))


def clean_extract(spark: SparkSession, data_dir: str, extract_id: int) -> DataFrame:
    """One extract with NULL keys dropped, repeats collapsed and conflicting
    keys left out."""
    return snap.usable_rows(extract_rows(spark, data_dir, extract_id), EMPLOYEE_KEYS)


def extract_pair(spark: SparkSession, data_dir: str, spec: TableSpec = EMPLOYEE) -> DataFrame:
    """The two consecutive extracts compared by key; a key with several
    distinct rows in either one is left out."""
    rows = extracts(spark, data_dir).select(ATTEMPT, *EMPLOYEE_COLUMNS)
    return scd1.compare_within(rows, spec, ATTEMPT, PREVIOUS_EXTRACT, NEXT_EXTRACT)


def extract_time(spark: SparkSession, data_dir: str, extract_id: int):
    """The batch time of an extract attempt: when it started."""
    row = extracts(spark, data_dir).where(F.col(ATTEMPT) == extract_id).agg(F.min("extracted_at").alias("t")).first()
    return row["t"]


# ---- extract checks -------------------------------------------------------

def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract attempt, NULL keys and keys carried by more than one row."""
    rows = extracts(spark, data_dir).select(ATTEMPT, *EMPLOYEE_COLUMNS)
    return snap.key_violations(rows, EMPLOYEE_KEYS, [ATTEMPT])


def extract_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status, counts, NULL keys, repeats and conflicting keys per attempt."""
    rows = extracts(spark, data_dir).select(ATTEMPT, *EMPLOYEE_COLUMNS)
    return snap.validate_attempts(rows, extract_runs(spark, data_dir), EMPLOYEE_KEYS, ATTEMPT)


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows a sync must not use, with the reason, set aside in a table of their own."""
    rows = snap.quarantine(extracts(spark, data_dir), extract_runs(spark, data_dir), EMPLOYEE_KEYS, ATTEMPT)
    files = storage.fingerprint(spark, [table_path(data_dir, "employee_extracts"), table_path(data_dir, "extract_runs")])
    return create_table(spark, f"{storage.checkpoint_root(spark)}/tidemark/{LAYOUT}/quarantine-{files}", rows)


# ---- two snapshots (SCD Type 1) -------------------------------------------

def _target(spark: SparkSession, data_dir: str, name: str) -> str:
    """A target folder tied to the input files."""
    inputs = [table_path(data_dir, "employee_extracts")]
    return f"{storage.checkpoint_root(spark)}/tidemark/{LAYOUT}/{name}-{storage.fingerprint(spark, inputs)}"


def create_table(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Create a table at ``path`` from ``rows`` when no table exists there yet
    (a finished write leaves a ``_SUCCESS`` marker), and return the table as
    stored.  An existing table is left as it is."""
    if not storage.exists(spark, f"{path}/_SUCCESS"):
        rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def scd1_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current table created from the first extract, with the source's
    schema, when no target exists yet."""
    cleaned = snap.one_row_per_key(extract_rows(spark, data_dir, FIRST_EXTRACT), EMPLOYEE_KEYS)
    rows = scd1.initial_current(cleaned, EMPLOYEE).select(*EMPLOYEE_COLUMNS)
    return create_table(spark, _target(spark, data_dir, "scd1-initial-load"), rows)


def scd1_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract 12 as the current table synced to extract 13: new keys inserted, changed rows
    overwritten, unchanged rows kept as stored, missing keys deleted."""
    return scd1.merged(extract_pair(spark, data_dir), EMPLOYEE_KEYS)


def scd1_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of extract 13 that overwrite a stored row of extract 12 because a tracked column changed."""
    return scd1.rows_with(extract_pair(spark, data_dir), EMPLOYEE_KEYS, scd1.UPDATE)


def scd1_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of extract 13 whose keys extract 12 lacks."""
    return scd1.rows_with(extract_pair(spark, data_dir), EMPLOYEE_KEYS, scd1.INSERT)


def scd1_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of extract 12 whose keys extract 13 lacks; a sync deletes them."""
    return scd1.rows_with(extract_pair(spark, data_dir), EMPLOYEE_KEYS, scd1.DELETE)


def _changed(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Keys of the two-extract comparison whose tracked values changed, with the changed columns."""
    c = extract_pair(spark, data_dir, spec).where(F.col(scd1.ACTION) == scd1.UPDATE)
    return c.select(*EMPLOYEE_KEYS, changed_columns(scd1.OLD, scd1.NEW, spec.tracked, spec.null_safe).alias("changed"))


def changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose tracked values changed between two extracts (NULL-safe)."""
    return _changed(spark, data_dir, EMPLOYEE)


def changed_rows_sql_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose tracked values changed under plain SQL comparison."""
    return _changed(spark, data_dir, EMPLOYEE_SQL_NULLS)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change feed of syncing extract 12 to extract 13."""
    at = extract_time(spark, data_dir, NEXT_EXTRACT)
    return feedops.feed_from_comparison(extract_pair(spark, data_dir), EMPLOYEE_KEYS, NEXT_EXTRACT, timestamp_literal(at))


# ---- bulk edits -----------------------------------------------------------

def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move every row of department 2070 to department 2080."""
    rows = extract_rows(spark, data_dir, NEXT_EXTRACT)
    return edits.update_where(rows, {"dept_id": F.lit(2080)}, F.col("dept_id") == 2070)


def delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete rows with a salary below 40000; NULL salaries stay."""
    return edits.delete_where(extract_rows(spark, data_dir, NEXT_EXTRACT), F.col("salary") < 40000)


# ---- change log -----------------------------------------------------------

def typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log loaded under its declared schema; a disagreeing file fails."""
    return load_typed(spark, table_path(data_dir, "employee_changes"), CHANGE_LOG_SCHEMA)


def feed_version_range(spark: SparkSession, data_dir: str, lo: int = 40, hi: int = 49) -> DataFrame:
    """Changes of versions ``lo`` to ``hi`` (both included) of the clean change log."""
    return feedops.version_range(log_feed(spark, data_dir), lo, hi)


def feed_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of the latest version present in the clean change log."""
    return feedops.latest(log_feed(spark, data_dir))


def feed_without_preimages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean change log without before-images."""
    return feedops.without_preimages(log_feed(spark, data_dir))


def feed_by_type(spark: SparkSession, data_dir: str, types=("insert", "delete")) -> DataFrame:
    """Changes of the given types from the clean change log."""
    return feedops.by_type(log_feed(spark, data_dir), types)


def change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per version: inserts, deletes, updates, rows and distinct keys."""
    return feedops.summary(clean_log(spark, data_dir), EMPLOYEE_KEYS)


def audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per column changed by each update in the change log, with old and new value as text."""
    columns = [c for c in LOG_IMAGE_COLUMNS if c not in EMPLOYEE_KEYS]
    return feedops.audit_trail(clean_log(spark, data_dir), EMPLOYEE_KEYS, columns)


def net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The net effect of the whole change log per key: insert, delete or update."""
    columns = [c for c in LOG_IMAGE_COLUMNS if c not in EMPLOYEE_KEYS]
    return feedops.net_changes(clean_log(spark, data_dir), EMPLOYEE_KEYS, columns, EMPLOYEE_TRACKED)


def late_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows that landed after a row of a later version, with the version that overtook them."""
    late = feedops.late_rows(change_log(spark, data_dir))
    return late.select("emp_id", "_change_type", "_commit_version", "_ingested_at", "overtaken_by")


def approx_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: exact change count and an estimate of the distinct employees changed."""
    return feedops.approx_changed_keys(change_log(spark, data_dir), EMPLOYEE_KEYS)


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean feed table as a batch job: one row per change, earliest landing kept."""
    return clean_log(spark, data_dir)


def scd2_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full history built from the whole change log in version order."""
    return scd2.build_history(clean_log(spark, data_dir), EMPLOYEE)


# ---- one version applied to a history (SCD Type 2) -------------------------

def seed_history(spark: SparkSession, data_dir: str, extract_id: int = NEXT_EXTRACT) -> DataFrame:
    """One open history row per clean key of an extract, opened at its time."""
    at = extract_time(spark, data_dir, extract_id)
    return scd2.initial_history(clean_extract(spark, data_dir, extract_id), EMPLOYEE, timestamp_literal(at))


def busiest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of the version with the most rows (the lowest such version on ties)."""
    log = log_feed(spark, data_dir)
    counts = log.groupBy(feedops.VERSION).count()
    top = counts.orderBy(F.col("count").desc(), F.col(feedops.VERSION).asc()).first()
    return log.where(F.col(feedops.VERSION) == top[feedops.VERSION])


def scd2_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history table created from the first extract: keys, tracked
    columns and the three validity columns, one open version per key."""
    return create_table(spark, _target(spark, data_dir, "scd2-initial-load"), seed_history(spark, data_dir, FIRST_EXTRACT))


def scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The open rows of extract 13 after applying the busiest version of the change log."""
    return scd2.merge_history(seed_history(spark, data_dir), busiest_version(spark, data_dir), EMPLOYEE)


def scd2_close_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open rows of extract 13 that the busiest version closes by deleting their key."""
    return scd2.close_deleted(seed_history(spark, data_dir), busiest_version(spark, data_dir), EMPLOYEE)


def scd2_close_updated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open rows of extract 13 that the busiest version closes by a tracked update."""
    return scd2.close_updated(seed_history(spark, data_dir), busiest_version(spark, data_dir), EMPLOYEE)


def scd2_open_inserted(spark: SparkSession, data_dir: str) -> DataFrame:
    """New open rows for keys the busiest version inserts while they have no open row."""
    return scd2.opened_by_inserts(seed_history(spark, data_dir), busiest_version(spark, data_dir), EMPLOYEE)


def scd2_open_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """New open rows for every tracked update of the busiest version."""
    h = seed_history(spark, data_dir)
    return scd2.opened_by_updates(busiest_version(spark, data_dir), EMPLOYEE, h.schema[scd2.END].dataType)


# ---- the retired system's history -----------------------------------------

def legacy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retired system's history as stored."""
    return scan(spark, data_dir, "legacy_history")


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full scan of the retired system's history table."""
    return legacy_history(spark, data_dir)


def scd2_current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the retired system's history marks as current."""
    return scd2.current_rows(legacy_history(spark, data_dir))


def history_as_of(spark: SparkSession, data_dir: str, at: str = "2021-07-01 00:00:00") -> DataFrame:
    """The retired system's history as it stood at ``at``."""
    return scd2.as_of(legacy_history(spark, data_dir), F.lit(at).cast("timestamp_ntz"))


# ---- the sync over the extracts -------------------------------------------

def succeeded_attempts(spark: SparkSession, data_dir: str) -> list[int]:
    """Attempt numbers recorded as succeeded, in order (one row per attempt)."""
    runs = extract_runs(spark, data_dir).where(F.col("status") == SUCCEEDED).select(ATTEMPT).orderBy(ATTEMPT)
    return [r[ATTEMPT] for r in runs.collect()]


def attempt_times(spark: SparkSession, data_dir: str, attempts: list[int]) -> list[tuple[int, object]]:
    """(extract_id, batch time) of the given attempts, in order.  The batch
    time is the attempt's ``extracted_at``; an attempt that read no rows (an
    empty snapshot) takes its recorded start time.  The attempt filter
    reaches the scan, so only these attempts' rows are read."""
    if not attempts:
        return []
    landed = (
        extracts(spark, data_dir).where(F.col(ATTEMPT).isin(attempts))
        .groupBy(ATTEMPT).agg(F.min("extracted_at").alias("at")).collect()
    )
    started = extract_runs(spark, data_dir).where(F.col(ATTEMPT).isin(attempts)).select(ATTEMPT, "started_at").collect()
    times = {r[ATTEMPT]: r["started_at"] for r in started}
    times.update({r[ATTEMPT]: r["at"] for r in landed})
    unknown = [a for a in sorted(attempts) if times.get(a) is None]
    if unknown:
        raise ValueError(f"extract attempts {unknown} succeeded but have neither rows nor a start time")
    return [(a, times[a]) for a in sorted(attempts)]


def usable_attempts(spark: SparkSession, data_dir: str) -> list[tuple[int, object]]:
    """(extract_id, batch time) of every attempt recorded as succeeded, in
    attempt order."""
    return attempt_times(spark, data_dir, succeeded_attempts(spark, data_dir))


def employee_sync(spark: SparkSession, data_dir: str, on_output=None) -> SnapshotSync:
    """The sync engine for the employee extracts of a data folder, stored under
    the checkpoint folder.  New extracts continue what is stored there."""
    home = f"{storage.checkpoint_root(spark)}/tidemark/{LAYOUT}/employee-sync-{storage.place_name(data_dir)}"
    return SnapshotSync(spark, f"{home}/{_generation(spark, data_dir, home)}", EMPLOYEE, EMPLOYEE_SCHEMA, on_output=on_output)


def _landings(spark: SparkSession, data_dir: str, known: list[dict]) -> list[dict]:
    """The extracts' files, in groups that landed together, each with a digest of every attempt's rows in it.

    ``known`` has the groups found before.  Only new files are read, and groups in which a file has changed or is gone.
    """
    table = table_path(data_dir, "employee_extracts")
    files = storage.data_files(spark, table)
    kept = [g for g in known if all(files.get(f) == mark for f, mark in g["files"].items())]
    new = {f: mark for f, mark in files.items() if not any(f in g["files"] for g in kept)}
    if not new:
        return kept
    reader = spark.read.option("basePath", table) if storage.is_folder(spark, table) else spark.read
    found = reader.parquet(*new).select(ATTEMPT, F.xxhash64("*").alias("h")).groupBy(ATTEMPT).agg(
        F.count("*").alias("n"), F.bit_xor("h").alias("xor"), F.sum(F.pmod("h", F.lit(2**31))).alias("sum")
    )
    return [*kept, {"files": new, "digests": {str(r[ATTEMPT]): [r["n"], r["xor"], r["sum"]] for r in found.collect()}}]


def _digest(landings: list[dict], attempt: int) -> list[int]:
    """A digest of an attempt's rows, however they are spread over files."""
    parts = [g["digests"][str(attempt)] for g in landings if str(attempt) in g["digests"]]
    return [sum(p[0] for p in parts), reduce(xor, (p[1] for p in parts), 0), sum(p[2] for p in parts)]


def _generation(spark: SparkSession, data_dir: str, home: str) -> int:
    """Number of the stored sync that the landed extracts continue.

    Each batch builds on the one before.  So when an extract that was seen
    before has changed or is gone, a new sync starts from the first extract.
    Of the extracts' files, only new and changed ones are read for this.
    """
    inputs = [table_path(data_dir, "employee_extracts"), table_path(data_dir, "extract_runs")]
    files = storage.fingerprint(spark, inputs)
    known = storage.read_json(spark, f"{home}/_extracts.json") or {"files": None, "landings": [], "digests": {}, "generation": 0}
    if known["files"] == files:
        return known["generation"]
    landings = _landings(spark, data_dir, known["landings"])
    digests = {str(a): _digest(landings, a) for a in succeeded_attempts(spark, data_dir)}
    unchanged = all(digests.get(a) == d for a, d in known["digests"].items())
    generation = known["generation"] + (0 if unchanged else 1)
    storage.write_json(spark, f"{home}/_extracts.json", {"files": files, "landings": landings, "digests": digests, "generation": generation})
    return generation


def run_sync(spark: SparkSession, data_dir: str, through: int | None = None, engine: SnapshotSync | None = None,
             leave_out=()) -> SnapshotSync:
    """Sync every usable extract in attempt order (up to ``through``, without
    those to ``leave_out``).

    Attempts that did not succeed are never used: only attempts recorded as
    succeeded are scheduled.  Batches already recorded are skipped, so
    calling this again resumes after the last finished batch.  An extract
    that arrives after later ones were synced is put in its place.
    """
    engine = engine or employee_sync(spark, data_dir)
    engine.create_tables()
    done = {r["version"] for r in engine.batches()}
    todo = [e for e in succeeded_attempts(spark, data_dir)
            if e not in done and e not in leave_out and (through is None or e <= through)]
    if not todo:
        return engine
    pending = attempt_times(spark, data_dir, todo)
    folder = engine.root
    staged = stage_snapshots(spark, data_dir, folder, [e for e, _ in pending])
    for extract_id, at in pending:
        path = f"{folder}/snapshots/{ATTEMPT}={extract_id}"
        if storage.exists(spark, path):
            snapshot = spark.read.schema(staged.schema).parquet(path)
        else:
            # An attempt that read no rows is an empty snapshot: every key goes.
            snapshot = spark.createDataFrame([], staged.schema)
        later = [e for e in done if e > extract_id]
        if later:
            engine.insert(snapshot, extract_id, at, clean_snapshots(spark, data_dir, later).withColumnRenamed(ATTEMPT, "_batch"))
        else:
            engine.sync(snapshot, extract_id, at)
    return engine


def clean_snapshots(spark: SparkSession, data_dir: str, attempts: list[int]) -> DataFrame:
    """The given attempts' rows, one for each attempt and key, with conflicting keys marked.

    Rows are brought together by key before they are compared.  Comparing them first within each part of
    the input would sort all of it once more and shuffle every row twice, since few keys repeat.
    """
    rows = extracts(spark, data_dir).where(F.col(ATTEMPT).isin(attempts)).select(ATTEMPT, *EMPLOYEE_COLUMNS)
    keyed = rows.where(keys_not_null(EMPLOYEE_KEYS)).repartition(ATTEMPT, *EMPLOYEE_KEYS)
    return snap.one_row_per_key(keyed, EMPLOYEE_KEYS, [ATTEMPT])


def stage_snapshots(spark: SparkSession, data_dir: str, root: str, attempts: list[int]) -> DataFrame:
    """Clean the pending attempts' snapshots in one pass and store them, one
    folder per attempt, so each batch reads only its own snapshot instead of
    scanning every attempt again.  Returns the staged rows' shape."""
    cleaned = clean_snapshots(spark, data_dir, attempts)
    cleaned.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(ATTEMPT).parquet(f"{root}/snapshots")
    return cleaned.drop(ATTEMPT)


def require_usable(spark: SparkSession, data_dir: str, extract_id: int) -> None:
    """Raise unless ``extract_id`` is usable, which by :func:`extract_validation`
    means its recorded status is ``succeeded``."""
    if extract_id not in succeeded_attempts(spark, data_dir):
        raise ValueError(f"extract attempt {extract_id} is not usable for a sync")


def initial_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load: the current table built from the first usable extract."""
    first = attempt_times(spark, data_dir, succeeded_attempts(spark, data_dir))[0][0]
    require_usable(spark, data_dir, first)
    engine = run_sync(spark, data_dir, through=first)
    return engine.current(first)


def incremental_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current table after the last usable extract."""
    return run_sync(spark, data_dir).current()


def sync_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed the sync wrote, all versions."""
    return run_sync(spark, data_dir).feed()


def sync_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history (SCD Type 2) the sync maintains: closed rows of every batch plus the open rows."""
    return run_sync(spark, data_dir).history()


def untracked_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, keys kept as stored although untracked columns differ from the extract."""
    d = run_sync(spark, data_dir).drift()
    return d.select(F.col("version").alias(ATTEMPT), *EMPLOYEE_KEYS, "columns")


def employment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of continuous presence per employee, from the synced history."""
    return scd2.spells(sync_history(spark, data_dir), EMPLOYEE_KEYS)


def history_between_times(spark: SparkSession, data_dir: str, t1: str = "2024-03-15 00:00:00",
                          t2: str = "2024-10-15 00:00:00") -> DataFrame:
    """Keys whose tracked values differ between the synced history at ``t1`` and at ``t2``."""
    return scd2.between_times(
        sync_history(spark, data_dir), EMPLOYEE, F.lit(t1).cast("timestamp_ntz"), F.lit(t2).cast("timestamp_ntz")
    )


# ---- checks ---------------------------------------------------------------

def feed_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and versions where the change log breaks its own story."""
    columns = [c for c in LOG_IMAGE_COLUMNS if c not in EMPLOYEE_KEYS]
    return feed_consistency(clean_log(spark, data_dir), EMPLOYEE_KEYS, columns)


def legacy_history_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the retired system's history that break a history rule."""
    return history_rules(legacy_history(spark, data_dir), EMPLOYEE_KEYS)


def legacy_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retired system's open rows against the first extract."""
    return reconcile_open_rows(legacy_history(spark, data_dir), extract_rows(spark, data_dir, FIRST_EXTRACT), EMPLOYEE)


def history_snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The synced history as of each batch time against that batch's extract."""
    engine = run_sync(spark, data_dir)
    versions = [r["version"] for r in engine.batches()]
    cleaned = clean_snapshots(spark, data_dir, versions)
    times = spark.createDataFrame(
        [(r["version"], r["timestamp"]) for r in engine.batches()], f"{ATTEMPT} bigint, at string"
    ).select(ATTEMPT, F.col("at").cast("timestamp_ntz").alias("at"))
    return reconcile_history_with_snapshots(engine.history(), cleaned, times, EMPLOYEE, ATTEMPT)


# ---- analytics over the synced tables --------------------------------------

def temporal_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each timesheet entry with the department and salary in force on the day worked."""
    sheets = scan(spark, data_dir, "timesheets").dropDuplicates()
    facts = sheets.select("entry_id", "emp_id", "work_date", "hours", "project_code")
    return analytics.temporal_join(facts, sync_history(spark, data_dir), ["emp_id"], ["emp_id"],
              F.col("work_date").cast("timestamp_ntz"), ["dept_id", "salary"])


def hours_by_department_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours per department and month, charged to the department in force on the day."""
    joined = temporal_join(spark, data_dir)
    return joined.groupBy("dept_id", F.trunc("work_date", "month").alias("month")).agg(
        F.sum("hours").alias("hours"), F.count(F.lit(1)).cast("bigint").alias("entries")
    )


def timesheet_department_as_of_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each timesheet entry with the department in force when it was submitted and on the day worked.

    ``drifted`` tells whether the two differ, so that hours booked late, after a move, can be
    measured.  Entries without a version in force at a time have no department then.
    """
    facts = scan(spark, data_dir, "timesheets").dropDuplicates(["entry_id"]).select(
        "entry_id", "emp_id", "work_date", "submitted_at", "hours"
    )
    history = history_after_cutover(spark, data_dir)
    times = {"dept_submitted": F.col("submitted_at"), "dept_worked": F.col("work_date").cast("timestamp_ntz")}
    for name, at in times.items():
        facts = analytics.temporal_join(facts, history.withColumnRenamed("dept_id", name), ["emp_id"], ["emp_id"], at, [name])
    return facts.withColumn("drifted", ~F.col("dept_submitted").eqNullSafe(F.col("dept_worked")))


def department_totals(spark: SparkSession, data_dir: str):
    """Per-department headcount and salary totals of the current table,
    maintained from the sync's feed.  The totals after each batch are the
    totals after the batch before plus that batch's signed changes; batches
    not yet aggregated are brought up to date in one pass
    (:func:`~tidemark.operators.analytics.refresh_totals_through`) and
    written to ``aggregates/department/version=<v>``, each recorded, so a
    rerun resumes after the last recorded batch."""
    engine = run_sync(spark, data_dir)
    root = f"{engine.root}/aggregates/department"
    schema = "dept_id bigint, employees bigint, salary_total bigint, salary_count bigint"
    versions = [r["version"] for r in engine.batches()]
    done = {r["version"] for r in _records(spark, root)}
    pending = [v for v in versions if v not in done]
    if pending:
        before = [v for v in versions if v < pending[0]]
        totals = _totals_at(spark, root, schema, before[-1]) if before else spark.createDataFrame([], schema)
        changes = engine.feed().where(F.col("_commit_version").isin(pending))
        out = refresh_totals_through(totals, changes, ["dept_id"], "salary", pending)
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("version").parquet(root)
        for v in pending:
            storage.write_json(spark, f"{root}/_commits/{v:012d}.json", {"version": v})
    return root, versions, schema


def _totals_at(spark: SparkSession, root: str, schema: str, versions) -> DataFrame:
    """Stored department totals after the given batch (or batches), read
    through partition pruning; a batch that left no department has no rows."""
    versions = versions if isinstance(versions, list) else [versions]
    if not storage.exists(spark, root):
        return spark.createDataFrame([], schema + ", version bigint").where(F.lit(False))
    df = spark.read.schema(schema + ", version bigint").parquet(root)
    return df.where(F.col("version").isin(versions))


def _records(spark: SparkSession, root: str) -> list[dict]:
    """Records written under ``root/_commits``."""
    names = [n for n in storage.list_names(spark, f"{root}/_commits") if n.endswith(".json")]
    return [storage.read_json(spark, f"{root}/_commits/{n}") for n in names]


def headcount_by_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department totals of the current table after each usable extract."""
    root, versions, schema = department_totals(spark, data_dir)
    df = _totals_at(spark, root, schema, versions)
    return df.select(F.col("version").alias(ATTEMPT), "dept_id", "employees", "salary_total", "salary_count")


def incremental_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department totals after the last usable extract, kept up to date from
    each batch's changes."""
    root, versions, schema = department_totals(spark, data_dir)
    return _totals_at(spark, root, schema, versions[-1]).select("dept_id", "employees", "salary_total", "salary_count")


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile salary per department."""
    return approx_quantiles(incremental_sync(spark, data_dir), ["dept_id"], "salary", [0.5, 0.9], ["p50", "p90"])


# ---- from extracts to the change log: the cutover --------------------------

# Versions applied at once; a smaller number writes the state more often.
VERSIONS_PER_RANGE = 10_000


def _log_versions(spark: SparkSession, data_dir: str) -> list[int]:
    """The versions present in the change log (one value per commit)."""
    return [r[0] for r in change_log(spark, data_dir).select(feedops.VERSION).distinct().orderBy(feedops.VERSION).collect()]


def _log_digest(log: DataFrame, through: int) -> str:
    """A digest of the log's changes up to a version, in any order."""
    rows = log.where(F.col(feedops.VERSION) <= through).select(F.xxhash64("*").alias("h"))
    return rows.agg(F.concat_ws("-", F.count("*"), F.bit_xor("h"))).first()[0]


def _apply_in_ranges(spark: SparkSession, root: str, log: DataFrame, versions: list[int], start: DataFrame, schema: str,
                     apply) -> DataFrame:
    """Apply the change log in ranges of versions, writing the state after
    each range and recording the last applied version, so a restart resumes
    after the last recorded range and no version is applied twice.  When
    changes of applied versions have arrived late, all are applied anew."""
    state_path = None
    record = storage.read_json(spark, f"{root}/_applied.json")
    last = None
    if record and record["digest"] == _log_digest(log, record["version"]):
        last, state_path = record["version"], record["path"]
    pending = [v for v in versions if last is None or v > last]
    for i in range(0, len(pending), VERSIONS_PER_RANGE):
        chunk = pending[i:i + VERSIONS_PER_RANGE]
        state = start if state_path is None else spark.read.schema(schema).parquet(state_path)
        digest = _log_digest(log, chunk[-1])
        out = f"{root}/through={chunk[-1]}-{storage.place_name(digest)}"
        apply(state, chunk[0], chunk[-1]).write.mode("overwrite").parquet(out)
        storage.write_json(spark, f"{root}/_applied.json", {"version": chunk[-1], "path": out, "digest": digest})
        state_path = out
    if state_path is None:
        return start
    return spark.read.schema(schema).parquet(state_path)


def cutover_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current table at the end of the change log: the state after the
    last usable extract, then every change applied in version order."""
    columns = [c for c in LOG_IMAGE_COLUMNS if c not in EMPLOYEE_KEYS]
    engine = run_sync(spark, data_dir)
    start = engine.current().select(*LOG_IMAGE_COLUMNS)
    log = log_feed(spark, data_dir)
    root = f"{engine.root}/cutover-current-after={engine.batches()[-1]['version']}"
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in start.schema.fields)

    def apply(state, lo, hi):
        return scd1.apply_feed(state, feedops.version_range(log, lo, hi), EMPLOYEE_KEYS, columns)

    return _apply_in_ranges(spark, root, log, _log_versions(spark, data_dir), start, schema, apply)


def history_after_cutover(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2024 history continued with every version of the change log."""
    engine = run_sync(spark, data_dir)
    log = log_feed(spark, data_dir)
    root = f"{engine.root}/history-cutover-after={engine.batches()[-1]['version']}"
    start = engine.history()
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in start.schema.fields)

    def apply(state, lo, hi):
        return scd2.continue_history(state, feedops.version_range(log, lo, hi), EMPLOYEE)

    return _apply_in_ranges(spark, root, log, _log_versions(spark, data_dir), start, schema, apply)


def salary_change_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary changes scored against changes in the same department."""
    return salary_change_scores(history_after_cutover(spark, data_dir), EMPLOYEE_KEYS, "salary", "dept_id")


# ---- landing the extracts ---------------------------------------------------

def land_attempt(spark: SparkSession, rows: DataFrame, root: str, extract_id: int, started_at, status: str) -> None:
    """Land one extract attempt: its rows (``extracted_at`` and the source
    columns, as read) in ``root/extract_id=<id>`` (a rerun replaces that
    folder) and its record, with start time and status, in ``root/_runs``."""
    rows.select("extracted_at", *EMPLOYEE_COLUMNS).write.mode("overwrite").parquet(f"{root}/{ATTEMPT}={extract_id}")
    run = spark.range(1).select(
        F.lit(extract_id).cast("bigint").alias(ATTEMPT), F.lit(SOURCE_TABLE).alias("source_table"),
        timestamp_literal(started_at).alias("started_at"), F.lit(status).alias("status"),
    )
    run.write.mode("overwrite").parquet(f"{root}/_runs/{ATTEMPT}={extract_id}")


def land_from_database(spark: SparkSession, url: str, table: str, parts: int, properties, root: str,
                       extract_id: int, started_at, status: str = SUCCEEDED) -> None:
    """Read the source table once over ``parts`` parallel connections (ranges
    of ``emp_id`` plus the NULL keys), with declared types, and land it as
    attempt ``extract_id``."""
    rows = read_partitioned(spark, url, table, "emp_id", parts, EMPLOYEE_SCHEMA, properties)
    land_attempt(spark, rows.withColumn("extracted_at", timestamp_literal(started_at)), root, extract_id, started_at, status)


def landed_runs(spark: SparkSession, root: str) -> DataFrame:
    """The attempts recorded by :func:`land_attempt`, one row each."""
    schema = "extract_id bigint, source_table string, started_at timestamp_ntz, status string"
    if not storage.exists(spark, f"{root}/_runs"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/_runs")


def extract_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every extract attempt's read of the source with a declared
    schema, one folder per attempt, and return what was landed.

    The stored extracts stand for what the source returned at each attempt;
    each attempt's rows are read under the declared schema and landed
    unchanged with their attempt number, failed attempts included."""
    source = read_declared(spark, data_dir, "employee_extracts")
    runs = extract_runs(spark, data_dir).select(ATTEMPT, "started_at", "status")
    times = source.groupBy(ATTEMPT).agg(F.min("extracted_at").alias("at"))
    attempts = times.join(runs, ATTEMPT, "left").orderBy(ATTEMPT).collect()
    inputs = [table_path(data_dir, "employee_extracts"), table_path(data_dir, "extract_runs")]
    root = f"{storage.checkpoint_root(spark)}/tidemark/{LAYOUT}/landing-{storage.fingerprint(spark, inputs)}"
    done = {r[ATTEMPT] for r in landed_runs(spark, root).select(ATTEMPT).collect()}
    pending = [a for a in attempts if a[ATTEMPT] is not None and a[ATTEMPT] not in done]
    if pending:
        rows = source.where(F.col(ATTEMPT).isin([a[ATTEMPT] for a in pending])).select(ATTEMPT, "extracted_at", *EMPLOYEE_COLUMNS)
        started = [(a[ATTEMPT], SOURCE_TABLE, str(a["started_at"] or a["at"]), a["status"] or "unknown") for a in pending]
        runs = spark.createDataFrame(started, f"{ATTEMPT} bigint, source_table string, started_at string, status string")
        runs = runs.withColumn("started_at", F.col("started_at").cast("timestamp_ntz"))
        # The records come last, so that a stopped landing is repeated.
        for table, place in ((rows, root), (runs.coalesce(1), f"{root}/_runs")):
            table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(ATTEMPT).parquet(place)
    schema = EXTRACT_SCHEMA
    return spark.read.schema(schema).parquet(root).select(*schema.fieldNames())


# ---- seeding from the retired system -----------------------------------------

def clean_legacy_history(history: DataFrame) -> DataFrame:
    """The retired system's history made valid: exact repeats dropped, rows
    without a start or ending before they start dropped, each version cut
    off at the next version's start so none overlap, and ``is_current``
    set from the end date."""
    rows = history.dropDuplicates().where(
        F.col("start_date").isNotNull() & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
    )
    w = Window.partitionBy(*EMPLOYEE_KEYS).orderBy("start_date", F.col("end_date").asc_nulls_last())
    nxt = F.lead("start_date").over(w)
    end = F.when(nxt.isNotNull() & (F.col("end_date").isNull() | (F.col("end_date") > nxt)), nxt).otherwise(F.col("end_date"))
    fixed = rows.withColumn("end_date", end).where(F.col("end_date").isNull() | (F.col("end_date") > F.col("start_date")))
    return fixed.withColumn("is_current", F.col("end_date").isNull())


def history_continuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One history from the retired system's rows through the 2024 extracts
    and the 2025 change log.

    The cleaned legacy history is cut at the first extract's time.  A legacy
    version still in force then, whose tracked values equal the key's first
    synced version, is merged into it (the synced version keeps the legacy
    start); other versions in force are closed at that time.  The synced
    history then continues with the change log, version by version."""
    engine = run_sync(spark, data_dir)
    first_time = F.lit(engine.batches()[0]["timestamp"]).cast("timestamp_ntz")
    legacy = clean_legacy_history(legacy_history(spark, data_dir)).where(F.col("start_date") < first_time)
    synced = history_after_cutover(spark, data_dir)
    opening = synced.where(F.col("start_date") == first_time)
    in_force = legacy.where(F.col("end_date").isNull() | (F.col("end_date") > first_time))
    tracked = EMPLOYEE_TRACKED
    same = in_force.alias("l").join(opening.alias("s"), EMPLOYEE_KEYS, "inner").where(
        ~scd1.images_differ(F.struct(*[F.col(f"l.{c}").alias(c) for c in tracked]),
                            F.struct(*[F.col(f"s.{c}").alias(c) for c in tracked]), tracked)
    ).select(*EMPLOYEE_KEYS, F.col("l.start_date").alias("_legacy_start"))
    merged_synced = synced.join(same, EMPLOYEE_KEYS, "left").withColumn(
        "start_date",
        F.when((F.col("start_date") == first_time) & F.col("_legacy_start").isNotNull(), F.col("_legacy_start"))
        .otherwise(F.col("start_date")),
    ).drop("_legacy_start")
    legacy_kept = legacy.join(same.select(*EMPLOYEE_KEYS, F.col("_legacy_start").alias("start_date")),
                              [*EMPLOYEE_KEYS, "start_date"], "left_anti")
    cut = F.when(F.col("end_date").isNull() | (F.col("end_date") > first_time), first_time).otherwise(F.col("end_date"))
    legacy_closed = legacy_kept.withColumn("end_date", cut).withColumn("is_current", F.lit(False))
    return legacy_closed.select(*merged_synced.columns).unionByName(merged_synced)


# ---- backfill -----------------------------------------------------------------

def employee_backfill(spark: SparkSession, data_dir: str):
    """Feed, current table and history of the sync over every usable
    extract, computed in one pass instead of batch by batch."""
    attempts = usable_attempts(spark, data_dir)
    batches = spark.createDataFrame(
        [(e, e, str(at)) for e, at in attempts], f"{ATTEMPT} bigint, version bigint, at string"
    ).select(ATTEMPT, "version", F.col("at").cast("timestamp_ntz").alias("at"))
    cleaned = clean_snapshots(spark, data_dir, [e for e, _ in attempts])
    return replay_snapshots(cleaned, batches, EMPLOYEE, batch=ATTEMPT)


def employee_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history the sync would build, from all archived extracts at once."""
    return employee_backfill(spark, data_dir)[2]


def department_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per usable extract and department: employees who joined (hired,
    returned or moved in) and who left (gone or moved out), from the sync's
    feed."""
    flows = analytics.group_flows(sync_change_feed(spark, data_dir), EMPLOYEE_KEYS, "dept_id")
    return flows.select(F.col("_commit_version").alias(ATTEMPT), "dept_id", "joiners", "leavers", "net")


def history_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history rebuilt from the change log as it was known at the end of each day."""
    return bitemporal.history_as_known(clean_log(spark, data_dir), EMPLOYEE)
