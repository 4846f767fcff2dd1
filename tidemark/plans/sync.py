"""The snapshot sync: a restartable batch job over Parquet folders.

Each batch takes one full, cleaned snapshot of the source and compares it
with the stored current table, in one full outer join on the keys.  All that
the batch stores are projections of that comparison, written by one job to
``rows/_commit_version=<v>``, a folder for each kind of row:

* ``_rows=live``: the current table after the batch (SCD Type 1), each row
  with the start of its open history version;
* ``_rows=changed``: the change feed, each row image with the start of the
  history version that it belongs to;
* ``_rows=drifted``: keys the batch kept although untracked columns differ
  from the snapshot.

The history (SCD Type 2) needs no files of its own: its open rows are the
live rows, and a before image or a deleted row tells a closed version's
values, start and end.

A batch never writes where it reads, and counts once ``_commits/<v>.json``
records it.  So it can be rerun: what a batch left that stopped before its
record is replaced on the rerun, and a recorded batch is skipped, so
replaying it adds or closes nothing.  Readers only see recorded batches.

A snapshot that arrives after later ones were synced is put in its place by
:meth:`SnapshotSync.insert`, which redoes only the keys it changes.

Parquet cannot rewrite single rows, so each batch writes the live rows anew;
changes are written once.  Batches run one after another; within a batch all
work is distributed.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.compare import changed_columns, images_differ
from tidemark.operators import current as scd1
from tidemark.operators.changes import CHANGE_TYPE, POST, PRE, TIMESTAMP, VERSION
from tidemark.operators.history import CURRENT, END, START, VALID_FROM
from tidemark.operators.replay import drift_in_replay, replay_onto, rows_after
from tidemark.sources import storage
from tidemark.spec import TableSpec

# Number of the stored layout, part of every output folder's name.  Raise it when outputs
# written by earlier code can't be continued any more.
LAYOUT = "v7"
# Version recorded for the creation of the empty tables, before the first batch.
INITIAL = 0
# Partition column that separates the kinds of rows a batch stores, and its values.
PART = "_rows"
LIVE, CHANGED, DRIFTED = "live", "changed", "drifted"
# Names of the untracked columns that differ, in drifted rows.
COLUMNS = "columns"


def timestamp_literal(at):
    """A TIMESTAMP_NTZ literal for a batch time given as a datetime or text;
    built from text so no time zone is applied."""
    if hasattr(at, "isoformat"):
        at = at.isoformat(sep=" ")
    return F.lit(str(at)).cast("timestamp_ntz")


class SnapshotSync:
    """Maintain current table, change feed and history under ``root``.

    ``schema`` is the source table's schema (keys and all value columns).
    ``on_output`` is called with ``"rows"`` and the version when a batch's
    rows are written, before the batch is recorded; monitoring hooks use it.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec, schema: T.StructType,
                 on_output: Callable[[str, int], None] | None = None):
        missing = [c for c in (*spec.keys, *spec.tracked) if c not in schema.fieldNames()]
        if missing:
            raise ValueError(f"source schema lacks {missing}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.spec = spec
        self.schema = schema
        self.on_output = on_output
        while moved := storage.read_json(spark, self._path("_moved.json")):
            self.root = moved["root"]

    # ---- layout ---------------------------------------------------------
    def _path(self, *parts) -> str:
        return "/".join([self.root, *[str(p) for p in parts]])

    def committed(self) -> list[dict]:
        """Records of finished batches, in version order."""
        names = [n for n in storage.list_names(self.spark, self._path("_commits")) if n.endswith(".json")]
        records = [storage.read_json(self.spark, self._path("_commits", n)) for n in names]
        return sorted(records, key=lambda r: r["version"])

    def batches(self) -> list[dict]:
        """Records of finished batches, without the creation of the empty tables."""
        return [r for r in self.committed() if r["version"] != INITIAL]

    def last_version(self):
        """The latest recorded version, or None."""
        done = self.committed()
        return done[-1]["version"] if done else None

    def _record(self, root: str, version: int, at, previous, **more) -> None:
        storage.write_json(self.spark, f"{root}/_commits/{version:012d}.json",
                           {"version": version, "timestamp": at if at is None else str(at), "previous": previous, "root": root} | more)

    def create_tables(self) -> bool:
        """Create the empty tables (recorded as version 0) unless they exist.
        Returns False when they did."""
        if storage.exists(self.spark, self._path("_commits", f"{INITIAL:012d}.json")):
            return False
        schema = T.StructType([f for f in self._rows_schema().fields if f.name not in (VERSION, PART)])
        self._empty(schema).write.mode("overwrite").parquet(self._path("rows", f"{VERSION}={INITIAL}", f"{PART}={LIVE}"))
        self._record(self.root, INITIAL, None, None)
        return True

    # ---- schemas --------------------------------------------------------
    def _ts_type(self) -> T.DataType:
        return T.TimestampNTZType()

    def feed_schema(self) -> T.StructType:
        """Schema of the feed: source columns, change type, version and timestamp."""
        return T.StructType(list(self.schema.fields) + [
            T.StructField(CHANGE_TYPE, T.StringType(), True),
            T.StructField(VERSION, T.LongType(), True),
            T.StructField(TIMESTAMP, self._ts_type(), True),
        ])

    def history_schema(self) -> T.StructType:
        """Schema of the history: keys, tracked columns and the validity columns."""
        types = {f.name: f.dataType for f in self.schema.fields}
        fields = [T.StructField(c, types[c], True) for c in (*self.spec.keys, *self.spec.tracked)]
        fields += [
            T.StructField(START, self._ts_type(), True),
            T.StructField(END, self._ts_type(), True),
            T.StructField(CURRENT, T.BooleanType(), True),
        ]
        return T.StructType(fields)

    def _rows_schema(self) -> T.StructType:
        return T.StructType(list(self.feed_schema().fields) + [
            T.StructField(VALID_FROM, self._ts_type(), True),
            T.StructField(COLUMNS, T.ArrayType(T.StringType()), True),
            T.StructField(PART, T.StringType(), True),
        ])

    def _empty(self, schema: T.StructType) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    @property
    def _values(self) -> list[str]:
        return [c for c in self.schema.fieldNames() if c not in self.spec.keys]

    @property
    def _untracked(self) -> list[str]:
        return [c for c in self._values if c not in self.spec.tracked]

    # ---- readers --------------------------------------------------------
    def _rows(self, part: str, versions=None) -> DataFrame:
        """Stored rows of one kind, of the given batches or of all recorded
        ones.  Partition pruning keeps other files from being read."""
        places: dict[str, list[int]] = {}
        for r in self.committed():
            if versions is None or r["version"] in versions:
                places.setdefault(r["root"], []).append(r["version"])
        if not places:
            return self._empty(self._rows_schema())
        stored = [
            self.spark.read.schema(self._rows_schema()).parquet(f"{root}/rows")
            .where(F.col(VERSION).isin(found) & (F.col(PART) == part))
            for root, found in places.items()
        ]
        return reduce(DataFrame.unionByName, stored)

    def _stored_current(self, version) -> DataFrame:
        """The live rows after ``version``, each with the start of its history version."""
        columns = [*self.schema.fieldNames(), VALID_FROM]
        records = {r["version"]: r for r in self.committed()}
        if version in records and not records[version].get("live", True):
            changes = self._rows(CHANGED, [v for v in records if v <= version])
            return rows_after(changes, self.spec.keys, self._values).select(*columns)
        return self._rows(LIVE, [version]).select(*columns)

    def current(self, version=None) -> DataFrame:
        """The current table after ``version`` (default: the latest batch)."""
        version = self.last_version() if version is None else version
        return self._stored_current(version).select(*self.schema.fieldNames())

    def open_history(self, version=None) -> DataFrame:
        """Open history rows after ``version`` (default: the latest batch)."""
        version = self.last_version() if version is None else version
        return self._stored_current(version).select(
            *self.spec.keys, *self.spec.tracked, F.col(VALID_FROM).alias(START),
            F.lit(None).cast(self._ts_type()).alias(END), F.lit(True).alias(CURRENT),
        )

    def closed_history(self) -> DataFrame:
        """History rows that a recorded batch closed: the before images and
        deleted rows of the feed, which end when they were replaced."""
        return self._rows(CHANGED).where(F.col(CHANGE_TYPE).isin(PRE, scd1.DELETE)).select(
            *self.spec.keys, *self.spec.tracked, F.col(VALID_FROM).alias(START),
            F.col(TIMESTAMP).alias(END), F.lit(False).alias(CURRENT),
        )

    def history(self) -> DataFrame:
        """Full history: open rows of the latest batch plus all closed rows."""
        return self.open_history().unionByName(self.closed_history())

    def feed(self) -> DataFrame:
        """Change feed of all recorded batches."""
        return self._rows(CHANGED).select(*self.feed_schema().fieldNames())

    def drift(self) -> DataFrame:
        """Per batch, keys kept although untracked columns differ from the snapshot."""
        return self._rows(DRIFTED).select(*self.spec.keys, COLUMNS, F.col(VERSION).alias("version"))

    # ---- writing --------------------------------------------------------
    def _entries(self, at_lit: Column) -> Column:
        """The rows to store for one compared key, as an array: its live row,
        its changes and its drift, as far as it has them."""
        act, old, new = F.col(scd1.ACTION), F.col(scd1.OLD), F.col(scd1.NEW)
        held_since = F.col(scd1.CARRY)[VALID_FROM]
        changed = act.isin(scd1.INSERT, scd1.UPDATE)
        live = changed | (act.isin(scd1.UNCHANGED, scd1.SKIP) & old.isNotNull())

        def entry(cond: Column, part: str, image: Column, since: Column, kind: str | None = None, columns: Column | None = None):
            return F.when(cond, F.struct(
                F.lit(part).alias(PART), image.alias("_image"), since.alias(VALID_FROM),
                F.lit(kind).cast("string").alias(CHANGE_TYPE),
                (F.lit(None) if columns is None else columns).cast("array<string>").alias(COLUMNS),
            ))

        entries = [
            entry(live, LIVE, F.when(changed, new).otherwise(old), F.when(changed, at_lit).otherwise(held_since)),
            entry(act == scd1.INSERT, CHANGED, new, at_lit, scd1.INSERT),
            entry(act == scd1.DELETE, CHANGED, old, held_since, scd1.DELETE),
            entry(act == scd1.UPDATE, CHANGED, old, held_since, PRE),
            entry(act == scd1.UPDATE, CHANGED, new, at_lit, POST),
        ]
        if self._untracked:
            differs = (act == scd1.UNCHANGED) & images_differ(scd1.OLD, scd1.NEW, self._untracked)
            entries.append(entry(differs, DRIFTED, old, held_since, None, changed_columns(scd1.OLD, scd1.NEW, self._untracked)))
        return F.array_compact(F.array(*entries))

    def _to_store(self, compared: DataFrame, at_lit: Column) -> DataFrame:
        keys = list(self.spec.keys)
        return compared.select(*keys, F.explode(self._entries(at_lit)).alias("_e")).select(
            *keys, *[F.col("_e._image")[c].alias(c) for c in self._values],
            *[F.col("_e")[c].alias(c) for c in (PART, VALID_FROM, CHANGE_TYPE, COLUMNS)], at_lit.alias(TIMESTAMP),
        )

    def sync(self, snapshot: DataFrame, version: int, at=None) -> bool:
        """Run one batch.  ``snapshot`` is the full source snapshot, already
        reduced to one row per key (a ``_conflict`` column marks keys to skip,
        which keep their prior state).  ``at`` is the batch time stamped on
        every change and version; when omitted, the current UTC time is read
        once, so all outputs of the batch carry the same instant.  Returns
        False when the batch was already recorded and nothing was done."""
        if at is None:
            at = datetime.now(timezone.utc).replace(tzinfo=None)
        if version <= INITIAL:
            raise ValueError(f"batch versions must be positive, got {version}")
        self.create_tables()
        done = self.committed()
        if any(r["version"] == version for r in done):
            return False
        prev = done[-1]["version"]
        if prev > version:
            raise ValueError(f"batch {version} comes before the recorded batch {prev}")
        compared = scd1.compare(self._stored_current(prev), snapshot, self.spec, carry=[VALID_FROM])
        rows = self._to_store(compared, timestamp_literal(at))
        rows.write.mode("overwrite").partitionBy(PART).parquet(self._path("rows", f"{VERSION}={version}"))
        if self.on_output is not None:
            self.on_output("rows", version)
        self._record(self.root, version, at, prev)
        return True

    def insert(self, snapshot: DataFrame, version: int, at, later: DataFrame) -> bool:
        """Put a batch in its place among the recorded ones, so that all
        outputs are as if it had come in time.

        Only keys on which ``snapshot`` disagrees with the state before it can
        differ from then on.  Their feed is replayed from ``later``: the
        cleaned snapshots of the recorded batches after ``version``, told
        apart by a column ``_batch`` that holds their version.  All other rows
        of those batches are copied.

        The corrected batches go to a folder of their own, which replaces the
        old one at once when a last small file is written.  Stopped before,
        the next call starts over and readers have seen no change.  Returns
        False, with nothing done, when the batch is recorded already.
        """
        records = self.committed()
        if any(r["version"] == version for r in records):
            return False
        before = [r for r in records if r["version"] < version]
        after = [r for r in records if r["version"] > version]
        if not after:
            return self.sync(snapshot, version, at)
        if not self.spec.null_safe:
            raise ValueError("a late batch needs NULL-safe comparison")
        keys, root, prev, last = list(self.spec.keys), self._path(f"with={version}"), before[-1]["version"], after[-1]["version"]

        compared = scd1.compare(self._stored_current(prev), snapshot, self.spec, carry=[VALID_FROM])
        disagrees = F.col(scd1.ACTION).isin(scd1.INSERT, scd1.UPDATE, scd1.DELETE)
        redone = self._stored(
            compared.where(disagrees).select(*keys, scd1.OLD, F.col(scd1.CARRY)[VALID_FROM].alias(VALID_FROM)), f"{root}/redone"
        )
        held = redone.where(F.col(scd1.OLD).isNotNull()).select(*keys, f"{scd1.OLD}.*", VALID_FROM)
        arrived = snapshot.withColumn("_batch", F.lit(version).cast("bigint"))
        seen = later.unionByName(arrived).join(redone.select(*keys), keys, "left_semi")
        times = self.spark.createDataFrame(
            [(version, version, str(at)), *[(r["version"], r["version"], r["timestamp"]) for r in after]],
            "_batch bigint, version bigint, at string",
        ).withColumn("at", F.col("at").cast("timestamp_ntz"))
        changes = self._stored(replay_onto(held, seen, times, self.spec, "_batch"), f"{root}/changes")

        versions = [r["version"] for r in after]
        kept = [self._rows(part, versions) for part in (CHANGED, DRIFTED)]
        kept.append(self._stored_current(last).withColumn(VERSION, F.lit(last)).withColumn(PART, F.lit(LIVE)))
        kept = [rows.join(redone.select(*keys), keys, "left_anti") for rows in kept]
        new = [
            changes.where(F.col(VERSION) >= version).withColumn(PART, F.lit(CHANGED)),
            rows_after(changes, keys, self._values).withColumn(VERSION, F.lit(last)).withColumn(PART, F.lit(LIVE)),
            self._to_store(compared.where(~disagrees), timestamp_literal(at)).where(F.col(PART) == DRIFTED)
            .withColumn(VERSION, F.lit(version)),
        ]
        if self._untracked:
            new.append(drift_in_replay(changes, seen, self.spec, self._untracked, "_batch").withColumn(PART, F.lit(DRIFTED)))
        rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [*kept, *new])
        rows.select(*self._rows_schema().fieldNames()).write.mode("overwrite").partitionBy(VERSION, PART).parquet(f"{root}/rows")
        if self.on_output is not None:
            self.on_output("rows", version)

        for r in before:
            storage.write_json(self.spark, f"{root}/_commits/{r['version']:012d}.json", r)
        for r in [{"version": version, "timestamp": at}, *after]:
            # Live rows are stored for the last batch only; earlier states follow from the changes.
            self._record(root, r["version"], r["timestamp"], prev, live=r["version"] == last)
            prev = r["version"]
        storage.write_json(self.spark, self._path("_moved.json"), {"root": root})
        self.root = root
        return True

    def _stored(self, rows: DataFrame, path: str) -> DataFrame:
        """``rows`` written to ``path`` and read from there."""
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)
