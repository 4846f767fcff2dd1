"""Reading stored tables, with declared schemas for the HR source.

Each table is a Parquet file or folder named ``<name>.parquet`` inside a data
folder.  Declared schemas let a load fail loudly when a landed file disagrees
with what the source promises, instead of silently casting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Source columns of the HR ``employee`` table, in source order.
EMPLOYEE_COLUMNS = [
    "emp_id", "fname", "lname", "email", "salary", "dept_id",
    "manager_id", "title", "hire_date", "row_updated_at", "notes",
]
# Columns the change log carries for each image (no ``row_updated_at``).
LOG_IMAGE_COLUMNS = [
    "emp_id", "fname", "lname", "email", "salary", "dept_id",
    "manager_id", "title", "hire_date", "notes",
]
# Columns whose change makes an employee row "changed".
EMPLOYEE_TRACKED = ["fname", "lname", "salary", "dept_id"]
EMPLOYEE_KEYS = ["emp_id"]

_EMPLOYEE_TYPES = {
    "emp_id": T.LongType(),
    "fname": T.StringType(),
    "lname": T.StringType(),
    "email": T.StringType(),
    "salary": T.IntegerType(),
    "dept_id": T.LongType(),
    "manager_id": T.LongType(),
    "title": T.StringType(),
    "hire_date": T.DateType(),
    "row_updated_at": T.TimestampNTZType(),
    "notes": T.StringType(),
}


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


EMPLOYEE_SCHEMA = _struct([(c, _EMPLOYEE_TYPES[c]) for c in EMPLOYEE_COLUMNS])

EXTRACT_SCHEMA = _struct(
    [("extract_id", T.LongType()), ("extracted_at", T.TimestampNTZType())]
    + [(c, _EMPLOYEE_TYPES[c]) for c in EMPLOYEE_COLUMNS]
)

EXTRACT_RUNS_SCHEMA = _struct([
    ("extract_id", T.LongType()),
    ("source_table", T.StringType()),
    ("started_at", T.TimestampNTZType()),
    ("finished_at", T.TimestampNTZType()),
    ("status", T.StringType()),
])

CHANGE_LOG_SCHEMA = _struct(
    [(c, _EMPLOYEE_TYPES[c]) for c in LOG_IMAGE_COLUMNS]
    + [
        ("_change_type", T.StringType()),
        ("_commit_version", T.LongType()),
        ("_commit_timestamp", T.TimestampNTZType()),
        ("_ingested_at", T.TimestampNTZType()),
    ]
)

HISTORY_SCHEMA = _struct([
    ("emp_id", T.LongType()),
    ("fname", T.StringType()),
    ("lname", T.StringType()),
    ("salary", T.IntegerType()),
    ("dept_id", T.LongType()),
    ("start_date", T.TimestampNTZType()),
    ("end_date", T.TimestampNTZType()),
    ("is_current", T.BooleanType()),
])

TIMESHEET_SCHEMA = _struct([
    ("entry_id", T.LongType()),
    ("emp_id", T.LongType()),
    ("work_date", T.DateType()),
    ("hours", T.DoubleType()),
    ("project_code", T.StringType()),
    ("billable", T.BooleanType()),
    ("submitted_at", T.TimestampNTZType()),
    ("comment", T.StringType()),
])

DEPARTMENT_SCHEMA = _struct([
    ("dept_id", T.LongType()),
    ("dept_name", T.StringType()),
    ("parent_dept_id", T.LongType()),
    ("cost_center", T.StringType()),
    ("site", T.StringType()),
    ("opened_on", T.DateType()),
    ("closed_on", T.DateType()),
])

DECLARED = {
    "employee_extracts": EXTRACT_SCHEMA,
    "extract_runs": EXTRACT_RUNS_SCHEMA,
    "employee_changes": CHANGE_LOG_SCHEMA,
    "legacy_history": HISTORY_SCHEMA,
    "timesheets": TIMESHEET_SCHEMA,
    "departments": DEPARTMENT_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Full scan of a stored table under its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def load_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load Parquet under a declared schema.

    The stored schema of every file is checked first (footers only, merged
    across files); a column whose type disagrees with the declaration, or a
    missing column, fails the load.  Nothing is cast.
    """
    stored = spark.read.option("mergeSchema", "true").parquet(path).schema
    stored_types = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in schema.fields:
        if f.name not in stored_types:
            problems.append(f"{f.name}: missing")
        elif stored_types[f.name] != f.dataType:
            problems.append(f"{f.name}: stored {stored_types[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise ValueError(f"{path} disagrees with its declared schema: " + "; ".join(problems))
    return spark.read.schema(schema).parquet(path)


def read_declared(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one of the HR tables under its declared schema."""
    return load_typed(spark, table_path(data_dir, name), DECLARED[name])
