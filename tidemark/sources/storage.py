"""Where jobs keep their outputs, and small file-system helpers.

Jobs that materialise intermediate tables write them under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``), never under a
machine-local temporary folder.  Only in local mode, when no folder is
configured, a fresh temporary folder is created and registered as the
checkpoint folder, which is what tests do.

File operations go through Hadoop's ``FileSystem`` so they work the same on a
local disk, HDFS or an object store.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for materialised tables.

    Reads ``spark.checkpoint.dir`` (or a folder set with
    ``SparkContext.setCheckpointDir``).  When neither is set and Spark runs in
    local mode, creates a new temporary folder and registers it.  On a cluster
    without a configured folder it raises, because a machine-local folder
    would not be visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="tidemark-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


# Folders for intermediate tables that this process has named.
_intermediate: set[str] = set()


def intermediate_folder(spark: SparkSession) -> str:
    """A new folder's path for a table that is needed until the results built on it are saved."""
    path = f"{checkpoint_root(spark)}/stored-{uuid.uuid4().hex}"
    _intermediate.add(path)
    return path


def remove_intermediate(spark: SparkSession) -> None:
    """Delete all intermediate tables of this process.  Results that are not saved yet can't be read any more."""
    while _intermediate:
        fs, p = _fs(spark, _intermediate.pop())
        fs.delete(p, True)


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder, as a table of several files is."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def place_name(path: str) -> str:
    """A short name for a data folder.  It stays the same while data arrives there."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:16]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing any file of that name."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """A small text file, or None when it is absent."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value) -> None:
    """Write a small JSON record."""
    write_text(spark, path, json.dumps(value, sort_keys=True, default=str))


def read_json(spark: SparkSession, path: str):
    """A small JSON record, or None when it is absent."""
    text = read_text(spark, path)
    return None if text is None else json.loads(text)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def data_files(spark: SparkSession, path: str) -> dict[str, str]:
    """The files of the table stored in ``path``, each with its size and modification time."""
    fs, p = _fs(spark, path)
    found, files = {}, fs.listFiles(p, True)
    while files.hasNext():
        f = files.next()
        if not f.getPath().getName().startswith(("_", ".")):
            found[f.getPath().toString()] = f"{f.getLen()}|{f.getModificationTime()}"
    return found


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short hash of the names, sizes and modification times of ``paths``,
    used to tie stored outputs to the exact inputs they were built from."""
    parts = []
    for path in paths:
        fs, p = _fs(spark, path)
        for status in fs.globStatus(p) or []:
            parts.append(f"{status.getPath()}|{status.getLen()}|{status.getModificationTime()}")
            if status.isDirectory():
                it = fs.listFiles(status.getPath(), True)
                while it.hasNext():
                    f = it.next()
                    parts.append(f"{f.getPath()}|{f.getLen()}|{f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:16]
