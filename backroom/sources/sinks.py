"""Writing results: appends, quarantine tables and replace-style snapshots.

Object stores and HDFS offer no atomic folder swap, and Parquet tables have no
transactions. Snapshots are therefore versioned: each refresh writes a new
version folder, and only after that write has fully committed does it append
one row to the table's commit log. Readers take the newest committed version,
so a refresh that stops midway leaves the previous snapshot in force and a
rerun commits a complete new one. Old versions stay until an operator expires
them; the library never deletes data it was pointed at.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
])


def new_version() -> str:
    """A fresh version name; later ones sort after earlier ones."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:12]}"


def version_path(root: str, name: str, version: str) -> str:
    """Folder of one version of snapshot `name`."""
    return f"{root.rstrip('/')}/{name}/versions/{version}"


def commit_version(spark: SparkSession, root: str, name: str, version: str) -> None:
    """Make a completely written version the current one."""
    commit = spark.createDataFrame(
        [(version, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], _COMMIT_SCHEMA)
    commit.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/{name}/_commits")


def write_snapshot(df: DataFrame, root: str, name: str) -> str:
    """Write `df` as the new snapshot of table `name` under `root`; return its version."""
    version = new_version()
    df.write.mode("errorifexists").parquet(version_path(root, name, version))
    commit_version(df.sparkSession, root, name, version)
    return version


def is_missing_path(error: AnalysisException) -> bool:
    """True if a read failed because nothing was written to the path yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored table, or an empty one if its path does not exist; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if not is_missing_path(e):
            raise
        return spark.createDataFrame([], schema)


def snapshot_version(spark: SparkSession, root: str, name: str) -> str | None:
    """The newest committed version of a snapshot, or None if none was committed."""
    base = f"{root.rstrip('/')}/{name}"
    try:
        log = spark.read.schema(_COMMIT_SCHEMA).parquet(f"{base}/_commits")
    except AnalysisException as e:
        if not is_missing_path(e):
            raise
        return None
    row = log.agg(F.max("version")).first()
    return row[0] if row else None


def read_snapshot(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the newest committed snapshot of `name`."""
    version = snapshot_version(spark, root, name)
    if version is None:
        raise FileNotFoundError(f"no committed snapshot of {name} under {root}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(version_path(root, name, version))


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table (the set form of INSERT).

    The file committer publishes a task's files only when the job commits, so
    a failed job appends nothing.
    """
    df.write.mode("append").parquet(path)
