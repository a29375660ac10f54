"""Stored tables with atomic replacement.

A stored table is a folder of immutable versions, ``versions/<id>/``, where ids sort by
creation time.  Spark's file commit protocol moves a write's data files into place and
only then writes the job's ``_SUCCESS`` marker, so a version is committed exactly when
its marker exists.  Readers resolve the newest committed version with a folder listing
(no Spark job), so they never see a half-written table or a mix of two runs, and a
failed run, which leaves no marker, keeps the previous version readable.

Writes go through the DataFrame writer and listings through the Hadoop file system of
the path, so the same code works on local folders, HDFS and object stores whose
committer writes the success marker (the default for Spark's file sources).
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from leadtime.sources.tables import list_folder, path_exists

SUCCESS_MARKER = "_SUCCESS"


def _versions_path(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/versions"


def _version_path(table_dir: str, version: str) -> str:
    return f"{_versions_path(table_dir)}/{version}"


def _new_version() -> str:
    # Sortable by time first (microseconds), unique by the random suffix.
    now = time.time()
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime(now)) + f"{now % 1:.6f}"[1:] \
        + "-" + uuid.uuid4().hex[:8]


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """Newest committed version id, or None when nothing was committed yet."""
    versions = _versions_path(table_dir)
    if not path_exists(spark, versions):
        return None
    for version in sorted(list_folder(spark, versions), reverse=True):
        if path_exists(spark, f"{versions}/{version}/{SUCCESS_MARKER}"):
            return version
    return None


def _read_version(spark: SparkSession, path: str, fmt: str, schema=None) -> DataFrame:
    if fmt == "csv":
        reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
        return reader.schema(schema).csv(path) if schema is not None else \
            reader.option("inferSchema", True).csv(path)
    return spark.read.parquet(path)


def read_table(spark: SparkSession, table_dir: str, fmt: str = "parquet", schema=None) -> DataFrame | None:
    """The newest committed version of a stored table, or None."""
    version = latest_version(spark, table_dir)
    if version is None:
        return None
    return _read_version(spark, _version_path(table_dir, version), fmt, schema)


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as headed CSV files in the new folder ``path`` and return the stored rows.

    Quoting lets multi-line text survive.  An existing folder is an error, never replaced.
    """
    df.write.mode("errorifexists").option("header", True).option("escape", '"').csv(path)
    return _read_version(df.sparkSession, path, "csv", df.schema)


def write_table(df: DataFrame, table_dir: str, partition_by=None, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as a new committed version and return the stored rows.

    ``fmt`` is 'parquet' or 'csv' (headed, quoted so multi-line text survives).  The
    returned DataFrame reads the written files, which also cuts the lineage of a long
    plan.
    """
    spark = df.sparkSession
    path = _version_path(table_dir, _new_version())
    if fmt == "csv":
        return write_csv(df, path)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return _read_version(spark, path, fmt)


def read_or_build(spark: SparkSession, table_dir: str, build, overwrite: bool = False) -> DataFrame:
    """Reuse the stored table when a complete version exists, else build and store it."""
    if not overwrite:
        existing = read_table(spark, table_dir)
        if existing is not None:
            return existing
    return write_table(build(), table_dir)


def append_rows(df: DataFrame, log_dir: str, partition_by=None) -> None:
    """Append rows to an append-only log table (trial log, model registry)."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(log_dir)


def read_log(spark: SparkSession, log_dir: str, schema: str) -> DataFrame:
    """An append-only log table, empty when nothing was appended yet."""
    try:
        return spark.read.schema(schema).parquet(log_dir)
    except AnalysisException:
        return spark.createDataFrame([], schema)
