"""Readers for the source tables and the source catalogue.

Sources are one file (or one folder of part files) per table inside a folder, named
``<prefix><table><suffix>``.  Parquet is the default; headed CSV exports are read with the
quoting that keeps multi-line free text inside one record.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.sources.schemas import FREE_TEXT_TABLES, SOURCE_SCHEMAS, SOURCE_TABLES


def source_path(folder: str, table: str, suffix: str = ".parquet", prefix: str = "") -> str:
    return f"{folder.rstrip('/')}/{prefix}{table}{suffix}"


def read_csv(spark: SparkSession, path: str, schema=None, date_column: str | None = None,
             start=None, end=None, multi_line: bool = True) -> DataFrame:
    """Headed CSV; quoted fields may hold doubled quotes and, with ``multi_line``, line breaks.

    A file with line breaks in fields can't be split and is read by one task.
    With a schema no inference pass is made; without one types are inferred, as for an
    unknown export.  With ``date_column`` and both bounds, rows whose time falls outside
    [start 00:00:00, end 00:00:00) are dropped (NULL times stay), as the preparation
    window does.
    """
    reader = (spark.read.option("header", True).option("multiLine", multi_line)
              .option("escape", '"').option("quote", '"').option("mode", "PERMISSIVE"))
    if schema is not None:
        df = reader.schema(schema).csv(path)
    else:
        df = reader.option("inferSchema", True).csv(path)
    if date_column is not None and start is not None and end is not None:
        from leadtime.functions.columns import parse_timestamp
        from leadtime.operators.filters import date_range_filter
        df = date_range_filter(df, parse_timestamp(F.col(date_column).cast("string")), start, end)
    return df


def may_hold_line_breaks(table: str) -> bool:
    """Whether fields of a table's CSV export may span lines: free text and unknown tables."""
    return table in FREE_TEXT_TABLES or table not in SOURCE_SCHEMAS


def source_format(spark: SparkSession, folder: str, table: str) -> str:
    """'parquet' when ``<table>.parquet`` exists in the folder, else 'csv' when
    ``<table>.csv`` does, else 'parquet'."""
    if path_exists(spark, source_path(folder, table, ".parquet")):
        return "parquet"
    if path_exists(spark, source_path(folder, table, ".csv")):
        return "csv"
    return "parquet"


def read_source(spark: SparkSession, folder: str, table: str, fmt: str | None = None,
                with_file_order: bool = False) -> DataFrame:
    """Read one source table with its declared schema.

    ``fmt`` is 'parquet', 'csv' or None to use whichever file the folder holds.
    ``with_file_order`` adds ``_file_path`` and ``_row_index``: the position of each
    row in its file, which defines "first in file order".  Parquet provides the row
    index; in CSV files it is the start of the row's split and an increasing id, as a
    task reads each split in order.
    """
    fmt = fmt or source_format(spark, folder, table)
    schema = SOURCE_SCHEMAS.get(table)
    if fmt == "csv":
        df = read_csv(spark, source_path(folder, table, ".csv"), schema, multi_line=may_hold_line_breaks(table))
        if with_file_order:
            df = df.select("*", F.col("_metadata.file_path").alias("_file_path"),
                           F.struct(F.col("_metadata.file_block_start").alias("split"),
                                    F.monotonically_increasing_id().alias("row")).alias("_row_index"))
        return df
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(source_path(folder, table))
    if with_file_order:
        df = df.select("*", F.col("_metadata.file_path").alias("_file_path"),
                       F.col("_metadata.row_index").alias("_row_index"))
    return df


def read_sources(spark: SparkSession, folder: str, tables=SOURCE_TABLES,
                 fmt: str | None = None, with_file_order: bool = False) -> dict[str, DataFrame]:
    return {t: read_source(spark, folder, t, fmt, with_file_order) for t in tables}


def _is_local(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Entry names of a folder on any file system Spark can read (local, HDFS, S3A...)."""
    if _is_local(folder):
        return sorted(os.listdir(_local(folder)))
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists at ``path`` on any file system Spark can read."""
    if _is_local(path):
        return os.path.exists(_local(path))
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder (for example a table written as part files)."""
    if _is_local(path):
        return os.path.isdir(_local(path))
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, on any file system Spark can read, unless it exists."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(jpath)


def discover_tables(spark: SparkSession, folder: str, suffix: str = ".parquet", prefix: str = "") -> list[str]:
    """Table names of the files (or part-file folders) in ``folder``."""
    names = []
    for entry in list_folder(spark, folder):
        if entry.startswith(prefix) and entry.endswith(suffix) and not entry.startswith(("_", ".")):
            names.append(entry[len(prefix):len(entry) - len(suffix)])
    return names


def load_source_catalog(spark: SparkSession, folder: str, tables=SOURCE_TABLES,
                        suffix: str = ".parquet", prefix: str = "") -> DataFrame:
    """Register every listed source of ``folder`` as a temp view named after its file.

    ``tables=None`` loads every file of the folder.  Known tables get their declared
    schema, unknown files are read with inferred types.
    Returns one row per table: ``table_name``, ``row_count`` and ``column_count``.  The
    row counts come from one union of per-table counts, so the driver only receives
    one small row per table.
    """
    available = discover_tables(spark, folder, suffix, prefix)
    wanted = available if tables is None else [t for t in tables if t in set(available)]
    counts = []
    for name in wanted:
        path = source_path(folder, name, suffix, prefix)
        if suffix.endswith(".csv"):
            df = read_csv(spark, path, SOURCE_SCHEMAS.get(name), multi_line=may_hold_line_breaks(name))
        elif name in SOURCE_SCHEMAS:
            df = spark.read.schema(SOURCE_SCHEMAS[name]).parquet(path)
        else:
            df = spark.read.parquet(path)
        df.createOrReplaceTempView(name)
        counts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count")))
    if not counts:
        return spark.createDataFrame([], "table_name string, row_count bigint, column_count int")
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out
