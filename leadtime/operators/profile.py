"""Column profiles of whole tables.

Null counts are one narrow aggregate pass per table, reshaped from one wide row to one
row per column with ``explode``; distinct counts aggregate the unpivoted cells per
column.  Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadtime.functions.columns import is_missing_cell
from leadtime.operators.quantiles import exact_quantiles

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.ShortType, T.ByteType, T.FloatType)


def column_kind(dtype: T.DataType) -> str:
    """'numeric' for integer, long and floating columns, 'string' for text, else 'other'."""
    if isinstance(dtype, NUMERIC_TYPES):
        return "numeric"
    if isinstance(dtype, T.StringType):
        return "string"
    return "other"


def select_by_kind(df: DataFrame, kind: str) -> DataFrame:
    """Keep only the columns of one kind, in table order."""
    return df.select(*[f.name for f in df.schema.fields if column_kind(f.dataType) == kind])


def _present(df: DataFrame, name: str) -> Column:
    """Not missing for profiling: not NULL, and not NaN in floating columns."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def _wide_to_long(wide: DataFrame, entries: list[Column]) -> DataFrame:
    return wide.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def profile_cells(df: DataFrame, table_name: str) -> DataFrame:
    """Unpivot every cell into (table_name, column_name, value) rows; ``value`` is the
    cell as text, or NULL when the cell is missing (NULL, or NaN in floating columns)."""
    entries = [F.struct(F.lit(table_name).alias("table_name"), F.lit(f.name).alias("column_name"),
                        F.when(_present(df, f.name), F.col(f.name).cast("string")).alias("value"))
               for f in df.schema.fields]
    return df.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def profile_tables(tables: dict[str, DataFrame], distinct: str = "exact",
                   rsd: float = 0.01) -> DataFrame:
    """Per (table, column): data_type, non_null, missing, distinct_values, row_count.

    ``distinct`` is 'exact', 'approx' (HyperLogLog++ with relative standard deviation
    ``rsd``) or 'none'.  The cells of all tables are unpivoted into one long table of
    (table, column, value) rows and aggregated once, grouped by (table, column), so
    each column gets its own small buffer (one wide row with a sketch per column would
    make the aggregation buffer, and its generated code, grow with the column count).
    Exact counts first reduce to distinct (table, column, value) rows, combined
    map-side, so repeated values shrink before the shuffle.  Columns of empty tables
    keep a row of zeros.
    """
    spark = next(iter(tables.values())).sparkSession
    parts = [profile_cells(df, name) for name, df in tables.items()]
    cells = parts[0]
    for p in parts[1:]:
        cells = cells.unionByName(p)
    key = ["table_name", "column_name"]
    if distinct == "exact":
        per_value = cells.groupBy(*key, "value").agg(F.count(F.lit(1)).alias("_n"))
        counts = per_value.groupBy(*key).agg(
            F.sum("_n").alias("row_count"),
            F.sum(F.when(F.col("value").isNotNull(), F.col("_n"))).alias("non_null"),
            F.count("value").alias("distinct_values"))
    else:
        aggs = [F.count(F.lit(1)).alias("row_count"), F.count("value").alias("non_null")]
        if distinct == "approx":
            aggs.append(F.approx_count_distinct("value", rsd).alias("distinct_values"))
        counts = cells.groupBy(*key).agg(*aggs)
    catalog = spark.createDataFrame(
        [(name, i, f.name, f.dataType.simpleString())
         for name, df in tables.items() for i, f in enumerate(df.schema.fields)],
        "table_name string, _pos int, column_name string, data_type string")
    row_count = F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint")
    non_null = F.coalesce(F.col("non_null"), F.lit(0)).cast("bigint")
    cols = [*key, "data_type", non_null.alias("non_null"), (row_count - non_null).alias("missing")]
    if distinct != "none":
        cols.append(F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"))
    cols.append(row_count.alias("row_count"))
    return catalog.join(counts, key, "left").select(*cols)


def profile_counts(df: DataFrame, table_name: str | None = None, distinct: str = "exact",
                   rsd: float = 0.01) -> DataFrame:
    """``profile_tables`` for one table; ``table_name=None`` drops the table column."""
    out = profile_tables({table_name or "": df}, distinct, rsd)
    return out if table_name is not None else out.drop("table_name")


def sample_values(df: DataFrame, n: int = 3) -> DataFrame:
    """``sample_1`` .. ``sample_n`` per column: the column's text from ``n`` rows of the table.

    Only ``n`` rows are read (a local limit per partition, then a global one), and the
    list gathered from them holds at most ``n`` entries, so the cost does not grow with
    the table.  Samples are NULL when the table has fewer rows.
    """
    fields = df.schema.fields
    few = df.limit(n).select(F.struct(*[F.col(f.name).cast("string").alias(f"c{i}")
                                        for i, f in enumerate(fields)]).alias("row"))
    picked = few.agg(F.collect_list("row").alias("rows"))
    entries = [F.struct(F.lit(f.name).alias("column_name"),
                        *[F.try_element_at(F.col("rows"), F.lit(k + 1))[f"c{i}"].alias(f"sample_{k + 1}")
                          for k in range(n)])
               for i, f in enumerate(fields)]
    return _wide_to_long(picked, entries)


def column_profile(tables: dict[str, DataFrame], samples: int = 3) -> DataFrame:
    """Profile with exact distinct counts and sample values, one row per (table, column)."""
    counts = profile_tables(tables, "exact")
    if samples <= 0:
        return counts
    parts = [sample_values(df, samples).select(F.lit(name).alias("table_name"), "*")
             for name, df in tables.items()]
    found = parts[0]
    for p in parts[1:]:
        found = found.unionByName(p)
    return counts.join(found, ["table_name", "column_name"], "left")


def long_values(df: DataFrame, columns: list[str], table_name: str | None = None,
                value_type: str = "double") -> DataFrame:
    """Unpivot ``columns`` into (``column_name``, ``value``) rows, one per cell."""
    cols = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value"))
            for c in columns]
    out = df.select(F.explode(F.array(*cols)).alias("r")).select("r.*")
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "*")
    return out


def numeric_columns(df: DataFrame) -> list[str]:
    return select_by_kind(df, "numeric").columns


def numeric_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """min, mean, median (interpolated) and max of every numeric column of the tables.

    All numeric cells of all tables are unpivoted into one long table and summarised
    with a single grouped aggregate plus one exact-quantile plan keyed by
    (table_name, column_name).  Columns without values keep a row of NULLs.
    """
    spark = next(iter(tables.values())).sparkSession
    catalog = [(t, c) for t, df in tables.items() for c in numeric_columns(df)]
    parts = [long_values(df, numeric_columns(df), t) for t, df in tables.items() if numeric_columns(df)]
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    long = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    by = ["table_name", "column_name"]
    stats = exact_quantiles(long, "value", {"median": 0.5}, by, few_groups=True, extra_aggs={
        "min": F.min("_v"), "mean": F.avg("_v"), "max": F.max("_v")})
    names = spark.createDataFrame(catalog, "table_name string, column_name string")
    return names.join(stats, by, "left").select(*by, "min", "mean", "median", "max")


def missing_cells(df: DataFrame, table_name: str) -> DataFrame:
    """cells, missing_cells (NULL, NaN, +-inf, '') and their share for one table."""
    flags = [F.when(is_missing_cell(f.name, f.dataType.simpleString()), 1).otherwise(0)
             for f in df.schema.fields]
    per_row = sum(flags[1:], flags[0]) if flags else F.lit(0)
    ncol = len(df.schema.fields)
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), F.sum(per_row).alias("_miss"))
    cells = (F.col("_rows") * F.lit(ncol)).cast("bigint")
    return agg.select(F.lit(table_name).alias("table_name"), cells.alias("cells"),
                      F.coalesce(F.col("_miss"), F.lit(0)).cast("bigint").alias("missing_cells"),
                      F.when(cells > 0, F.coalesce(F.col("_miss"), F.lit(0)) / cells).alias("share"))
