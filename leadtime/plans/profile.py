"""Source-table profiling and validation jobs.

They run over all eleven marketplace sources.  Each table is profiled with one
aggregate pass; the per-table results are small and are unioned into one report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.functions.columns import parse_timestamp, strict_timestamp, wall_clock_micros
from leadtime.operators.distribution import tukey_fences
from leadtime.operators import profile as prof
from leadtime.operators.profile import column_kind, long_values, missing_cells
from leadtime.operators.quantiles import approx_quantiles, exact_quantiles
from leadtime.session import content_key, store_root
from leadtime.sources import store
from leadtime.sources.schemas import SOURCE_TABLES, TIMESTAMP_SUFFIXES
from leadtime.sources.tables import read_source, read_sources, source_format, source_path

ORDER_TIMESTAMP_COLUMNS = ("order_purchase_timestamp", "order_approved_at",
                           "order_delivered_carrier_date", "order_delivered_customer_date",
                           "order_estimated_delivery_date")

CATEGORY_COLUMNS = (("shop_orders", "order_status"), ("order_payments", "payment_type"),
                    ("sellers", "seller_state"), ("shop_customers", "customer_state"),
                    ("products", "product_category_name"))


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile(spark: SparkSession, source_dir: str, samples: int = 3) -> DataFrame:
    """Type, non-null, missing and exact distinct counts, row count and sample values of
    every column of every source table."""
    tables = read_sources(spark, source_dir)
    return prof.column_profile(tables, samples).select(
        "table_name", "column_name", "data_type", "non_null", "missing", "distinct_values",
        "row_count", *[f"sample_{k}" for k in range(1, samples + 1)])


def approx_column_profile(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """The column profile with HyperLogLog++ distinct estimates (relative standard
    deviation ``rsd``), for tables too large for exact distinct counts."""
    tables = read_sources(spark, source_dir)
    return prof.profile_tables(tables, "approx", rsd).select(
        "table_name", "column_name", "data_type", "non_null", "missing", "row_count",
        F.col("distinct_values").alias("distinct_estimate"))


def typed_column_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each source column with its 1-based position and kind (numeric, string, other).

    Parquet files are listed by the schema stored in them, so a file that differs from the
    declared one shows.  CSV files store no types and are listed as declared.
    """
    rows = []
    for name in SOURCE_TABLES:
        if source_format(spark, source_dir, name) == "parquet":
            df = spark.read.parquet(source_path(source_dir, name))
        else:
            df = read_source(spark, source_dir, name)
        for pos, f in enumerate(df.schema.fields, start=1):
            rows.append((name, f.name, pos, column_kind(f.dataType)))
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, kind string")


def distinct_category_values(spark: SparkSession, source_dir: str,
                             columns=CATEGORY_COLUMNS) -> DataFrame:
    """Every distinct value (NULL included) of the categorical columns with its row count."""
    parts = []
    for table, column in columns:
        df = read_source(spark, source_dir, table)
        parts.append(df.groupBy(F.col(column).cast("string").alias("value")).agg(
            F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "rows"))
    return _union_all(parts)


def numeric_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """min, mean, median and max of every numeric column of the source tables."""
    return prof.numeric_summary(read_sources(spark, source_dir))


def _micros_to_ntz(micros):
    """Wall-clock microseconds since 1970-01-01 -> TIMESTAMP_NTZ, truncated to seconds."""
    day = F.lit(86_400_000_000)
    days = F.floor(micros / day).cast("int")
    seconds = F.floor((micros - days.cast("double") * day) / F.lit(1_000_000)).cast("int")
    date = F.date_add(F.lit("1970-01-01").cast("date"), days)
    return date.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def timestamp_summary(spark: SparkSession, source_dir: str,
                      columns=ORDER_TIMESTAMP_COLUMNS) -> DataFrame:
    """Count, mean, min, quartiles and max of each order timestamp column.

    Times become wall-clock microseconds (no time zone involved), are unpivoted into one
    long table and summarised by one grouped aggregate and one exact-quantile plan.
    """
    orders = read_source(spark, source_dir, "shop_orders")
    micros = orders.select(*[wall_clock_micros(parse_timestamp(c)).alias(c) for c in columns])
    long = long_values(micros, list(columns), value_type="double").where(F.col("value").isNotNull())
    qs = exact_quantiles(long, "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75}, ["column_name"], few_groups=True,
                         extra_aggs={"mean": F.avg("_v"), "min": F.min("_v"), "max": F.max("_v")})
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    joined = names.join(qs, "column_name", "left")
    return joined.select(
        "column_name", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        *[_micros_to_ntz(F.col(c)).alias(c) for c in ("mean", "min", "p25", "p50", "p75", "max")])


def source_missing_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing cells (NULL, NaN, +-infinity, empty text) per source table and their share."""
    return _union_all([missing_cells(df, name) for name, df in read_sources(spark, source_dir).items()])


def table_preview(spark: SparkSession, source_dir: str, table: str = "shop_orders", n: int = 5) -> DataFrame:
    """The first ``n`` rows ordered by every column ascending, NULLs first.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of ``n`` rows
    per partition, so the table is never sorted as a whole.
    """
    df = read_source(spark, source_dir, table)
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)


def coordinate_outlier_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tukey fences of latitude and longitude within each state and the points outside."""
    geo = read_source(spark, source_dir, "geolocation").select(
        "geolocation_state", "geolocation_lat", "geolocation_lng")
    long = geo.select("geolocation_state", F.explode(F.array(
        F.struct(F.lit("geolocation_lat").alias("column_name"), F.col("geolocation_lat").alias("value")),
        F.struct(F.lit("geolocation_lng").alias("column_name"), F.col("geolocation_lng").alias("value"))
    )).alias("r")).select("geolocation_state", "r.*")
    by = ["geolocation_state", "column_name"]
    fences = tukey_fences(long, "value", by, few_groups=True)
    rows = long.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"))
    return rows.join(fences.drop("n"), by, "left").select(
        *by, F.col("rows").cast("bigint").alias("n"), "q1", "q3", "lower_fence", "upper_fence",
        F.coalesce("below", F.lit(0)).cast("bigint").alias("below"),
        F.coalesce("above", F.lit(0)).cast("bigint").alias("above"))


def approx_box_stats(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of latitude and longitude per postal prefix.

    ``percentile_approx`` keeps a bounded sketch per (prefix, column) group and merges
    partial sketches across tasks, so even a prefix holding a tenth of all points costs
    constant memory.  ``n`` is exact.
    """
    geo = read_source(spark, source_dir, "geolocation").select(
        "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng")
    long = geo.select("geolocation_zip_code_prefix", F.explode(F.array(
        F.struct(F.lit("geolocation_lat").alias("column_name"), F.col("geolocation_lat").alias("value")),
        F.struct(F.lit("geolocation_lng").alias("column_name"), F.col("geolocation_lng").alias("value"))
    )).alias("r")).select("geolocation_zip_code_prefix", "r.*")
    return approx_quantiles(long, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75},
                            ["geolocation_zip_code_prefix", "column_name"], accuracy).select(
        "geolocation_zip_code_prefix", "column_name", F.col("n").cast("bigint"), "q1", "median", "q3")


# ---------------------------------------------------------------- validation

def _problems(df: DataFrame) -> list:
    """(column_name, problem, predicate) for the per-cell checks of one table."""
    checks = []
    first = df.columns[0]
    for f in df.schema.fields:
        if f.dataType.simpleString() == "string" and f.name.endswith(TIMESTAMP_SUFFIXES):
            bad = F.col(f.name).isNotNull() & strict_timestamp(f.name).isNull()
            checks.append((f.name, "bad_timestamp", bad))
    checks.append((first, "null_key", F.col(first).isNull()))
    return checks


ORDER_COLUMNS = ("_file_path", "_row_index")


def quarantine_rows(df: DataFrame) -> DataFrame:
    """The offending rows of one table with ``column_name`` and ``problem``.

    ``df`` carries the file-order columns of ``read_source(with_file_order=True)``.
    Per-cell problems are a filter over an exploded list of failed checks.  Repeated
    rows: one grouping by every column finds the rows with more than one copy and the
    first copy of each (the smallest file position).  Only these go back to the data,
    where every later copy is a repeat.  They are few in a sound table, so adaptive
    execution broadcasts them; when they are many it splits the copies of a hot row.
    """
    cols = [c for c in df.columns if c not in ORDER_COLUMNS]
    data = df.select(*cols)
    checks = _problems(data)
    failed = F.filter(F.array(*[F.when(pred, F.struct(F.lit(c).alias("column_name"),
                                                      F.lit(p).alias("problem")))
                                for c, p, pred in checks]), lambda x: x.isNotNull())
    cell = data.select("*", F.explode(failed).alias("_p")).select(*cols, "_p.column_name", "_p.problem")
    place = F.struct(*ORDER_COLUMNS)
    repeated = df.groupBy(*cols).agg(F.min(place).alias("_first"), F.count(F.lit(1)).alias("_copies")).where(
        "_copies > 1")
    same_row = [F.col(f"row.{c}").eqNullSafe(F.col(f"repeated.{c}")) for c in cols]
    copies = (df.withColumn("_place", place).alias("row").join(repeated.alias("repeated"), same_row)
              .where("_place <> _first")
              .select(*[f"row.{c}" for c in cols], F.lit(None).cast("string").alias("column_name"),
                      F.lit("repeated_row").alias("problem")))
    return cell.unionByName(copies)


def validate_sources(spark: SparkSession, source_dir: str, root: str | None = None,
                     write_quarantine: bool = True) -> DataFrame:
    """Unparsable timestamps, NULL keys and repeated rows per source table.

    Offending rows are written, with their problem, to one quarantine table per source
    (a new stored version per run); the summary counts the quarantined rows.
    """
    root = root or store_root(spark)
    parts = []
    for name, df in read_sources(spark, source_dir, with_file_order=True).items():
        bad = quarantine_rows(df)
        if write_quarantine:
            bad = store.write_table(bad, f"{root}/quarantine/{content_key(source_dir)}/{name}")
        parts.append(bad.groupBy("column_name", "problem").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), "column_name", "problem",
                             F.col("rows").cast("bigint")))
    return _union_all(parts)


# ------------------------------------------------------------ SQL statements of the results
# Plain SQL statements of what some jobs above return, over the source tables
# registered as views under their own names.

DISTINCT_CATEGORY_VALUES_SQL = """
SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, order_status AS value, count(*) AS rows
FROM shop_orders GROUP BY 3
UNION ALL SELECT 'order_payments', 'payment_type', payment_type, count(*) FROM order_payments GROUP BY 3
UNION ALL SELECT 'sellers', 'seller_state', seller_state, count(*) FROM sellers GROUP BY 3
UNION ALL SELECT 'shop_customers', 'customer_state', customer_state, count(*) FROM shop_customers GROUP BY 3
UNION ALL SELECT 'products', 'product_category_name', product_category_name, count(*) FROM products GROUP BY 3"""

TABLE_PREVIEW_SQL = """
SELECT * FROM shop_orders
ORDER BY order_id NULLS FIRST, customer_id NULLS FIRST, order_status NULLS FIRST,
         order_purchase_timestamp NULLS FIRST, order_approved_at NULLS FIRST,
         order_delivered_carrier_date NULLS FIRST, order_delivered_customer_date NULLS FIRST,
         order_estimated_delivery_date NULLS FIRST
LIMIT 5"""

COORDINATE_OUTLIER_COUNTS_SQL = """
WITH vals AS (
  SELECT geolocation_state, 'geolocation_lat' AS column_name, geolocation_lat AS v FROM geolocation
  UNION ALL
  SELECT geolocation_state, 'geolocation_lng', geolocation_lng FROM geolocation),
q AS (SELECT geolocation_state, column_name, count(*) AS n, quantile_cont(v, 0.25) AS q1,
             quantile_cont(v, 0.75) AS q3
      FROM vals GROUP BY 1, 2),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.geolocation_state, f.column_name, f.n, f.q1, f.q3, f.lower_fence, f.upper_fence,
       count(CASE WHEN v < lower_fence THEN 1 END) AS below,
       count(CASE WHEN v > upper_fence THEN 1 END) AS above
FROM f JOIN vals USING (geolocation_state, column_name)
GROUP BY ALL"""

TIMESTAMP_SUMMARY_SQL = """
WITH vals AS (
  SELECT 'order_purchase_timestamp' AS column_name, TRY_CAST(order_purchase_timestamp AS TIMESTAMP) AS t FROM shop_orders
  UNION ALL SELECT 'order_approved_at', TRY_CAST(order_approved_at AS TIMESTAMP) FROM shop_orders
  UNION ALL SELECT 'order_delivered_carrier_date', TRY_CAST(order_delivered_carrier_date AS TIMESTAMP) FROM shop_orders
  UNION ALL SELECT 'order_delivered_customer_date', TRY_CAST(order_delivered_customer_date AS TIMESTAMP) FROM shop_orders
  UNION ALL SELECT 'order_estimated_delivery_date', TRY_CAST(order_estimated_delivery_date AS TIMESTAMP) FROM shop_orders),
e AS (SELECT column_name, epoch_us(t) AS us FROM vals)
SELECT column_name, count(us) AS n,
       date_trunc('second', make_timestamp(CAST(floor(avg(us)) AS BIGINT))) AS mean,
       date_trunc('second', make_timestamp(min(us))) AS min,
       date_trunc('second', make_timestamp(CAST(floor(quantile_cont(us, 0.25)) AS BIGINT))) AS p25,
       date_trunc('second', make_timestamp(CAST(floor(quantile_cont(us, 0.5)) AS BIGINT))) AS p50,
       date_trunc('second', make_timestamp(CAST(floor(quantile_cont(us, 0.75)) AS BIGINT))) AS p75,
       date_trunc('second', make_timestamp(max(us))) AS max
FROM e GROUP BY column_name"""
