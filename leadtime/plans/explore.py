"""Exploration jobs: the wider exploration table and the distributions analysts inspect
before modelling (histograms, box-plot figures, outlier fences, profiles, stage counts).

The exploration table keeps delivered orders whose delivery took at most 28.5 days,
their first order line, both postal prefixes, the first geolocation point of the
customer's prefix (in file order) and the purchase weekday.  There is no date filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.functions.columns import weekday_name
from leadtime.operators.distribution import box_stats, equal_width_histogram, tukey_fences
from leadtime.operators.filters import first_item_only, status_equals, threshold_trim
from leadtime.operators.geo import zip_first_points
from leadtime.operators.profile import long_values, profile_counts
from leadtime.operators.quantiles import exact_quantiles
from leadtime.plans import defaults as D
from leadtime.plans.prepare import label_orders
from leadtime.sources.tables import read_source

EXPLORATION_COLUMNS = (
    "order_id", "customer_id", "order_purchase_timestamp", "delivery_time", "seller_id", "price",
    "seller_zip_code_prefix", "customer_zip_code_prefix", "customer_lat", "customer_lng",
    "purchase_weekday_name")


def _labelled_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = read_source(spark, source_dir, "shop_orders").select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_delivered_customer_date")
    return label_orders(orders)


def _clean_orders(labelled: DataFrame, max_days: float) -> DataFrame:
    """Delivered orders whose delivery took at most ``max_days`` (NULL labels drop out)."""
    return status_equals(threshold_trim(labelled, "delivery_time", max_days), "order_status", "delivered")


def _first_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    items = read_source(spark, source_dir, "order_items").select(
        "order_id", "order_item_id", "seller_id", "price")
    return first_item_only(items, "order_item_id")


def build_exploration_dataset(spark: SparkSession, source_dir: str,
                              max_days: float = D.EXPLORATION_MAX_DAYS) -> DataFrame:
    """The exploration table as a lazy plan, one row per (order row, first line)."""
    orders = _clean_orders(_labelled_orders(spark, source_dir), max_days)
    lines = _first_lines(spark, source_dir)
    sellers = read_source(spark, source_dir, "sellers").select("seller_id", "seller_zip_code_prefix")
    customers = read_source(spark, source_dir, "shop_customers").select(
        "customer_id", "customer_zip_code_prefix")
    points = zip_first_points(read_source(spark, source_dir, "geolocation", with_file_order=True)).select(
        F.col("geolocation_zip_code_prefix").alias("customer_zip_code_prefix"),
        F.col("geolocation_lat").alias("customer_lat"), F.col("geolocation_lng").alias("customer_lng"))
    joined = (orders.join(customers, "customer_id")
              .join(points, "customer_zip_code_prefix")
              .join(lines, "order_id")
              .join(sellers, "seller_id"))
    return joined.select(
        "order_id", "customer_id", F.col("purchased").alias("order_purchase_timestamp"),
        "delivery_time", "seller_id", "price", "seller_zip_code_prefix", "customer_zip_code_prefix",
        "customer_lat", "customer_lng", weekday_name("purchased").alias("purchase_weekday_name"))


def exploration_stage_counts(spark: SparkSession, source_dir: str,
                             max_days: float = D.EXPLORATION_MAX_DAYS) -> DataFrame:
    """Rows left after each cleaning and join step of the exploration build, in build
    order: drop labels over 28.5 days (NULL survives), drop NULL labels, keep
    delivered orders, keep first lines, join lines, join sellers and customers, join
    locations.

    Order-level steps are conditional counts of one aggregate; the line-level joins are
    conditional counts over the lines of the kept orders, left-joined to each dimension.
    """
    labelled = _labelled_orders(spark, source_dir)
    not_over = F.col("delivery_time").isNull() | (F.col("delivery_time") <= F.lit(max_days))
    labelled_ok = not_over & F.col("delivery_time").isNotNull()
    delivered = labelled_ok & (F.col("order_status") == F.lit("delivered"))
    order_counts = labelled.agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(not_over).alias("drop_over_28_5"),
        F.count_if(labelled_ok).alias("drop_null_label"), F.count_if(delivered).alias("delivered_only"))
    line_count = _first_lines(spark, source_dir).agg(F.count(F.lit(1)).alias("first_lines"))

    lines = _first_lines(spark, source_dir)
    sellers = read_source(spark, source_dir, "sellers").select("seller_id", F.lit(True).alias("_s"))
    customers = read_source(spark, source_dir, "shop_customers").select(
        "customer_id", "customer_zip_code_prefix", F.lit(True).alias("_c"))
    prefixes = zip_first_points(read_source(spark, source_dir, "geolocation", with_file_order=True)) \
        .select(F.col("geolocation_zip_code_prefix").alias("customer_zip_code_prefix"),
                F.lit(True).alias("_g"))
    joined = (labelled.where(delivered).select("order_id", "customer_id")
              .join(lines, "order_id")
              .join(sellers, "seller_id", "left")
              .join(customers, "customer_id", "left")
              .join(prefixes, "customer_zip_code_prefix", "left"))
    sc = F.col("_s").isNotNull() & F.col("_c").isNotNull()
    join_counts = joined.agg(F.count(F.lit(1)).alias("join_lines"),
                             F.count_if(sc).alias("join_sellers_customers"),
                             F.count_if(sc & F.col("_g").isNotNull()).alias("join_geolocation"))
    stages = ["orders", "drop_over_28_5", "drop_null_label", "delivered_only", "first_lines",
              "join_lines", "join_sellers_customers", "join_geolocation"]

    def stacked(df: DataFrame, names: list[str]) -> DataFrame:
        rows = F.explode(F.array(*[F.struct(
            F.lit(s).alias("stage"), F.lit(stages.index(s) + 1).alias("stage_order"),
            F.col(s).cast("bigint").alias("row_count")) for s in names]))
        return df.select(rows.alias("r")).select("r.*")

    return (stacked(order_counts, stages[:4]).unionByName(stacked(line_count, stages[4:5]))
            .unionByName(stacked(join_counts, stages[5:])))


# ---------------------------------------------------------------- distributions

def _order_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return _labelled_orders(spark, source_dir).where(F.col("delivery_time").isNotNull())


def delivery_time_outlier_fences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tukey fences of the delivery days of every order row and the rows outside them."""
    return tukey_fences(_order_labels(spark, source_dir), "delivery_time", small_domain=True).select(
        "q1", "q3", "lower_fence", "upper_fence", "below", "above")


def delivery_time_histogram(spark: SparkSession, source_dir: str, bins: int = 80) -> DataFrame:
    """Order delivery days in 80 equal-width bins."""
    return equal_width_histogram(_order_labels(spark, source_dir), "delivery_time", bins)


def delivery_time_histogram_by_status(spark: SparkSession, source_dir: str, bins: int = 30) -> DataFrame:
    """Delivery days per order status in 30 bins on edges shared by all statuses."""
    return equal_width_histogram(_order_labels(spark, source_dir), "delivery_time", bins,
                                 by=["order_status"])


def order_item_number_histogram(spark: SparkSession, source_dir: str, bins: int = 80) -> DataFrame:
    """Order line numbers in 80 equal-width bins."""
    items = read_source(spark, source_dir, "order_items").select("order_item_id")
    return equal_width_histogram(items, "order_item_id", bins)


def price_histogram(spark: SparkSession, source_dir: str, bins: int = 80,
                    max_days: float = D.EXPLORATION_MAX_DAYS) -> DataFrame:
    """Line price of delivered first lines in 80 equal-width bins."""
    orders = _clean_orders(_labelled_orders(spark, source_dir), max_days).select("order_id")
    priced = orders.join(_first_lines(spark, source_dir), "order_id")
    return equal_width_histogram(priced, "price", bins)


def delivery_time_box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot figures of delivery days per order status, plus one overall row with a
    NULL status."""
    labels = _order_labels(spark, source_dir)
    cols = ["n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"]
    per_status = box_stats(labels, "delivery_time", ["order_status"], small_domain=True).select(
        "order_status", *cols)
    overall = box_stats(labels, "delivery_time", small_domain=True).select(
        F.lit(None).cast("string").alias("order_status"), *cols)
    return per_status.unionByName(overall).select(
        "order_status", F.col("n").cast("bigint"), "q1", "median", "q3", "whisker_low",
        "whisker_high", F.col("outliers").cast("bigint"))


def delivery_time_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot figures of delivery days per purchase weekday on the exploration table."""
    explore = build_exploration_dataset(spark, source_dir)
    return box_stats(explore, "delivery_time", ["purchase_weekday_name"], small_domain=True).select(
        "purchase_weekday_name", F.col("n").cast("bigint"), "mean", "q1", "median", "q3",
        "whisker_low", "whisker_high", F.col("outliers").cast("bigint"))


def exploration_outlier_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tukey fences and outside counts of each numeric measure of the exploration table.

    The four measures are unpivoted into one long table, so a single fence plan keyed by
    column name serves them all.
    """
    explore = build_exploration_dataset(spark, source_dir)
    long = long_values(explore, ["delivery_time", "price", "customer_lat", "customer_lng"])
    return tukey_fences(long, "value", ["column_name"], few_groups=True).select(
        "column_name", "q1", "q3", "lower_fence", "upper_fence", "below", "above")


def exploration_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of every exploration-table column with min, mean, median and max of the
    numeric ones."""
    explore = build_exploration_dataset(spark, source_dir)
    counts = profile_counts(explore, None, "exact")
    numeric = [f.name for f in explore.schema.fields
               if f.dataType.simpleString() in ("int", "bigint", "double")]
    long = long_values(explore, numeric).where(F.col("value").isNotNull())
    stats = exact_quantiles(long, "value", {"median": 0.5}, ["column_name"], few_groups=True, extra_aggs={
        "min": F.min("_v"), "mean": F.avg("_v"), "max": F.max("_v")}).drop("n")
    return counts.join(stats, "column_name", "left").select(
        "column_name", "data_type", "non_null", "missing", "distinct_values", "row_count",
        "min", "mean", "median", "max")


# ------------------------------------------------------------ SQL statements of the results
# Plain SQL statements of what the jobs above return, over the source tables registered
# as views under their own names.

_LABELS_SQL = """
labels AS (
  SELECT order_id, customer_id, order_status,
         CAST(order_purchase_timestamp AS TIMESTAMP) AS purchased,
         (date_diff('microsecond', CAST(order_purchase_timestamp AS TIMESTAMP),
                    CAST(order_delivered_customer_date AS TIMESTAMP))
          - (((date_diff('microsecond', CAST(order_purchase_timestamp AS TIMESTAMP),
                         CAST(order_delivered_customer_date AS TIMESTAMP)) % 86400000000)
              + 86400000000) % 86400000000)) // 86400000000 AS delivery_time
  FROM shop_orders)"""


def _histogram_sql(values_cte: str, bins: int) -> str:
    return f"""WITH {values_cte},
edges AS (SELECT min(v) AS lo, max(v) AS hi FROM vals),
grid AS (SELECT b.range AS bin FROM edges, range(1, (CASE WHEN hi > lo THEN {bins} ELSE 1 END) + 1) b
         WHERE lo IS NOT NULL),
binned AS (
  SELECT CASE WHEN hi > lo THEN least(CAST(floor((v - lo) / ((hi - lo) / {bins}.0)) AS BIGINT) + 1, {bins})
              ELSE 1 END AS raw, v, lo, hi
  FROM vals, edges),
fixed AS (
  SELECT CASE WHEN hi > lo AND raw > 1 AND v < lo + (raw - 1) * ((hi - lo) / {bins}.0) THEN raw - 1
              WHEN hi > lo AND raw < {bins} AND v >= lo + raw * ((hi - lo) / {bins}.0) THEN raw + 1
              ELSE raw END AS bin
  FROM binned)
SELECT CAST(g.bin AS INTEGER) AS bin,
       CASE WHEN hi > lo THEN lo + (g.bin - 1) * ((hi - lo) / {bins}.0) ELSE lo END AS lower,
       CASE WHEN hi > lo THEN lo + g.bin * ((hi - lo) / {bins}.0) ELSE lo END AS upper,
       (SELECT count(*) FROM fixed f WHERE f.bin = g.bin) AS rows
FROM grid g, edges"""


DELIVERY_TIME_HISTOGRAM_SQL = _histogram_sql(
    _LABELS_SQL + ",\nvals AS (SELECT CAST(delivery_time AS DOUBLE) AS v FROM labels WHERE delivery_time IS NOT NULL)",
    80)

ORDER_ITEM_NUMBER_HISTOGRAM_SQL = _histogram_sql(
    "vals AS (SELECT CAST(order_item_id AS DOUBLE) AS v FROM order_items WHERE order_item_id IS NOT NULL)", 80)

PRICE_HISTOGRAM_SQL = _histogram_sql(
    _LABELS_SQL + """,
vals AS (SELECT CAST(i.price AS DOUBLE) AS v FROM labels l JOIN order_items i ON i.order_id = l.order_id
         WHERE l.delivery_time <= 28.5 AND l.order_status = 'delivered' AND i.order_item_id <= 1
           AND i.price IS NOT NULL AND NOT isnan(i.price))""", 80)

DELIVERY_TIME_HISTOGRAM_BY_STATUS_SQL = "WITH" + _LABELS_SQL + """,
vals AS (SELECT order_status, CAST(delivery_time AS DOUBLE) AS v FROM labels WHERE delivery_time IS NOT NULL),
edges AS (SELECT min(v) AS lo, max(v) AS hi FROM vals),
statuses AS (SELECT DISTINCT order_status FROM vals),
grid AS (SELECT s.order_status, b.range AS bin
         FROM statuses s, edges, range(1, (CASE WHEN hi > lo THEN 30 ELSE 1 END) + 1) b),
binned AS (
  SELECT order_status, v, lo, hi,
         CASE WHEN hi > lo THEN least(CAST(floor((v - lo) / ((hi - lo) / 30.0)) AS BIGINT) + 1, 30)
              ELSE 1 END AS raw
  FROM vals, edges),
fixed AS (
  SELECT order_status,
         CASE WHEN hi > lo AND raw > 1 AND v < lo + (raw - 1) * ((hi - lo) / 30.0) THEN raw - 1
              WHEN hi > lo AND raw < 30 AND v >= lo + raw * ((hi - lo) / 30.0) THEN raw + 1
              ELSE raw END AS bin
  FROM binned)
SELECT g.order_status, CAST(g.bin AS INTEGER) AS bin,
       CASE WHEN hi > lo THEN lo + (g.bin - 1) * ((hi - lo) / 30.0) ELSE lo END AS lower,
       CASE WHEN hi > lo THEN lo + g.bin * ((hi - lo) / 30.0) ELSE lo END AS upper,
       (SELECT count(*) FROM fixed f WHERE f.bin = g.bin AND f.order_status = g.order_status) AS rows
FROM grid g, edges"""

DELIVERY_TIME_OUTLIER_FENCES_SQL = "WITH" + _LABELS_SQL + """,
q AS (SELECT quantile_cont(delivery_time, 0.25) AS q1, quantile_cont(delivery_time, 0.75) AS q3 FROM labels),
f AS (SELECT q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT q1, q3, lower_fence, upper_fence,
       (SELECT count(*) FROM labels WHERE delivery_time < lower_fence) AS below,
       (SELECT count(*) FROM labels WHERE delivery_time > upper_fence) AS above
FROM f"""

DELIVERY_TIME_BOX_STATS_SQL = "WITH" + _LABELS_SQL + """,
vals AS (SELECT order_status AS grp, delivery_time AS v FROM labels WHERE delivery_time IS NOT NULL
         UNION ALL
         SELECT NULL AS grp, delivery_time AS v FROM labels WHERE delivery_time IS NOT NULL),
q AS (SELECT grp, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3
      FROM vals GROUP BY grp),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.grp AS order_status, f.n, f.q1, f.median, f.q3,
       CAST(min(CASE WHEN v >= lo THEN v END) AS DOUBLE) AS whisker_low,
       CAST(max(CASE WHEN v <= hi THEN v END) AS DOUBLE) AS whisker_high,
       count(CASE WHEN v < lo OR v > hi THEN 1 END) AS outliers
FROM f JOIN vals ON vals.grp IS NOT DISTINCT FROM f.grp
GROUP BY f.grp, f.n, f.q1, f.median, f.q3"""
