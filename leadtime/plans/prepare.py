"""Preparation jobs: the labelled delivery table, its train / validation split and the
reports that explain where rows are lost.

The delivery table has one row per (order row, order line) for orders bought in the
preparation window whose delivery took at most the window's 95th-percentile number of
days, with the seller's postal prefix, the customer's location (the centroid of the
customer's postal prefix) and the whole-day label.

Plan shape.  The threshold is a scalar subquery over the order rows of the window (an
exact percentile over whole days, whose buffer is bounded by the number of distinct day
values).  The order-grain joins run first: orders with customers on ``customer_id``
(both large, one sort-merge shuffle), then the prefix centroids, which have one row per
postal prefix and which adaptive execution broadcasts when the materialised side is
small; then order lines on ``order_id`` (the second large shuffle) and sellers (one row
per seller, broadcast the same way).  Filters and column pruning reach the Parquet
scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.functions.columns import date_lit, elapsed_days, parse_timestamp, purchase_date
from leadtime.operators.filters import (between_dates, date_range_filter, in_date_range,
                                        threshold_trim)
from leadtime.operators.geo import zip_centroids, zip_first_points
from leadtime.operators.quantiles import exact_quantiles
from leadtime.plans import defaults as D
from leadtime.session import content_key, store_root
from leadtime.sources import store
from leadtime.sources.schemas import DELIVERY_COLUMNS
from leadtime.sources.tables import read_source

SPLIT_COLUMNS = ("split",) + DELIVERY_COLUMNS


# ---------------------------------------------------------------- order labels

def label_orders(orders: DataFrame) -> DataFrame:
    """Add typed times, the purchase date and the whole-day delivery label.

    ``purchased`` and ``delivered`` are the zone-less purchase and customer-delivery
    times, ``purchase_dt`` the date written in the purchase text, ``delivery_time`` the
    floored number of days between them (negative values kept, NULL without delivery).
    """
    purchased = parse_timestamp("order_purchase_timestamp")
    delivered = parse_timestamp("order_delivered_customer_date")
    return orders.select(
        "*",
        purchased.alias("purchased"),
        delivered.alias("delivered"),
        purchase_date("order_purchase_timestamp").alias("purchase_dt"),
        elapsed_days(purchased, delivered).alias("delivery_time"))


def order_delivery_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order row: order id, typed purchase and delivery times, purchase date, label."""
    orders = read_source(spark, source_dir, "shop_orders")
    return label_orders(orders).select("order_id", "purchased", "delivered", "purchase_dt",
                                       "delivery_time")


def orders_in_date_range(spark: SparkSession, source_dir: str, start=D.PREPARE_START,
                         end=D.PREPARE_END) -> DataFrame:
    """Order rows purchased in [start, end), end day excluded; NULL times are kept."""
    orders = read_source(spark, source_dir, "shop_orders")
    return date_range_filter(orders, parse_timestamp("order_purchase_timestamp"), start, end)


def _labelled_window(spark: SparkSession, source_dir: str, start, end) -> DataFrame:
    orders = read_source(spark, source_dir, "shop_orders").select(
        "order_id", "customer_id", "order_purchase_timestamp", "order_delivered_customer_date",
        "order_estimated_delivery_date")
    labelled = label_orders(orders)
    return date_range_filter(labelled, "purchased", start, end)


def threshold_of(window: DataFrame, q: float = D.LABEL_QUANTILE) -> DataFrame:
    """One row: ``q``, the interpolated ``threshold`` and ``n_values``.

    Whole days form a small value domain, so Spark's exact percentile is used; its
    buffer holds one entry per distinct day count whatever the number of orders.
    """
    agg = exact_quantiles(window, "delivery_time", {"threshold": q}, small_domain=True)
    return agg.select(F.lit(q).alias("q"), F.col("threshold").cast("double").alias("threshold"),
                      F.col("n").cast("bigint").alias("n_values"))


def delivery_time_threshold(spark: SparkSession, source_dir: str, start=D.PREPARE_START,
                            end=D.PREPARE_END, q: float = D.LABEL_QUANTILE) -> DataFrame:
    """The label cut the delivery table applies: the q-quantile of in-window delivery days."""
    return threshold_of(_labelled_window(spark, source_dir, start, end), q)


# ------------------------------------------------------------ location dimensions

def zip_centroid_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean coordinates of every postal prefix over all of its geolocation points."""
    return zip_centroids(read_source(spark, source_dir, "geolocation"))


def zip_first_point_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first geolocation point of every postal prefix, in file order."""
    geo = read_source(spark, source_dir, "geolocation", with_file_order=True)
    return zip_first_points(geo)


# ---------------------------------------------------------------- delivery table

def _dimensions(spark: SparkSession, source_dir: str):
    items = read_source(spark, source_dir, "order_items").select("order_id", "seller_id")
    sellers = read_source(spark, source_dir, "sellers").select("seller_id", "seller_zip_code_prefix")
    customers = read_source(spark, source_dir, "shop_customers").select(
        "customer_id", "customer_zip_code_prefix")
    centroids = zip_centroid_table(spark, source_dir).select(
        F.col("geolocation_zip_code_prefix").alias("customer_zip_code_prefix"),
        F.col("lat").alias("customer_lat"), F.col("lng").alias("customer_lng"))
    return items, sellers, customers, centroids


def located_lines(spark: SparkSession, source_dir: str, orders: DataFrame) -> DataFrame:
    """The lines of ``orders`` (``order_id``, ``customer_id`` and whatever else) with the order's
    columns, the customer's location and the seller's postal prefix.

    Lines without a match in one of the tables drop out.
    """
    items, sellers, customers, centroids = _dimensions(spark, source_dir)
    return (orders.join(customers, "customer_id")
            .join(centroids, "customer_zip_code_prefix")
            .join(items, "order_id")
            .join(sellers, "seller_id"))


def build_delivery_dataset(spark: SparkSession, source_dir: str, start=D.PREPARE_START,
                           end=D.PREPARE_END, q: float = D.LABEL_QUANTILE,
                           threshold=None, keep_threshold: bool = False,
                           extra: dict[str, Column] | None = None) -> DataFrame:
    """The delivery table as a lazy plan (nothing stored).

    ``threshold`` overrides the quantile cut with a fixed number or scalar Column.  ``extra`` names
    further columns, computed from the row's own order before any join.
    """
    window = _labelled_window(spark, source_dir, start, end)
    if threshold is None:
        threshold = threshold_of(window, q).select("threshold").scalar()
    kept = threshold_trim(window, "delivery_time", threshold).select(
        "order_id", "customer_id", "delivery_time", "purchase_dt", *[c.alias(n) for n, c in (extra or {}).items()])
    joined = located_lines(spark, source_dir, kept)
    cols = [F.col(c) for c in (*DELIVERY_COLUMNS, *(extra or {}))]
    if keep_threshold:
        cols.append((threshold if not isinstance(threshold, (int, float)) else F.lit(threshold))
                    .cast("double").alias("threshold_used"))
    return joined.select(*cols)


def delivery_table_dir(spark: SparkSession, source_dir: str, start, end, q, root=None) -> str:
    root = root or store_root(spark)
    return f"{root}/delivery/{content_key(source_dir, start, end, q)}"


def prepare_delivery_dataset(spark: SparkSession, source_dir: str, start=D.PREPARE_START,
                             end=D.PREPARE_END, q: float = D.LABEL_QUANTILE, root: str | None = None,
                             overwrite: bool = False) -> DataFrame:
    """Build and store the delivery table, reusing a complete stored copy unless asked.

    The stored table lives under ``root`` (default: the session's shared store), keyed
    by the source folder and the parameters.
    """
    table_dir = delivery_table_dir(spark, source_dir, start, end, q, root)
    return store.read_or_build(
        spark, table_dir, lambda: _date_ordered(build_delivery_dataset(spark, source_dir, start, end, q)),
        overwrite=overwrite)


def _date_ordered(df: DataFrame) -> DataFrame:
    """Rows sorted by purchase date within each write task (no shuffle).

    Readers filter the stored table by purchase-date ranges (splits, backfill weeks);
    with each file's row groups in date order, Parquet min/max statistics let those
    pushed-down filters skip row groups instead of decoding them.
    """
    return df.sortWithinPartitions("purchase_dt")


# ------------------------------------------------------------------ the split

def split_rows(delivery: DataFrame, train=(D.TRAIN_START, D.TRAIN_END),
               valid=(D.VALID_START, D.VALID_END)) -> tuple[DataFrame, DataFrame]:
    """Training and validation rows by inclusive purchase-date ranges (open if None)."""
    tr = delivery.where(between_dates("purchase_dt", *train)).select(*DELIVERY_COLUMNS)
    va = delivery.where(between_dates("purchase_dt", *valid)).select(*DELIVERY_COLUMNS)
    return tr, va


def _split_dirs(spark, source_dir, start, end, q, train, valid, root=None):
    base = delivery_table_dir(spark, source_dir, start, end, q, root)
    key = content_key(*train, *valid)
    return f"{base}/splits/{key}/train", f"{base}/splits/{key}/valid"


def train_valid_tables(spark: SparkSession, source_dir: str, start=D.PREPARE_START,
                       end=D.PREPARE_END, q: float = D.LABEL_QUANTILE,
                       train=(D.TRAIN_START, D.TRAIN_END), valid=(D.VALID_START, D.VALID_END),
                       root: str | None = None, overwrite: bool = False) -> tuple[DataFrame, DataFrame]:
    """The stored training and validation tables, built from the stored delivery table.

    The split is skipped when both tables already exist complete.
    """
    train_dir, valid_dir = _split_dirs(spark, source_dir, start, end, q, train, valid, root)
    if not overwrite:
        tr, va = store.read_table(spark, train_dir), store.read_table(spark, valid_dir)
        if tr is not None and va is not None:
            return tr, va
    delivery = prepare_delivery_dataset(spark, source_dir, start, end, q, root, overwrite)
    tr, va = split_rows(delivery, train, valid)
    return store.write_table(_date_ordered(tr), train_dir), store.write_table(_date_ordered(va), valid_dir)


def _labelled_union(tr: DataFrame, va: DataFrame) -> DataFrame:
    return (tr.select(F.lit("train").alias("split"), *DELIVERY_COLUMNS)
            .unionByName(va.select(F.lit("valid").alias("split"), *DELIVERY_COLUMNS)))


def split_train_valid(spark: SparkSession, source_dir: str, **kwargs) -> DataFrame:
    """Every training and validation row with ``split`` = 'train' or 'valid'."""
    tr, va = train_valid_tables(spark, source_dir, **kwargs)
    return _labelled_union(tr, va)


def legacy_split_train_valid(spark: SparkSession, source_dir: str, start=D.PREPARE_START,
                             end=D.PREPARE_END) -> DataFrame:
    """The earlier script split, whose range tests join their bounds with OR.

    Training is ``purchase_dt >= 2017-02-01 OR purchase_dt <= 2017-04-30`` (every dated
    row) and validation ``purchase_dt >= 2017-05-01 OR purchase_dt >= 2017-05-31`` (every
    row from 1 May); a row can land in both.  Kept to compare with earlier results.
    """
    delivery = prepare_delivery_dataset(spark, source_dir, start, end)
    d = F.col("purchase_dt")
    tr = delivery.where((d >= date_lit(D.TRAIN_START)) | (d <= date_lit(D.TRAIN_END)))
    va = delivery.where((d >= date_lit(D.VALID_START)) | (d >= date_lit(D.VALID_END)))
    return _labelled_union(tr, va)


# ---------------------------------------------------------------- refresh

def refresh_delivery_datasets(spark: SparkSession, source_dir: str, start=D.PREPARE_START,
                              end=D.PREPARE_END, q: float = D.LABEL_QUANTILE,
                              train=(D.TRAIN_START, D.TRAIN_END),
                              valid=(D.VALID_START, D.VALID_END),
                              root: str | None = None) -> DataFrame:
    """Recompute the delivery table and both splits from the current sources.

    Stored outputs are never reused: each run writes new versions and commits them, so
    readers see either the previous or the new table, and a failed run leaves the
    previous tables readable.  Returns the new training and validation rows.
    """
    table_dir = delivery_table_dir(spark, source_dir, start, end, q, root)
    delivery = store.write_table(_date_ordered(build_delivery_dataset(spark, source_dir, start, end, q)),
                                 table_dir)
    train_dir, valid_dir = _split_dirs(spark, source_dir, start, end, q, train, valid, root)
    tr, va = split_rows(delivery, train, valid)
    return _labelled_union(store.write_table(_date_ordered(tr), train_dir),
                           store.write_table(_date_ordered(va), valid_dir))


def schedule_refresh(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                     interval: str = "5 minutes", **kwargs):
    """Run ``refresh_delivery_datasets`` every ``interval`` on a Structured Streaming
    trigger; a failed run is retried at the next trigger and the stored tables stay at
    their last committed version.  Returns the ``StreamingQuery``."""
    from leadtime.streaming.schedule import run_every
    return run_every(spark, lambda: refresh_delivery_datasets(spark, source_dir, **kwargs),
                     checkpoint_dir, interval)


# ---------------------------------------------------------------- loss reports

def join_loss_report(spark: SparkSession, source_dir: str, start=D.PREPARE_START,
                     end=D.PREPARE_END, q: float = D.LABEL_QUANTILE) -> DataFrame:
    """Rows left after each stage of the delivery-table build.

    Stages: all order rows, the date filter, the label trim, then the joins with order
    lines, sellers, customers and locations in that order.  Order-level counts come from
    one aggregate over the labelled orders; line-level counts from one aggregate over
    the lines of the kept orders, left-joined to each dimension so every stage is a
    conditional count of the same rows.
    """
    orders = read_source(spark, source_dir, "shop_orders").select(
        "order_id", "customer_id", "order_purchase_timestamp", "order_delivered_customer_date",
        "order_estimated_delivery_date")
    labelled = label_orders(orders)
    in_range = in_date_range("purchased", start, end)
    threshold = threshold_of(labelled.where(in_range), q).select("threshold").scalar()
    kept_flag = in_range & (F.col("delivery_time") <= threshold)
    order_counts = labelled.agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(in_range).alias("date_filter"),
        F.count_if(kept_flag).alias("label_trim"))

    items, sellers, customers, centroids = _dimensions(spark, source_dir)
    kept = labelled.where(kept_flag).select("order_id", "customer_id")
    lines = (kept.join(items, "order_id")
             .join(sellers.withColumn("_s", F.lit(True)), "seller_id", "left")
             .join(customers.withColumn("_c", F.lit(True)), "customer_id", "left")
             .join(centroids.select("customer_zip_code_prefix", F.lit(True).alias("_g")),
                   "customer_zip_code_prefix", "left"))
    s_ok = F.col("_s").isNotNull()
    c_ok = s_ok & F.col("_c").isNotNull()
    g_ok = c_ok & F.col("_g").isNotNull()
    line_counts = lines.agg(
        F.count(F.lit(1)).alias("join_items"),
        F.count_if(s_ok).alias("join_sellers"),
        F.count_if(c_ok).alias("join_customers"),
        F.count_if(g_ok).alias("join_geolocation"))
    stages = ["orders", "date_filter", "label_trim", "join_items", "join_sellers",
              "join_customers", "join_geolocation"]

    def stacked(counts: DataFrame, names: list[str]) -> DataFrame:
        rows = F.explode(F.array(*[
            F.struct(F.lit(s).alias("stage"), F.lit(stages.index(s) + 1).alias("stage_order"),
                     F.col(s).cast("bigint").alias("row_count")) for s in names]))
        return counts.select(rows.alias("r")).select("r.*")

    return stacked(order_counts, stages[:3]).unionByName(stacked(line_counts, stages[3:]))


def unmatched_customer_prefixes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer postal prefixes with no geolocation point, with the customers and order
    rows the location join loses.

    An anti join against the distinct geolocation prefixes (one row per prefix) keeps
    the affected customers; a semi join restricts the large orders table to them before
    counting.
    """
    customers = read_source(spark, source_dir, "shop_customers").select(
        "customer_id", "customer_zip_code_prefix")
    geo_prefixes = read_source(spark, source_dir, "geolocation").select(
        F.col("geolocation_zip_code_prefix").alias("customer_zip_code_prefix")).distinct()
    lost = customers.where(F.col("customer_zip_code_prefix").isNotNull()).join(
        geo_prefixes, "customer_zip_code_prefix", "left_anti")
    per_prefix = lost.groupBy("customer_zip_code_prefix").agg(
        F.count(F.lit(1)).alias("customers"))
    orders = read_source(spark, source_dir, "shop_orders").select("customer_id")
    order_rows = orders.join(lost.distinct(), "customer_id").groupBy("customer_zip_code_prefix").agg(
        F.count(F.lit(1)).alias("order_rows"))
    return per_prefix.join(order_rows, "customer_zip_code_prefix", "left").select(
        "customer_zip_code_prefix", F.col("customers").cast("bigint"),
        F.coalesce("order_rows", F.lit(0)).cast("bigint").alias("order_rows"))


def approx_quantile_trim(spark: SparkSession, source_dir: str, start=D.PREPARE_START,
                         end=D.PREPARE_END, q: float = D.LABEL_QUANTILE,
                         accuracy: int = 10_000) -> DataFrame:
    """The delivery table cut at an approximate q-quantile, for very large histories.

    ``percentile_approx`` merges bounded sketches, so the threshold costs one pass with
    constant memory per task; its rank error is at most n / accuracy.  Every other step
    is the exact build with ``threshold_used`` as a fixed cut.
    """
    window = _labelled_window(spark, source_dir, start, end)
    threshold = window.agg(
        F.percentile_approx("delivery_time", F.lit(q), accuracy).cast("double")).scalar()
    return build_delivery_dataset(spark, source_dir, start, end, q, threshold=threshold,
                                  keep_threshold=True)


# ------------------------------------------------------------ SQL statements of the results
# Plain SQL statements of what the jobs above return, over the source tables registered
# as views under their own names.  The tests run them in an independent SQL engine and
# compare multisets with the Spark results.

_LABELLED_ORDERS_SQL = """
labelled AS (
  SELECT order_id, customer_id, order_status,
         CAST(order_purchase_timestamp AS TIMESTAMP) AS purchased,
         CAST(order_delivered_customer_date AS TIMESTAMP) AS delivered,
         CAST(substr(order_purchase_timestamp, 1, 10) AS DATE) AS purchase_dt,
         (date_diff('microsecond', CAST(order_purchase_timestamp AS TIMESTAMP),
                    CAST(order_delivered_customer_date AS TIMESTAMP))
          - (((date_diff('microsecond', CAST(order_purchase_timestamp AS TIMESTAMP),
                         CAST(order_delivered_customer_date AS TIMESTAMP)) % 86400000000)
              + 86400000000) % 86400000000)) // 86400000000 AS delivery_time
  FROM shop_orders)"""

ORDER_DELIVERY_LABELS_SQL = "WITH" + _LABELLED_ORDERS_SQL + """
SELECT order_id, purchased, delivered, purchase_dt, delivery_time FROM labelled"""

DELIVERY_CTES_SQL = "WITH" + _LABELLED_ORDERS_SQL + """,
win AS (SELECT * FROM labelled
        WHERE purchased IS NULL
           OR (purchased >= TIMESTAMP '2017-02-01 00:00:00' AND purchased < TIMESTAMP '2017-07-30 00:00:00')),
thr AS (SELECT quantile_cont(delivery_time, 0.95) AS threshold, count(delivery_time) AS n FROM win),
kept AS (SELECT win.* FROM win WHERE delivery_time <= (SELECT threshold FROM thr)),
centroid AS (SELECT geolocation_zip_code_prefix AS prefix, avg(geolocation_lat) AS lat,
                    avg(geolocation_lng) AS lng
             FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1),
delivery AS (
  SELECT s.seller_zip_code_prefix, c.lat AS customer_lat, c.lng AS customer_lng,
         k.delivery_time, k.purchase_dt
  FROM kept k
  JOIN order_items i ON i.order_id = k.order_id
  JOIN sellers s ON s.seller_id = i.seller_id
  JOIN shop_customers cu ON cu.customer_id = k.customer_id
  JOIN centroid c ON c.prefix = cu.customer_zip_code_prefix)"""

DELIVERY_DATASET_SQL = DELIVERY_CTES_SQL + "\nSELECT * FROM delivery"

DELIVERY_TIME_THRESHOLD_SQL = DELIVERY_CTES_SQL + """
SELECT CAST(0.95 AS DOUBLE) AS q, CAST(threshold AS DOUBLE) AS threshold, n AS n_values FROM thr"""

SPLIT_TRAIN_VALID_SQL = DELIVERY_CTES_SQL + """
SELECT 'train' AS split, * FROM delivery
WHERE purchase_dt BETWEEN DATE '2017-02-01' AND DATE '2017-04-30'
UNION ALL
SELECT 'valid' AS split, * FROM delivery
WHERE purchase_dt BETWEEN DATE '2017-05-01' AND DATE '2017-05-31'"""

LEGACY_SPLIT_SQL = DELIVERY_CTES_SQL + """
SELECT 'train' AS split, * FROM delivery
WHERE purchase_dt >= DATE '2017-02-01' OR purchase_dt <= DATE '2017-04-30'
UNION ALL
SELECT 'valid' AS split, * FROM delivery
WHERE purchase_dt >= DATE '2017-05-01' OR purchase_dt >= DATE '2017-05-31'"""

ORDERS_IN_DATE_RANGE_SQL = """
SELECT * FROM shop_orders
WHERE CAST(order_purchase_timestamp AS TIMESTAMP) IS NULL
   OR (CAST(order_purchase_timestamp AS TIMESTAMP) >= TIMESTAMP '2017-02-01 00:00:00'
       AND CAST(order_purchase_timestamp AS TIMESTAMP) < TIMESTAMP '2017-07-30 00:00:00')"""

ZIP_CENTROIDS_SQL = """
SELECT geolocation_zip_code_prefix, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng,
       count(*) AS n_points
FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1"""

ZIP_FIRST_POINTS_SQL = """
SELECT geolocation_zip_code_prefix,
       arg_min(geolocation_lat, rn) AS geolocation_lat, arg_min(geolocation_lng, rn) AS geolocation_lng,
       arg_min(geolocation_city, rn) AS geolocation_city,
       arg_min(geolocation_state, rn) AS geolocation_state
FROM (SELECT *, row_number() OVER () AS rn FROM geolocation)
GROUP BY 1"""

UNMATCHED_CUSTOMER_PREFIXES_SQL = """
WITH lost AS (
  SELECT customer_id, customer_zip_code_prefix FROM shop_customers c
  WHERE customer_zip_code_prefix IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM geolocation g WHERE g.geolocation_zip_code_prefix = c.customer_zip_code_prefix)),
per AS (SELECT customer_zip_code_prefix, count(*) AS customers FROM lost GROUP BY 1),
ords AS (SELECT l.customer_zip_code_prefix, count(*) AS order_rows
         FROM shop_orders o JOIN (SELECT DISTINCT * FROM lost) l ON o.customer_id = l.customer_id
         GROUP BY 1)
SELECT customer_zip_code_prefix, customers, coalesce(order_rows, 0) AS order_rows
FROM per LEFT JOIN ords USING (customer_zip_code_prefix)"""

JOIN_LOSS_REPORT_SQL = DELIVERY_CTES_SQL + """,
lines AS (SELECT k.customer_id, i.seller_id FROM kept k JOIN order_items i ON i.order_id = k.order_id)
SELECT 'orders' AS stage, 1 AS stage_order, (SELECT count(*) FROM shop_orders) AS row_count
UNION ALL SELECT 'date_filter', 2, (SELECT count(*) FROM win)
UNION ALL SELECT 'label_trim', 3, (SELECT count(*) FROM kept)
UNION ALL SELECT 'join_items', 4, (SELECT count(*) FROM lines)
UNION ALL SELECT 'join_sellers', 5, (SELECT count(*) FROM lines JOIN sellers s USING (seller_id))
UNION ALL SELECT 'join_customers', 6, (SELECT count(*) FROM lines JOIN sellers s USING (seller_id)
                                       JOIN shop_customers USING (customer_id))
UNION ALL SELECT 'join_geolocation', 7, (SELECT count(*) FROM delivery)"""
