"""Fulfilment indicators derived from the delivery data.

* ``seller_delivery_ranking`` -- per seller postal prefix of the delivery table: rows,
  mean, median and 90th-percentile delivery days, to find the origins that ship slowly.
* ``late_delivery_share_by_week`` -- per purchase week (Monday to Sunday): delivered
  orders and the share that reached the customer after the estimated delivery day.
* ``review_score_by_delay`` -- per whole day of delivery against the estimate (negative
  is early): delivered orders, their reviews and the mean review score.
* ``late_delivery_drivers`` -- late share, delivery time and review score by purchase month,
  region, product category and payment type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leadtime.functions.calendar import monday_of
from leadtime.functions.columns import parse_timestamp
from leadtime.operators.quantiles import exact_quantiles
from leadtime.plans.features import delivered_orders
from leadtime.plans.prepare import DELIVERY_CTES_SQL, label_orders, prepare_delivery_dataset
from leadtime.sources.tables import read_source


def seller_delivery_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery-day statistics per seller prefix of the delivery table; ``rank`` 1 is the
    slowest by 90th percentile, then mean.

    The ranked table has one row per postal prefix, so one task can order it.

    Whole days are a small value domain, so the exact percentiles are one grouped
    aggregate whose buffers hold one entry per distinct day count.
    """
    delivery = prepare_delivery_dataset(spark, source_dir)
    q = exact_quantiles(delivery, "delivery_time", {"median_days": 0.5, "p90_days": 0.9},
                        ["seller_zip_code_prefix"], small_domain=True)
    means = delivery.groupBy("seller_zip_code_prefix").agg(F.avg("delivery_time").alias("mean_days"))
    slowest = Window.orderBy(F.desc("p90_days"), F.desc("mean_days"), "seller_zip_code_prefix")
    return q.join(means, "seller_zip_code_prefix").select(
        F.row_number().over(slowest).alias("rank"), "seller_zip_code_prefix", F.col("n").cast("bigint").alias("rows"), "mean_days",
        F.col("median_days").cast("double"), F.col("p90_days").cast("double"))


def late_delivery_share_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders per purchase week and the share delivered after the estimated
    day (delivery date later than the estimated date).  Repeated rows of an order count once."""
    orders = read_source(spark, source_dir, "shop_orders").select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_delivered_customer_date", "order_estimated_delivery_date").dropDuplicates(["order_id"])
    labelled = label_orders(orders).where(F.col("delivered").isNotNull())
    estimated = parse_timestamp("order_estimated_delivery_date").cast("date")
    late = F.col("delivered").cast("date") > estimated
    return labelled.groupBy(monday_of(F.col("purchase_dt")).alias("week_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("delivered_orders"),
        F.count_if(late).cast("bigint").alias("late_orders")).select(
        "week_start", "delivered_orders", "late_orders",
        (F.col("late_orders") / F.col("delivered_orders")).alias("late_share"))


def review_score_by_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders, their reviews and the mean review score per delay in whole days
    (delivery date minus estimated delivery date; negative means early).

    Repeated order rows are copies, so orders are reduced to one row per id (a
    map-side combined aggregate) before the join with reviews; the result has one row
    per delay value, a small domain.
    """
    orders = read_source(spark, source_dir, "shop_orders").select(
        "order_id", "order_delivered_customer_date", "order_estimated_delivery_date")
    delay = F.datediff(parse_timestamp("order_delivered_customer_date").cast("date"),
                       parse_timestamp("order_estimated_delivery_date").cast("date"))
    delivered = (orders.select("order_id", delay.alias("delay_days"))
                 .where(F.col("delay_days").isNotNull())
                 .groupBy("order_id").agg(F.min("delay_days").alias("delay_days")))
    reviews = read_source(spark, source_dir, "order_reviews").select("order_id", "review_score")
    per_order = delivered.join(
        reviews.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_reviews"),
                                        F.sum("review_score").alias("score_sum")),
        "order_id", "left")
    return per_order.groupBy("delay_days").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("n_reviews"), F.lit(0)).cast("bigint").alias("reviews"),
        F.try_divide(F.sum("score_sum").cast("double"), F.sum("n_reviews")).alias("mean_review_score"))



def late_delivery_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders, those late, mean delivery days and mean review score per value of five
    dimensions, to find where late deliveries gather.

    An order with several values of a dimension (sellers in two states, two payment types) counts
    once under each.  Its values are first gathered into one small set per order, so all
    dimensions are counted in one pass over the orders and no two fact tables multiply.
    """
    orders = delivered_orders(spark, source_dir).select(
        "order_id", "customer_id", "delivery_time", F.date_format("purchase_dt", "MM").alias("purchase_month"),
        (F.col("delivered").cast("date") > parse_timestamp("order_estimated_delivery_date").cast("date")).alias("late"))
    customers = read_source(spark, source_dir, "shop_customers").select("customer_id", "customer_state")
    sellers = read_source(spark, source_dir, "sellers").select("seller_id", "seller_state")
    products = (read_source(spark, source_dir, "products").select("product_id", "product_category_name")
                .join(read_source(spark, source_dir, "category_names"), "product_category_name", "left")
                .select("product_id", F.coalesce("product_category_name_english", "product_category_name")
                        .alias("product_category")))

    def entries(*dimensions: str):
        found = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions])
        return F.explode(found).alias("entry")

    lines = (read_source(spark, source_dir, "order_items").select("order_id", "seller_id", "product_id")
             .join(sellers, "seller_id", "left").join(products, "product_id", "left")
             .select("order_id", entries("seller_state", "product_category")))
    payments = read_source(spark, source_dir, "order_payments").select("order_id", entries("payment_type"))
    several = lines.unionByName(payments).groupBy("order_id").agg(F.collect_set("entry").alias("several"))
    reviews = read_source(spark, source_dir, "order_reviews").distinct().groupBy("order_id").agg(
        F.sum("review_score").alias("score_sum"), F.count("review_score").alias("reviews"))
    one_each = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"))
                         for d in ("purchase_month", "customer_state")])
    values = F.concat(one_each, F.coalesce("several", F.array().cast("array<struct<dimension:string,value:string>>")))
    return (orders.join(customers, "customer_id", "left").join(several, "order_id", "left")
            .join(reviews, "order_id", "left")
            .select("late", "delivery_time", "score_sum", "reviews", F.explode(values).alias("entry"))
            .where(F.col("entry.value").isNotNull())
            .groupBy("entry.dimension", "entry.value").agg(
                F.count(F.lit(1)).alias("orders"), F.count_if("late").alias("late_orders"),
                (F.count_if("late") / F.count(F.lit(1))).alias("late_share"),
                F.avg("delivery_time").alias("mean_delivery_time"),
                F.try_divide(F.sum("score_sum"), F.sum("reviews")).alias("mean_review_score")))

# ------------------------------------------------------------ SQL statements of the results

SELLER_DELIVERY_RANKING_SQL = DELIVERY_CTES_SQL + """
SELECT row_number() OVER (ORDER BY quantile_cont(delivery_time, 0.9) DESC, avg(delivery_time) DESC,
                          seller_zip_code_prefix) AS rank,
       seller_zip_code_prefix, count(*) AS rows, avg(delivery_time) AS mean_days,
       quantile_cont(delivery_time, 0.5) AS median_days, quantile_cont(delivery_time, 0.9) AS p90_days
FROM delivery WHERE delivery_time IS NOT NULL GROUP BY seller_zip_code_prefix"""

LATE_DELIVERY_SHARE_BY_WEEK_SQL = """
WITH o AS (
  SELECT DISTINCT order_id, CAST(substr(order_purchase_timestamp, 1, 10) AS DATE) AS purchase_dt,
         CAST(CAST(order_delivered_customer_date AS TIMESTAMP) AS DATE) AS delivered_day,
         CAST(CAST(order_estimated_delivery_date AS TIMESTAMP) AS DATE) AS estimated_day
  FROM shop_orders WHERE order_delivered_customer_date IS NOT NULL)
SELECT CAST(date_trunc('week', purchase_dt) AS DATE) AS week_start, count(*) AS delivered_orders,
       count(CASE WHEN delivered_day > estimated_day THEN 1 END) AS late_orders,
       count(CASE WHEN delivered_day > estimated_day THEN 1 END) * 1.0 / count(*) AS late_share
FROM o GROUP BY 1"""

REVIEW_SCORE_BY_DELAY_SQL = """
WITH o AS (
  SELECT order_id,
         min(date_diff('day', CAST(CAST(order_estimated_delivery_date AS TIMESTAMP) AS DATE),
                       CAST(CAST(order_delivered_customer_date AS TIMESTAMP) AS DATE))) AS delay_days
  FROM shop_orders WHERE order_delivered_customer_date IS NOT NULL GROUP BY order_id),
r AS (SELECT order_id, count(*) AS n_reviews, sum(review_score) AS score_sum FROM order_reviews GROUP BY 1)
SELECT delay_days, count(*) AS orders, coalesce(sum(n_reviews), 0) AS reviews,
       sum(score_sum) * 1.0 / sum(n_reviews) AS mean_review_score
FROM o LEFT JOIN r USING (order_id)
GROUP BY delay_days"""

LATE_DELIVERY_DRIVERS_SQL = """
WITH o AS (
  SELECT DISTINCT order_id, customer_id, substr(order_purchase_timestamp, 6, 2) AS purchase_month,
         CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) AS late,
         floor(epoch(CAST(order_delivered_customer_date AS TIMESTAMP) - CAST(order_purchase_timestamp AS TIMESTAMP))
               / 86400) AS days
  FROM shop_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL),
v AS (
  SELECT order_id, 'purchase_month' AS dimension, purchase_month AS value FROM o
  UNION SELECT order_id, 'customer_state', customer_state FROM o JOIN shop_customers USING (customer_id)
  UNION SELECT order_id, 'seller_state', seller_state FROM order_items JOIN sellers USING (seller_id)
  UNION SELECT order_id, 'product_category', coalesce(product_category_name_english, product_category_name)
        FROM order_items JOIN products USING (product_id) LEFT JOIN category_names USING (product_category_name)
  UNION SELECT order_id, 'payment_type', payment_type FROM order_payments),
r AS (SELECT order_id, sum(review_score) AS score_sum, count(*) AS reviews
      FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY 1)
SELECT dimension, value, count(*) AS orders, count(*) FILTER (late) AS late_orders,
       count(*) FILTER (late) * 1.0 / count(*) AS late_share, avg(days) AS mean_delivery_time,
       sum(score_sum) * 1.0 / sum(reviews) AS mean_review_score
FROM o JOIN v USING (order_id) LEFT JOIN r USING (order_id) WHERE value IS NOT NULL GROUP BY 1, 2"""
