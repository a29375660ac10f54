"""Service levels of sellers, carriers and the scoring stream.

* ``request_latency_by_week`` -- weekly time from receiving a scoring request to answering it.
* ``seller_handover_report`` -- per seller, how often lines reach the carrier after their
  shipping limit, and delivery days of late and punctual lines.
* ``fulfilment_stage_times`` -- monthly hours in approval, handover and transport, and how
  strongly each goes with the total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.functions.calendar import monday_of
from leadtime.functions.columns import parse_timestamp, wall_clock_micros
from leadtime.operators.quantiles import exact_quantiles
from leadtime.plans.prepare import label_orders
from leadtime.plans.requests import request_validation
from leadtime.sources.tables import read_source, source_path

MICROS_PER_HOUR = 3_600_000_000


def request_latency_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted requests per week of receipt, those unanswered, and the latency's median, 95th
    percentile and maximum in seconds.

    The earliest answer counts; a negative latency (clocks differ) stays.  Both sides are reduced
    to one row per request before they meet.
    """
    accepted = request_validation(spark, source_dir, write_quarantine=False).where("accepted")
    answers = (spark.read.parquet(source_path(source_dir, "score_responses"))
               .groupBy("request_id").agg(F.min("responded_at").alias("responded_at")))
    latency = (wall_clock_micros(F.col("responded_at")) - wall_clock_micros(F.col("received_at"))) / 1e6
    rows = accepted.join(answers, "request_id", "left").select(
        monday_of(F.to_date("received_at")).alias("week_start"), latency.alias("seconds"))
    counts = rows.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("seconds").isNull()).alias("unanswered"),
        F.max("seconds").alias("max_seconds"))
    quantiles = exact_quantiles(rows, "seconds", {"median_seconds": 0.5, "p95_seconds": 0.95}, ["week_start"],
                                few_groups=True)
    return counts.join(quantiles, "week_start", "left").select(
        "week_start", "requests", "unanswered", "median_seconds", "p95_seconds", "max_seconds")


def seller_handover_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines handed to the carrier per seller, the share after their shipping limit, and mean
    delivery days of punctual and late lines.

    Every figure combines map-side, so a seller with many lines is reduced before the shuffle.
    """
    orders = label_orders(read_source(spark, source_dir, "shop_orders").dropDuplicates(["order_id"])).select(
        "order_id", parse_timestamp("order_delivered_carrier_date").alias("handed_over"), "delivery_time"
    ).where(F.col("handed_over").isNotNull())
    late = F.col("handed_over") > parse_timestamp("shipping_limit_date")
    lines = read_source(spark, source_dir, "order_items").select("order_id", "seller_id", "shipping_limit_date")
    return (lines.join(orders, "order_id").withColumn("late", F.coalesce(late, F.lit(False)))
            .groupBy("seller_id").agg(
                F.count(F.lit(1)).alias("lines"), F.count_if("late").alias("late_lines"),
                (F.count_if("late") / F.count(F.lit(1))).alias("late_share"),
                F.avg(F.when(~F.col("late"), F.col("delivery_time"))).alias("on_time_days"),
                F.avg(F.when(F.col("late"), F.col("delivery_time"))).alias("late_days")))


def fulfilment_stage_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours in each stage of delivered orders per purchase month, with each stage's correlation
    with the total; NULL where either is constant."""
    times = ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
             "order_delivered_customer_date"]
    orders = (read_source(spark, source_dir, "shop_orders").where("order_status = 'delivered'")
              .dropDuplicates(["order_id"]).select(*[parse_timestamp(t).alias(t) for t in times]).dropna())

    def hours(start: str, end: str):
        return (wall_clock_micros(F.col(end)) - wall_clock_micros(F.col(start))) / MICROS_PER_HOUR
    total = hours(times[0], times[3])
    stages = {"approval": hours(*times[:2]), "handover": hours(*times[1:3]), "transport": hours(*times[2:]),
              "total": total}
    rows = orders.select(
        F.trunc(F.col(times[0]).cast("date"), "month").alias("purchase_month"), total.alias("total"),
        F.explode(F.array(*[F.struct(F.lit(s).alias("stage"), h.alias("hours")) for s, h in stages.items()])).alias("s")
    ).select("purchase_month", "total", "s.*")
    key = ["purchase_month", "stage"]
    # ``corr`` divides by zero for a constant column, and a condition doesn't keep an aggregate from being computed.
    varies = (F.min("hours") < F.max("hours")) & (F.min("total") < F.max("total"))
    correlation = F.try_divide(F.covar_pop("hours", "total"), F.stddev_pop("hours") * F.stddev_pop("total"))
    figures = rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("hours") < 0).alias("negative"),
        F.avg("hours").alias("mean_hours"), F.when(varies, correlation).alias("corr_with_total"))
    quantiles = exact_quantiles(rows, "hours", {"median_hours": 0.5, "p95_hours": 0.95}, key, few_groups=True)
    return figures.join(quantiles, key).select(
        *key, "orders", "negative", "mean_hours", "median_hours", "p95_hours", "corr_with_total")


# ------------------------------------------------------------ SQL statements of the results

SELLER_HANDOVER_REPORT_SQL = """
WITH o AS (
  SELECT DISTINCT order_id, CAST(order_delivered_carrier_date AS TIMESTAMP) AS handed_over,
         floor(epoch(CAST(order_delivered_customer_date AS TIMESTAMP) - CAST(order_purchase_timestamp AS TIMESTAMP))
               / 86400) AS days
  FROM shop_orders WHERE order_delivered_carrier_date IS NOT NULL),
l AS (SELECT seller_id, days, handed_over > CAST(shipping_limit_date AS TIMESTAMP) AS late
      FROM order_items JOIN o USING (order_id))
SELECT seller_id, count(*) AS lines, count(*) FILTER (late) AS late_lines,
       count(*) FILTER (late) * 1.0 / count(*) AS late_share,
       avg(days) FILTER (NOT late) AS on_time_days, avg(days) FILTER (late) AS late_days
FROM l GROUP BY seller_id"""

FULFILMENT_STAGE_TIMES_SQL = """
WITH o AS (
  SELECT DISTINCT order_id, CAST(order_purchase_timestamp AS TIMESTAMP) AS p, CAST(order_approved_at AS TIMESTAMP) AS a,
         CAST(order_delivered_carrier_date AS TIMESTAMP) AS c, CAST(order_delivered_customer_date AS TIMESTAMP) AS d
  FROM shop_orders WHERE order_status = 'delivered'),
s AS (
  SELECT CAST(date_trunc('month', p) AS DATE) AS purchase_month, epoch(d - p) / 3600 AS total,
         unnest([{'stage': 'approval', 'h': epoch(a - p) / 3600}, {'stage': 'handover', 'h': epoch(c - a) / 3600},
                 {'stage': 'transport', 'h': epoch(d - c) / 3600}, {'stage': 'total', 'h': epoch(d - p) / 3600}]) AS x
  FROM o WHERE p IS NOT NULL AND a IS NOT NULL AND c IS NOT NULL AND d IS NOT NULL)
SELECT purchase_month, x.stage AS stage, count(*) AS orders, count(*) FILTER (x.h < 0) AS negative, avg(x.h) AS mean_hours,
       quantile_cont(x.h, 0.5) AS median_hours, quantile_cont(x.h, 0.95) AS p95_hours,
       CASE WHEN min(x.h) < max(x.h) AND min(total) < max(total) THEN corr(x.h, total) END AS corr_with_total
FROM s GROUP BY ALL"""
