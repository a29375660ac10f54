"""The model's predictions beside the delivery dates promised to customers.

* ``open_order_eta`` -- when each order under way should arrive, and whether that is too late.
* ``promise_versus_model`` -- which of the two is the better estimate.
* ``calibrate_delivery_windows`` -- how far around a prediction nine deliveries in ten lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.functions.calendar import week_calendar
from leadtime.functions.columns import elapsed_days, parse_timestamp, purchase_date, round_half_even
from leadtime.model.jobs import model_store, published_model
from leadtime.operators.filters import between_dates
from leadtime.operators.quantiles import exact_quantiles
from leadtime.plans import defaults as D
from leadtime.plans import monitor
from leadtime.plans.prepare import build_delivery_dataset, located_lines, prepare_delivery_dataset, train_valid_tables
from leadtime.sources import store
from leadtime.sources.schemas import LABEL
from leadtime.sources.tables import read_source

UNDER_WAY = ("created", "approved", "invoiced", "processing", "shipped")


def open_order_eta(spark: SparkSession, source_dir: str, model_name: str = D.MODEL_NAME,
                   root: str | None = None) -> DataFrame:
    """One row per order under way: the day it should arrive and whether that misses the promise.

    An order is complete when its last line arrives, so the largest prediction of its lines
    counts.  Orders without a line that can be scored stay, without a prediction.
    """
    model = published_model(spark, source_dir, model_name, root)
    orders = (read_source(spark, source_dir, "shop_orders")
              .where(F.col("order_delivered_customer_date").isNull() & F.col("order_status").isin(*UNDER_WAY))
              .dropDuplicates(["order_id"]))
    lines = model.transform(located_lines(spark, source_dir, orders.select("order_id", "customer_id")))
    days = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("scored_lines"),
                                         F.max("prediction").alias("predicted_days"))
    return (orders.join(days, "order_id", "left").select(
        "order_id", "order_status", purchase_date("order_purchase_timestamp").alias("purchase_dt"),
        parse_timestamp("order_estimated_delivery_date").cast("date").alias("promised_dt"),
        F.coalesce("scored_lines", F.lit(0)).cast("bigint").alias("scored_lines"), "predicted_days")
        .withColumn("eta_dt", F.date_add("purchase_dt", round_half_even("predicted_days")))
        .withColumn("late_risk", F.col("eta_dt") > F.col("promised_dt")))


def promise_versus_model(spark: SparkSession, source_dir: str, model_name: str = D.MODEL_NAME,
                         root: str | None = None) -> DataFrame:
    """Error, bias and late share of the promised delivery days and of the published model's
    prediction, over the validation rows.

    The promise belongs to the row's own order, so it is computed before the joins that repeat
    the order for each line.  A positive bias means that orders came sooner than estimated.
    """
    model = published_model(spark, source_dir, model_name, root)
    promise = elapsed_days("purchased", parse_timestamp("order_estimated_delivery_date"))
    rows = build_delivery_dataset(spark, source_dir, extra={"promise": promise}).where(
        between_dates("purchase_dt", D.VALID_START, D.VALID_END))

    def figures(estimate: str, name: str) -> list[Column]:
        error = F.col(estimate) - F.col(LABEL)
        return [F.sqrt(F.avg(error * error)).alias(f"{name}_rmse"), F.avg(error).alias(f"{name}_bias"),
                F.avg((F.col(LABEL) > F.col(estimate)).cast("int")).alias(f"{name}_late_share")]

    return model.transform(rows).agg(F.count(F.lit(1)).alias("n"), *figures("promise", "promise"),
                                     *figures("prediction", "model"))


def calibrate_delivery_windows(spark: SparkSession, source_dir: str, start=D.BACKFILL_START, end=D.BACKFILL_END,
                               model_name: str = D.MODEL_NAME, root: str | None = None) -> DataFrame:
    """Turn the prediction into a window for nine deliveries in ten, and report per week how many it held.

    The window reaches from the 5th to the 95th percentile of the errors on the validation rows.
    Both offsets are stored beside the published version that they belong to.  Without validation
    rows they and all shares are NULL.
    """
    model = published_model(spark, source_dir, model_name, root)
    models = model_store(spark, source_dir, root)
    _, valid = train_valid_tables(spark, source_dir)
    error = F.col(LABEL) - F.col("prediction")
    offsets = exact_quantiles(model.transform(valid), error, {"low_days": 0.05, "high_days": 0.95})
    offsets = store.write_table(offsets.select("low_days", "high_days"),
                                f"{models.root}/windows/{model_name}/v{models.latest(model_name)['version']}")
    low, high = (offsets.select(c).scalar() for c in ("low_days", "high_days"))

    def share(held: Column, name: str) -> Column:
        return F.avg(held.cast("int")).alias(name)

    weeks = week_calendar(spark, start, end)
    history = monitor.in_week_range(prepare_delivery_dataset(spark, source_dir), start, end)
    rows = monitor.in_weeks(model.transform(history), weeks).select(
        "week_start", error.alias("error"), low.alias("low"), high.alias("high"))
    found = rows.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("num_rows"), share(F.col("error").between(F.col("low"), F.col("high")), "inside_share"),
        share(F.col("error") < F.col("low"), "sooner_share"), share(F.col("error") > F.col("high"), "later_share"))
    return weeks.join(found, "week_start", "left").select(
        "week_start", F.coalesce("num_rows", F.lit(0)).cast("bigint").alias("num_rows"), low.alias("low_days"),
        high.alias("high_days"), "inside_share", "sooner_share", "later_share")
