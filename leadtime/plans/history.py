"""Features of an order line from what was known when it was bought.

A model that learns from averages over a whole table has seen the future of each of its rows.
Here every figure counts only what had happened before the purchase.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leadtime.functions.columns import parse_timestamp, wall_clock_micros
from leadtime.operators.running import totals_up_to
from leadtime.plans.prepare import label_orders
from leadtime.session import content_key, store_root
from leadtime.sources import store
from leadtime.sources.tables import read_source

#: Order states that never lead to a delivery.
DEAD_STATUSES = ("canceled", "unavailable")
HOUR = 2 * 3_600_000_000


def is_alive(status: str = "order_status") -> Column:
    """The order is not given up; a missing status counts as alive."""
    return ~F.coalesce(F.col(status).isin(*DEAD_STATUSES), F.lit(False))


def _from(time: Column) -> Column:
    """Position from which on something counts for purchases at ``time`` or later.

    Positions are doubled microseconds, which leaves room for :func:`_after` in between.
    """
    return 2 * time


def _after(time: Column) -> Column:
    """Position from which on something counts for purchases later than ``time`` only."""
    return 2 * time + 1


def purchase_time_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feature rows as a lazy plan."""
    orders = label_orders(read_source(spark, source_dir, "shop_orders").dropDuplicates(["order_id"])).select(
        "order_id", "customer_id", is_alive().alias("alive"), F.col("purchased").alias("purchased_at"), "delivery_time",
        wall_clock_micros("purchased").alias("bought"), wall_clock_micros("delivered").alias("arrived"),
        wall_clock_micros(parse_timestamp("order_delivered_carrier_date")).alias("handed_over"))
    sellers = read_source(spark, source_dir, "sellers").select("seller_id", "seller_state")
    customers = read_source(spark, source_dir, "shop_customers").select("customer_id", "customer_state")
    lines = (read_source(spark, source_dir, "order_items").select("order_id", "order_item_id", "seller_id")
             .join(orders.join(customers, "customer_id", "left"), "order_id").join(sellers, "seller_id", "left"))
    alive = lines.where("alive")

    def event(position: Column, opened: int, delivered: int) -> Column:
        days = F.col("delivery_time") if delivered else F.lit(0).cast("bigint")
        return F.struct(position.alias("position"), F.lit(opened).alias("seller_open_orders"),
                        F.lit(delivered).alias("past_orders"), days.alias("past_days"))

    # An order is past once it was both bought and delivered; sources hold deliveries before the purchase.
    past = F.when(F.col("arrived").isNotNull(), event(_after(F.greatest("bought", "arrived")), 0, 1))
    left = F.least("handed_over", "arrived")
    opened = F.when(left.isNull() | (left > F.col("bought")), event(_after(F.col("bought")), 1, 0))
    closed = F.when(left > F.col("bought"), event(_from(left), -1, 0))

    def events(key: list[str], *kinds: Column) -> DataFrame:
        """What happened to the orders of each key, every order once."""
        once = alive.dropDuplicates([*key, "order_id"])
        return once.select(*key, F.explode(F.array_compact(F.array(*kinds))).alias("e")).select(*key, "e.*")

    totals = ["past_orders", "past_days"]
    asked = lines.select("order_id", "order_item_id", "seller_id", "purchased_at", "delivery_time", "seller_state",
                         "customer_state", _from(F.col("bought")).alias("position"))
    by_seller = totals_up_to(asked, events(["seller_id"], opened, closed, past), ["seller_id"], "position",
                             ["seller_open_orders", *totals], HOUR)
    by_seller = by_seller.withColumn("seller_past_days", F.try_divide("past_days", "past_orders")).withColumnRenamed(
        "past_orders", "seller_past_orders").drop("past_days")
    route = ["seller_state", "customer_state"]
    return totals_up_to(by_seller, events(route, past), route, "position", totals, HOUR).select(
        "order_id", "order_item_id", "seller_id", "purchased_at", "delivery_time", "seller_open_orders",
        "seller_past_orders", "seller_past_days", F.try_divide("past_days", "past_orders").alias("route_past_days"))


def build_purchase_time_features(spark: SparkSession, source_dir: str, root: str | None = None,
                                 overwrite: bool = False) -> DataFrame:
    """One row per order line with its seller's open and delivered orders and the mean delivery
    days of its seller and of its route (seller state to customer state) when it was bought.

    Canceled and unavailable orders are no part of any history, and an order counts once however
    many lines it has.  Means over no orders are NULL.  The result is stored, and a complete
    stored copy is used again unless ``overwrite``.
    """
    return store.read_or_build(spark, f"{root or store_root(spark)}/purchase_time_features/{content_key(source_dir)}",
                               lambda: purchase_time_features(spark, source_dir), overwrite)


def delivery_share_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer state, the share of orders that arrive within each number of days.

    Orders still under way count as long as they have waited (Kaplan-Meier estimate): leaving them
    out would make recent, slow orders look as if they never were.  ``at_risk`` orders took or have
    waited at least ``day`` days.  The orders are reduced to counts per state and day first, so the
    windows are bounded by the range of days.
    """
    source = read_source(spark, source_dir, "shop_orders")
    latest = source.agg(F.max(wall_clock_micros(parse_timestamp("order_purchase_timestamp")))).scalar()
    orders = label_orders(source.dropDuplicates(["order_id"])).where(is_alive())
    waited = F.floor((latest - wall_clock_micros("purchased")) / F.lit(86_400_000_000))
    customers = read_source(spark, source_dir, "shop_customers").select("customer_id", "customer_state")
    days = (orders.select("customer_id", "delivery_time", F.coalesce("delivery_time", waited).alias("day"))
            .where(F.col("day").isNotNull()).join(customers, "customer_id")
            .groupBy("customer_state", "day").agg(F.count(F.lit(1)).alias("orders"),
                                                  F.count("delivery_time").alias("delivered")))
    state = Window.partitionBy("customer_state")
    at_risk = F.sum("orders").over(state.orderBy(F.desc("day")))
    waiting_on = F.sum(F.log1p(-F.col("delivered") / F.col("at_risk"))).over(state.orderBy("day"))
    # The logarithm has no value where nobody is left waiting; that can only be a state's last day.
    share = F.when(F.col("delivered") == F.col("at_risk"), F.lit(1.0)).otherwise(1 - F.exp(waiting_on))
    return (days.withColumn("at_risk", at_risk).withColumn("delivered_share", share).where("delivered > 0")
            .select("customer_state", "day", "at_risk", "delivered", "delivered_share"))


# ------------------------------------------------------------ SQL statements of the results

_ORDERS_SQL = """
WITH o AS (
  SELECT DISTINCT order_id, customer_id, coalesce(order_status NOT IN ('canceled', 'unavailable'), true) AS alive,
         CAST(order_purchase_timestamp AS TIMESTAMP) AS bought,
         CAST(order_delivered_carrier_date AS TIMESTAMP) AS handed_over,
         CAST(order_delivered_customer_date AS TIMESTAMP) AS arrived,
         CAST(floor(epoch(arrived - bought) / 86400) AS BIGINT) AS days
  FROM shop_orders)"""

PURCHASE_TIME_FEATURES_SQL = _ORDERS_SQL + """,
l AS (SELECT order_id, order_item_id, seller_id, seller_state, customer_state, o.* EXCLUDE (order_id)
      FROM order_items JOIN o USING (order_id) LEFT JOIN sellers USING (seller_id)
      LEFT JOIN shop_customers USING (customer_id)),
s AS (SELECT DISTINCT seller_id, order_id, bought, handed_over, arrived, days FROM l WHERE alive),
r AS (SELECT DISTINCT seller_state, customer_state, order_id, bought, arrived, days FROM l WHERE alive)
SELECT order_id, order_item_id, seller_id, bought, days,
       (SELECT count(*) FROM s WHERE s.seller_id = l.seller_id AND s.bought < l.bought
          AND (s.handed_over IS NULL OR s.handed_over > l.bought) AND (s.arrived IS NULL OR s.arrived > l.bought)),
       (SELECT count(*) FROM s WHERE s.seller_id = l.seller_id AND s.bought < l.bought AND s.arrived < l.bought),
       (SELECT avg(days) FROM s WHERE s.seller_id = l.seller_id AND s.bought < l.bought AND s.arrived < l.bought),
       (SELECT avg(days) FROM r WHERE r.seller_state = l.seller_state AND r.customer_state = l.customer_state
          AND r.bought < l.bought AND r.arrived < l.bought)
FROM l"""

DELIVERY_SHARE_BY_DAY_SQL = _ORDERS_SQL + """,
d AS (SELECT customer_state, days, coalesce(days, CAST(floor(epoch(
               (SELECT max(CAST(order_purchase_timestamp AS TIMESTAMP)) FROM shop_orders) - bought) / 86400) AS BIGINT)) AS day
      FROM o JOIN shop_customers USING (customer_id) WHERE alive),
c AS (SELECT customer_state, day, count(days) AS delivered,
             (SELECT count(*) FROM d AS other WHERE other.customer_state = d.customer_state AND other.day >= d.day) AS at_risk
      FROM d WHERE day IS NOT NULL GROUP BY customer_state, day HAVING count(days) > 0)
SELECT customer_state, day, at_risk, delivered,
       1 - product(1 - delivered / at_risk) OVER (PARTITION BY customer_state ORDER BY day) FROM c"""
