"""Order features for exploring what drives delivery time.

* ``build_order_features`` -- one wide row per delivered order: its place among the person's
  orders, its lines, products and payments, and the distance its goods travel.
* ``delivery_factor_correlations`` -- how strongly each of these goes with delivery time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leadtime.operators.ranks import mean_ranks
from leadtime.plans.prepare import label_orders, zip_centroid_table
from leadtime.session import content_key, store_root
from leadtime.sources import store
from leadtime.sources.tables import read_source

EARTH_RADIUS_KM = 6371.0
FACTORS = ("purchase_number", "n_lines", "n_sellers", "total_price", "total_freight", "total_weight_g",
           "payment_value", "max_installments", "distance_km")


def great_circle_km(lat1, lng1, lat2, lng2) -> Column:
    """Great-circle distance between two points given in degrees (haversine formula)."""
    lat1, lng1, lat2, lng2 = (F.radians(c) for c in (lat1, lng1, lat2, lng2))
    h = (F.sin((lat2 - lat1) / 2) ** 2
         + F.cos(lat1) * F.cos(lat2) * F.sin((lng2 - lng1) / 2) ** 2)
    # Rounding may lift h above 1 for opposite points.  ``least`` would turn a missing point into 1.
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.when(h > 1, F.lit(1.0)).otherwise(h)))


def delivered_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders marked 'delivered' that have a delivery date, each once, with typed times and label."""
    orders = read_source(spark, source_dir, "shop_orders").dropDuplicates(["order_id"])
    return label_orders(orders).where((F.col("order_status") == "delivered") & F.col("delivered").isNotNull())


def _numbered_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders with their person, the customer's prefix and the order's place among
    all orders of that person."""
    orders = label_orders(read_source(spark, source_dir, "shop_orders").dropDuplicates(["order_id"]))
    customers = read_source(spark, source_dir, "shop_customers").select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix")
    person = F.col("customer_unique_id")
    # Orders without a customer row would all meet in one window: each gets a window of its own.
    orders_of_person = Window.partitionBy(person, F.when(person.isNull(), F.col("order_id")))
    number = F.row_number().over(orders_of_person.orderBy("purchased", "order_id"))
    numbered = orders.join(customers, "customer_id", "left").withColumn(
        "purchase_number", F.when(person.isNotNull(), number))
    return numbered.where((F.col("order_status") == "delivered") & F.col("delivered").isNotNull()).select(
        "order_id", "customer_unique_id", "purchase_number", "delivery_time", "customer_zip_code_prefix")


def order_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feature rows as a lazy plan.

    Lines meet the order's location before they are summed, since the distance needs both;
    payments are summed on their own and joined as one row per order, so lines and payments
    don't multiply each other.  Everything from the first join with the lines on is
    partitioned by order id: that shuffle serves the sums and the payments as well.
    """
    centroids = zip_centroid_table(spark, source_dir)

    def located(rows: DataFrame, side: str) -> DataFrame:
        points = centroids.select(F.col("geolocation_zip_code_prefix").alias(f"{side}_zip_code_prefix"),
                                  F.col("lat").alias(f"{side}_lat"), F.col("lng").alias(f"{side}_lng"))
        return rows.join(points, f"{side}_zip_code_prefix", "left")

    orders = located(_numbered_orders(spark, source_dir), "customer")
    sellers = located(read_source(spark, source_dir, "sellers").select("seller_id", "seller_zip_code_prefix"), "seller")
    weights = read_source(spark, source_dir, "products").select("product_id", "product_weight_g")
    lines = (read_source(spark, source_dir, "order_items")
             .select("order_id", "product_id", "seller_id", "price", "freight_value")
             .join(sellers, "seller_id", "left").join(weights, "product_id", "left"))
    payments = read_source(spark, source_dir, "order_payments").groupBy("order_id").agg(
        F.sum("payment_value").alias("payment_value"), F.max("payment_installments").alias("max_installments"))
    own = ["customer_unique_id", "purchase_number", "delivery_time"]
    summed = orders.join(lines, "order_id", "left").groupBy("order_id").agg(
        *[F.first(c).alias(c) for c in own],
        F.count("seller_id").alias("n_lines"), F.count_distinct("seller_id").alias("n_sellers"),
        F.sum("price").alias("total_price"), F.sum("freight_value").alias("total_freight"),
        F.sum("product_weight_g").alias("total_weight_g"),
        F.max(great_circle_km("customer_lat", "customer_lng", "seller_lat", "seller_lng")).alias("distance_km"))
    return summed.join(payments, "order_id", "left").select(
        "order_id", *own, "n_lines", "n_sellers", "total_price", "total_freight", "total_weight_g",
        "payment_value", "max_installments", "distance_km")


def build_order_features(spark: SparkSession, source_dir: str, root: str | None = None,
                         overwrite: bool = False) -> DataFrame:
    """One row per delivered order with what is known about its lines, payments, person and
    distance; stored, and a complete stored copy is used again unless ``overwrite``.

    ``distance_km`` reaches to the farthest seller, between the centroids of the two postal
    prefixes.  An order without lines, payments or location stays, with counts of 0 and NULLs.
    """
    return store.read_or_build(spark, f"{root or store_root(spark)}/order_features/{content_key(source_dir)}",
                               lambda: order_features(spark, source_dir), overwrite)


def factor_correlations(features: DataFrame, factors=FACTORS, label: str = "delivery_time") -> DataFrame:
    """Per factor, over the rows where it is not NULL: their number ``n`` and the Pearson and
    Spearman correlation with ``label`` (whole numbers of a small range, such as days).

    Values are rounded to six decimals, so that sums added in another order still tie.  Rows are
    first reduced to counts of (factor, value, label); both correlations are sums over those
    counts, taken about the means, which stay exact for long columns.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(f).alias("factor"), F.round(F.col(f).cast("double"), 6).alias("value"))
                                for f in factors]))
    counts = (features.where(F.col(label).isNotNull()).select(F.col(label).alias("y"), cells.alias("c"))
              .select("c.*", "y").where(F.col("value").isNotNull())
              .groupBy("factor", "value", "y").agg(F.count(F.lit(1)).alias("w")))
    ranked = mean_ranks(counts, "value", "w", ["factor"]).withColumnRenamed("mean_rank", "value_rank")
    # One row per factor and distinct label: the label's range, not the rows, bounds this window.
    up_to = Window.partitionBy("factor").orderBy("y").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    labels = ranked.groupBy("factor", "y").agg(F.sum("w").alias("same")).select(
        "factor", "y", (F.sum("same").over(up_to) - (F.col("same") - 1) / F.lit(2.0)).alias("y_rank"))
    # One row per factor, so broadcasting it is safe.
    means = ranked.groupBy("factor").agg(
        F.sum("w").alias("n"), (F.sum(F.col("w") * F.col("value")) / F.sum("w")).alias("value_mean"),
        (F.sum(F.col("w") * F.col("y")) / F.sum("w")).alias("y_mean"),
        ((F.min("value") < F.max("value")) & (F.min("y") < F.max("y"))).alias("varies"))
    rows = ranked.join(labels, ["factor", "y"]).join(F.broadcast(means), "factor")

    def correlation(x: Column, y: Column) -> Column:
        w = F.col("w")
        r = F.try_divide(F.sum(w * x * y), F.sqrt(F.sum(w * x * x)) * F.sqrt(F.sum(w * y * y)))
        return F.when(F.first("varies"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))

    middle = (F.col("n") + 1) / F.lit(2.0)
    found = rows.groupBy("factor").agg(
        F.first("n").alias("n"),
        correlation(F.col("value") - F.col("value_mean"), F.col("y") - F.col("y_mean")).alias("pearson"),
        correlation(F.col("value_rank") - middle, F.col("y_rank") - middle).alias("spearman"))
    names = features.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, factors))).alias("factor"))
    return names.join(found, "factor", "left").select(
        "factor", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "pearson", "spearman")


def delivery_factor_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """How strongly each order attribute goes with delivery time, to choose features for a model."""
    return factor_correlations(build_order_features(spark, source_dir))


# ------------------------------------------------------------ SQL statements of the results

ORDER_FEATURES_SQL = """
WITH o AS (
  SELECT DISTINCT *, CAST(order_purchase_timestamp AS TIMESTAMP) AS purchased,
         CAST(order_delivered_customer_date AS TIMESTAMP) AS delivered FROM shop_orders),
numbered AS (
  SELECT o.*, customer_unique_id, customer_zip_code_prefix,
         row_number() OVER (PARTITION BY customer_unique_id ORDER BY purchased, order_id) AS number
  FROM o LEFT JOIN shop_customers USING (customer_id)),
centroid AS (SELECT geolocation_zip_code_prefix AS prefix, radians(avg(geolocation_lat)) AS lat,
                    radians(avg(geolocation_lng)) AS lng FROM geolocation GROUP BY 1),
lines AS (
  SELECT n.order_id, i.seller_id, price, freight_value, product_weight_g,
         2 * 6371 * asin(sqrt(sin((s.lat - c.lat) / 2) ^ 2
           + cos(s.lat) * cos(c.lat) * sin((s.lng - c.lng) / 2) ^ 2)) AS km
  FROM numbered n JOIN order_items i USING (order_id) LEFT JOIN products USING (product_id)
  LEFT JOIN sellers USING (seller_id) LEFT JOIN centroid s ON s.prefix = seller_zip_code_prefix
  LEFT JOIN centroid c ON c.prefix = customer_zip_code_prefix),
per_order AS (
  SELECT order_id, count(*) AS n_lines, count(DISTINCT seller_id) AS n_sellers, sum(price) AS total_price,
         sum(freight_value) AS total_freight, sum(product_weight_g) AS total_weight_g, max(km) AS distance_km
  FROM lines GROUP BY 1),
paid AS (SELECT order_id, sum(payment_value) AS payment_value, max(payment_installments) AS max_installments
         FROM order_payments GROUP BY 1),
features AS (
  SELECT order_id, customer_unique_id, CASE WHEN customer_unique_id IS NOT NULL THEN number END AS purchase_number,
         CAST(floor(epoch(delivered - purchased) / 86400) AS BIGINT) AS delivery_time,
         coalesce(n_lines, 0) AS n_lines, coalesce(n_sellers, 0) AS n_sellers, total_price, total_freight,
         total_weight_g, payment_value, max_installments, distance_km
  FROM numbered LEFT JOIN per_order USING (order_id) LEFT JOIN paid USING (order_id)
  WHERE order_status = 'delivered' AND delivered IS NOT NULL)
SELECT * FROM features"""
