"""Service per city, whatever way the city's name is spelled."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadtime.operators.quantiles import exact_quantiles
from leadtime.plans.features import delivered_orders
from leadtime.sources.tables import read_source


def city_key(name: str) -> str:
    """A city name without accents, in lower case, its words one blank apart."""
    letters = (c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return " ".join("".join(letters).lower().split())


@F.pandas_udf(T.StructType().add("spelling", "string").add("city_key", "string"))
def _spellings(names: pd.Series) -> pd.DataFrame:
    """Spark has no canonical decomposition, so keys are made in Python, once per distinct text."""
    return pd.DataFrame({"spelling": names.str.strip(), "city_key": names.map(city_key)})


def city_service_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, sellers, delivered orders and median delivery days per state and city.

    Spellings that differ in case, accents or blanks are one city, named by its most frequent
    spelling (ties: the first in code point order).  Both tables are reduced to their distinct
    texts before any text is looked at, so that work is bounded by the number of spellings.
    Persons count once per city; repeated order rows count once.
    """
    customers = read_source(spark, source_dir, "shop_customers").select(
        F.col("customer_state").alias("state"), F.col("customer_city").alias("city"), "customer_id", "customer_unique_id")
    sellers = read_source(spark, source_dir, "sellers").select(
        F.col("seller_state").alias("state"), F.col("seller_city").alias("city"))
    texts = (customers.select("state", "city", F.lit(0).alias("sells")).unionByName(
        sellers.withColumn("sells", F.lit(1)))
        .groupBy("state", "city").agg(F.count(F.lit(1)).alias("rows"), F.sum("sells").alias("sellers"))
        .select("*", _spellings("city").alias("s")).select("state", "city", "rows", "sellers", "s.*").checkpoint())
    key = ["state", "city_key"]
    cities = (texts.groupBy(*key, "spelling").agg(F.sum("rows").alias("rows"), F.sum("sellers").alias("sellers"))
              .groupBy(*key).agg(F.min_by("spelling", F.struct(-F.col("rows"), F.col("spelling"))).alias("city_name"),
                                 F.count(F.lit(1)).alias("spellings"), F.sum("sellers").alias("sellers")))
    located = customers.join(texts.select("state", "city", "city_key"), ["state", "city"])
    people = located.groupBy(*key).agg(F.count_distinct("customer_unique_id").alias("customers"))
    orders = delivered_orders(spark, source_dir).select("customer_id", "delivery_time").join(located, "customer_id")
    times = exact_quantiles(orders, "delivery_time", {"median_delivery_time": 0.5}, key, small_domain=True)
    return cities.join(people, key, "left").join(times, key, "left").select(
        *key, "city_name", "spellings", F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        "sellers", F.coalesce("n", F.lit(0)).cast("bigint").alias("orders"),
        F.col("median_delivery_time").cast("double"))


# ------------------------------------------------------------ SQL statements of the results

CITY_SERVICE_REPORT_SQL = r"""
WITH texts AS (
  SELECT customer_state AS state, customer_city AS city, customer_id, customer_unique_id, 0 AS sells FROM shop_customers
  UNION ALL SELECT seller_state, seller_city, NULL, NULL, 1 FROM sellers),
spelled AS (SELECT *, regexp_replace(city, '^\s+|\s+$', '', 'g') AS spelling FROM texts),
keyed AS (SELECT *, regexp_replace(lower(strip_accents(spelling)), '\s+', ' ', 'g') AS city_key FROM spelled),
named AS (
  SELECT state, city_key, spelling, row_number() OVER (PARTITION BY state, city_key
         ORDER BY count(*) DESC, encode(spelling)) AS place
  FROM keyed GROUP BY state, city_key, spelling),
delivered AS (
  SELECT DISTINCT order_id, customer_id,
         floor(epoch(CAST(order_delivered_customer_date AS TIMESTAMP) - CAST(order_purchase_timestamp AS TIMESTAMP))
               / 86400) AS days
  FROM shop_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL),
timed AS (SELECT state, city_key, count(*) AS orders, quantile_cont(days, 0.5) AS median_delivery_time
          FROM delivered JOIN keyed USING (customer_id) GROUP BY ALL),
cities AS (SELECT state, city_key, count(DISTINCT spelling) AS spellings,
                  count(DISTINCT customer_unique_id) AS customers, sum(sells) AS sellers FROM keyed GROUP BY ALL)
SELECT state, city_key, spelling AS city_name, spellings, customers, CAST(sellers AS BIGINT) AS sellers,
       coalesce(orders, 0) AS orders, median_delivery_time
FROM cities JOIN named USING (state, city_key) LEFT JOIN timed USING (state, city_key) WHERE place = 1"""
