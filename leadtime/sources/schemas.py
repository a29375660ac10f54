"""Declared schemas of the marketplace source tables.

Timestamps arrive as zone-less text (``YYYY-MM-DD HH:MM:SS``) and are kept as text at
read time; ``leadtime.functions.columns.parse_timestamp`` types them where a job needs
times.  Postal prefixes are integers (leading zeros are already lost in the sources).
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
TS_NTZ = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", S), ("order_approved_at", S),
        ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S)),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", D), ("freight_value", D)),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S), ("seller_state", S)),
    "shop_customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
        ("customer_city", S), ("customer_state", S)),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", I), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S)),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", I),
        ("product_description_lenght", I), ("product_photos_qty", I), ("product_weight_g", I),
        ("product_length_cm", I), ("product_height_cm", I), ("product_width_cm", I)),
    "category_names": _schema(
        ("product_category_name", S), ("product_category_name_english", S)),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", D)),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", S),
        ("review_answer_timestamp", S)),
    "score_requests": _schema(
        ("request_id", L), ("received_at", TS_NTZ), ("body", S)),
    "tuning_trials": _schema(
        ("experiment", S), ("trial_id", L), ("max_iter", I), ("step_size", D), ("max_depth", I),
        ("min_instances_per_node", I), ("rmse", D), ("model_path", S), ("active", B),
        ("started_at", TS_NTZ)),
}

# The eleven marketplace sources, in catalogue order.
SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

# Tables with free text, whose quoted fields may hold line breaks.
FREE_TEXT_TABLES: tuple[str, ...] = ("order_reviews", "score_requests")

# Derived tables.
DELIVERY_SCHEMA = _schema(
    ("seller_zip_code_prefix", I), ("customer_lat", D), ("customer_lng", D),
    ("delivery_time", L), ("purchase_dt", T.DateType()))

DELIVERY_COLUMNS: tuple[str, ...] = tuple(DELIVERY_SCHEMA.fieldNames())

# Feature roles of the delivery model.
CATEGORICAL_FEATURES: tuple[str, ...] = ("seller_zip_code_prefix",)
NUMERICAL_FEATURES: tuple[str, ...] = ("customer_lat", "customer_lng")
LABEL = "delivery_time"

# Text columns that hold timestamps end with one of these suffixes.
TIMESTAMP_SUFFIXES: tuple[str, ...] = ("_timestamp", "_date", "_at")
