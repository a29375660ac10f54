"""Preparation jobs against plain-SQL statements of the same results, plus hand cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duckdb_rows
from leadtime.functions.columns import elapsed_days, parse_timestamp
from leadtime.operators.filters import date_range_filter
from leadtime.operators.geo import zip_centroids, zip_first_points
from leadtime.operators.quantiles import exact_quantiles
from leadtime.plans import prepare as P


@pytest.fixture(params=["sf01", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_delivery_dataset_matches_sql(spark, folder):
    df = P.build_delivery_dataset(spark, folder)
    assert df.columns == ["seller_zip_code_prefix", "customer_lat", "customer_lng",
                          "delivery_time", "purchase_dt"]
    assert_same_rows(df, duckdb_rows(folder, P.DELIVERY_DATASET_SQL))


def test_threshold_matches_sql(spark, folder):
    assert_same_rows(P.delivery_time_threshold(spark, folder),
                     duckdb_rows(folder, P.DELIVERY_TIME_THRESHOLD_SQL))


def test_labels_match_sql(spark, folder):
    assert_same_rows(P.order_delivery_labels(spark, folder),
                     duckdb_rows(folder, P.ORDER_DELIVERY_LABELS_SQL))


def test_orders_in_range_matches_sql(spark, folder):
    assert_same_rows(P.orders_in_date_range(spark, folder),
                     duckdb_rows(folder, P.ORDERS_IN_DATE_RANGE_SQL))


def test_centroids_and_unmatched_match_sql(spark, folder):
    assert_same_rows(P.zip_centroid_table(spark, folder), duckdb_rows(folder, P.ZIP_CENTROIDS_SQL))
    assert_same_rows(P.unmatched_customer_prefixes(spark, folder),
                     duckdb_rows(folder, P.UNMATCHED_CUSTOMER_PREFIXES_SQL))


def test_join_loss_report_matches_sql(spark, folder):
    assert_same_rows(P.join_loss_report(spark, folder), duckdb_rows(folder, P.JOIN_LOSS_REPORT_SQL))


def test_split_and_store_reuse(spark, sf01, scratch_root):
    got = P.split_train_valid(spark, sf01, root=scratch_root)
    assert_same_rows(got, duckdb_rows(sf01, P.SPLIT_TRAIN_VALID_SQL))
    # A second call reuses both stored tables.
    again = P.split_train_valid(spark, sf01, root=scratch_root)
    assert again.count() == got.count()
    assert_same_rows(P.legacy_split_train_valid(spark, sf01),
                     duckdb_rows(sf01, P.LEGACY_SPLIT_SQL))


def test_refresh_replaces_versions(spark, sf001, scratch_root):
    first = P.refresh_delivery_datasets(spark, sf001, root=scratch_root).collect()
    second = P.refresh_delivery_datasets(spark, sf001, root=scratch_root).collect()
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, second), key=repr)


def test_zip_first_points_brute_force(spark, folder):
    import pyarrow.parquet as pq
    table = pq.read_table(f"{folder}/geolocation.parquet").to_pylist()
    first = {}
    for row in table:
        first.setdefault(row["geolocation_zip_code_prefix"], row)
    expected = [(k, r["geolocation_lat"], r["geolocation_lng"], r["geolocation_city"],
                 r["geolocation_state"]) for k, r in first.items()]
    assert_same_rows(P.zip_first_point_table(spark, folder), expected)


def test_approx_trim_rank_and_rows(spark, sf01):
    approx = P.approx_quantile_trim(spark, sf01)
    t = approx.select("threshold_used").first()[0]
    exact = P.build_delivery_dataset(spark, sf01, threshold=t)
    assert_same_rows(approx.drop("threshold_used"), [tuple(r) for r in exact.collect()])
    window = P._labelled_window(spark, sf01, P.D.PREPARE_START, P.D.PREPARE_END)
    vals = sorted(r[0] for r in window.select("delivery_time").collect() if r[0] is not None)
    n = len(vals)
    ranks = [i + 1 for i, v in enumerate(vals) if v == t]
    assert any(abs(r - 0.95 * n) <= 0.01 * n + 1 for r in ranks)


# ------------------------------------------------------------ hand cases

def test_elapsed_days_floor(spark):
    df = spark.createDataFrame(
        [("2017-01-01 23:00:00", "2017-01-02 01:00:00"),
         ("2017-01-01 12:00:00", "2017-01-01 11:00:00"),
         ("2017-01-01 00:00:00", None),
         ("2017-01-01 00:00:00", "2017-01-04 00:00:00")], "a string, b string")
    got = [r[0] for r in df.select(elapsed_days(parse_timestamp("a"), parse_timestamp("b"))).collect()]
    assert got == [0, -1, None, 3]


def test_threshold_trim_two_day_cut(spark):
    # Durations of 1 to 4 days with threshold 2 keep two rows summing to 3.
    rows = [("2017-01-01 00:00:00", f"2017-01-0{d + 1} 00:00:00") for d in range(1, 5)]
    df = spark.createDataFrame(rows, "a string, b string").select(
        elapsed_days(parse_timestamp("a"), parse_timestamp("b")).alias("d"))
    kept = df.where(F.col("d") <= 2)
    assert kept.count() == 2 and kept.agg(F.sum("d")).first()[0] == 3


def test_quantile_interpolation(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "v int")
    for small in (True, False):
        q = exact_quantiles(df, "v", {"t": 0.95}, small_domain=small).first()
        assert q["n"] == 4 and q["t"] == pytest.approx(3.85)


def test_date_filter_keeps_null_and_excludes_end_day(spark):
    df = spark.createDataFrame([(dt.datetime(2017, 7, 30),), (dt.datetime(2017, 7, 29, 23),), (None,)],
                               "t timestamp_ntz")
    got = date_range_filter(df, "t", "2017-02-01", "2017-07-30").collect()
    assert sorted(map(str, (r[0] for r in got))) == ["2017-07-29 23:00:00", "None"]


def test_centroid_and_first_point(spark):
    df = spark.createDataFrame(
        [(1, 0.0, 0.0, "a", "s", "f", 0), (1, 0.0, 1.0, "b", "s", "f", 1), (1, 3.0, 2.0, "c", "s", "f", 2)],
        "geolocation_zip_code_prefix int, geolocation_lat double, geolocation_lng double, "
        "geolocation_city string, geolocation_state string, _file_path string, _row_index long")
    assert zip_centroids(df).first()["lat"] == 1.0
    first = zip_first_points(df).first()
    assert first["geolocation_lat"] == 0.0 and first["geolocation_city"] == "a"


def test_scheduled_refresh_commits_new_versions(spark, sf001, scratch_root):
    import os
    import time

    from leadtime.sources import store

    table_dir = P.delivery_table_dir(spark, sf001, P.D.PREPARE_START, P.D.PREPARE_END,
                                     P.D.LABEL_QUANTILE, scratch_root)
    query = P.schedule_refresh(spark, sf001, os.path.join(scratch_root, "schedule-checkpoint"),
                               interval="1 second", root=scratch_root)
    try:
        deadline = time.time() + 120
        while store.latest_version(spark, table_dir) is None and time.time() < deadline:
            time.sleep(1)
    finally:
        query.stop()
    assert store.latest_version(spark, table_dir) is not None
    assert store.read_table(spark, table_dir).count() == P.build_delivery_dataset(spark, sf001).count()


def test_refresh_reflects_changed_sources(spark, sf001, scratch_root):
    import os
    import shutil
    import tempfile

    import pyarrow.parquet as pq

    source = tempfile.mkdtemp(prefix="sources-", dir=os.path.dirname(scratch_root))
    for table in ("shop_orders", "order_items", "sellers", "shop_customers", "geolocation"):
        shutil.copyfile(f"{sf001}/{table}.parquet", f"{source}/{table}.parquet")
    first = P.refresh_delivery_datasets(spark, source, root=scratch_root).count()
    orders = pq.read_table(f"{source}/shop_orders.parquet")
    # The sources change: half of the orders are gone.  The copy was made by this test.
    pq.write_table(orders.slice(0, orders.num_rows // 2), f"{source}/shop_orders.parquet")
    spark.catalog.clearCache()
    second = P.refresh_delivery_datasets(spark, source, root=scratch_root)
    fresh = P.split_rows(P.build_delivery_dataset(spark, source))
    expected = fresh[0].count() + fresh[1].count()
    assert second.count() == expected and expected < first
