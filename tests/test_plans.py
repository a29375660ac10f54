"""Plan shape: no Python in the delivery-table plan, a weekly backfill whose scans do not
grow with the number of weeks, results independent of the number of shuffle partitions,
and filters and pruning that reach the Parquet scans."""

from __future__ import annotations

import re

import pytest

from conftest import rows_multiset
from leadtime.model.pipeline import fit_features, store_for_boosting
from leadtime.operators.profile import numeric_summary
from leadtime.plans import monitor, prepare


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_delivery_plan_has_no_python_and_prunes_columns(spark, sf01):
    plan = _plan(prepare.build_delivery_dataset(spark, sf01))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    orders_scan = [line for line in plan.splitlines() if "shop_orders" in line and "FileScan" in line]
    assert orders_scan and all("order_status" not in line for line in orders_scan)
    assert "PushedFilters: [IsNotNull(order_purchase_timestamp)" in plan or "IsNotNull(order_purchase_timestamp)" in plan


def test_weekly_scans_do_not_grow_with_weeks(spark, sf01):
    def scans(end):
        df = monitor.weekly_drift_dry_run(spark, sf01, "2017-06-01", end)
        return len(re.findall(r"FileScan|Scan ExistingRDD|Scan parquet", _plan(df)))
    assert scans("2017-06-30") == scans("2017-07-31")


def test_results_do_not_depend_on_partitioning(spark, sf01):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        out = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            out.append((rows_multiset([tuple(r) for r in prepare.build_delivery_dataset(spark, sf01).collect()]),
                        rows_multiset([tuple(r) for r in monitor.weekly_feature_drift(spark, sf01).collect()])))
        assert out[0] == out[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_column_values_stay_spread_in_numeric_summary(spark):
    """Only the last join, of one row per column, goes by the column's name."""
    rows = spark.range(2000).selectExpr("id AS a", "id / 7.0D AS b")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = numeric_summary({"t": rows})
        assert _plan(found).count("SortMergeJoin") == 1
        assert {r.column_name: r.median for r in found.collect()} == {"a": 999.5, "b": pytest.approx(999.5 / 7)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_training_rows_are_joined_before_they_are_dealt_to_few_tasks(spark):
    rows = spark.range(300).selectExpr("CAST(id % 9 AS INT) AS seller_zip_code_prefix", "id / 10.0D AS customer_lat",
                                       "-id / 10.0D AS customer_lng", "id % 20 AS delivery_time")
    _, training = fit_features(rows)
    plan = _plan(training)
    assert plan.index("Exchange") < plan.index("Join")
    assert training.count() == 300
    stored = store_for_boosting(training)  # each of the many boosting jobs starts from the finished rows
    assert "Join" not in _plan(stored) and "Exchange" not in _plan(stored)
    assert rows_multiset(stored.collect()) == rows_multiset(training.collect())
