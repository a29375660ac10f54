"""Ranks and correlations of order features against pandas, and hand cases of the feature rows."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from leadtime.operators.ranks import mean_ranks
from leadtime.plans.cities import city_key
from leadtime.plans.features import FACTORS, build_order_features, factor_correlations, great_circle_km
from leadtime.sources.schemas import SOURCE_SCHEMAS


def test_mean_ranks_across_partitions(spark):
    rng = random.Random(3)
    rows = [(g, rng.choice([1.5, -2.0, float(rng.randrange(400))]), rng.randrange(1, 4)) for g in "ab" for _ in range(900)]
    frame = spark.createDataFrame(rows, "g string, v double, w bigint")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # otherwise these few rows end in one partition
    try:
        assert frame.repartitionByRange("g", "v").rdd.getNumPartitions() > 1
        got = {(r.g, r.v): r.mean_rank for r in mean_ranks(frame, "v", "w", ["g"]).collect()}
    finally:
        spark.conf.set(setting, before)
    for g in "ab":
        values = pd.Series([v for group, v, w in rows if group == g for _ in range(w)])
        expected = dict(zip(values, values.rank()))
        assert {v: r for (group, v), r in got.items() if group == g} == expected


def test_correlations_match_pandas(spark, sf01):
    features = build_order_features(spark, sf01)
    rows = features.toPandas()
    got = {r.factor: r for r in factor_correlations(features).collect()}
    assert set(got) == set(FACTORS)
    for factor in FACTORS:
        both = rows[[factor, "delivery_time"]].astype(float).dropna().round(6)
        assert got[factor].n == len(both)
        assert got[factor].pearson == pytest.approx(both.corr().iloc[0, 1], abs=1e-9)
        assert got[factor].spearman == pytest.approx(both.rank().corr().iloc[0, 1], abs=1e-9)


def test_correlations_of_constant_missing_and_single_values(spark):
    rows = [(1.0, 5.0, None, None, 3), (2.0, 5.0, 7.0, None, 4), (4.0, 5.0, None, None, 4), (8.0, 5.0, None, None, 9)]
    frame = spark.createDataFrame(rows, "x double, same double, once double, never double, delivery_time bigint")
    got = {r.factor: (r.n, r.pearson, r.spearman) for r in factor_correlations(
        frame, ("x", "same", "once", "never")).collect()}
    assert got["same"] == (4, None, None) and got["once"] == (1, None, None) and got["never"] == (0, None, None)
    assert got["x"][2] == pytest.approx(pd.Series([1, 2, 3, 4]).corr(pd.Series([1, 2.5, 2.5, 4])))
    doubled = factor_correlations(frame.withColumn("x", frame.x * 2), ("x",)).first()
    assert (doubled.n, doubled.pearson, doubled.spearman) == pytest.approx(got["x"])


def test_great_circle_distance(spark):
    row = spark.createDataFrame([(0.0, 0.0, 0.0, 90.0)], "a double, b double, c double, d double").select(
        great_circle_km("a", "b", "c", "d").alias("quarter"), great_circle_km("a", "b", "a", "b").alias("none")).first()
    assert row.quarter == pytest.approx(6371 * 3.141592653589793 / 2) and row.none == 0


def test_orders_without_matches_stay(spark, tmp_path, scratch_root):
    """Made-up orders of unknown customers and without lines, and one with two lines and two payments."""
    def order(name, customer, day):
        return (name, customer, "delivered", f"2018-01-{day:02d} 10:00:00", None, None, "2018-02-01 09:00:00", "2018-02-02 00:00:00")
    tables = {
        "shop_orders": [order("a", "c1", 2), order("b", "c2", 1), order("x", "gone", 3), order("y", "gone", 4)],
        "shop_customers": [("c1", "p", 1, "t", "S"), ("c2", "p", 1, "t", "S")],
        "order_items": [("a", 1, "w", "s1", "", 10.0, 1.0), ("a", 2, "w", "s2", "", 5.0, 2.0)],
        "sellers": [("s1", 2, "t", "S")],
        "products": [("w", None, None, None, None, 300, None, None, None)],
        "order_payments": [("a", 1, "voucher", 1, 4.0), ("a", 2, "credit_card", 3, 14.0)],
        "geolocation": [(1, 0.0, 0.0, "t", "S"), (2, 0.0, 90.0, "t", "S")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    got = {r.order_id: r for r in build_order_features(spark, str(tmp_path), root=scratch_root).collect()}
    a, b = got["a"], got["b"]
    assert (a.purchase_number, a.n_lines, a.n_sellers, a.total_price, a.total_weight_g) == (2, 2, 2, 15.0, 600)
    assert (a.payment_value, a.max_installments, round(a.distance_km)) == (18.0, 3, 10008)
    assert (b.purchase_number, b.n_lines, b.n_sellers, b.total_price, b.payment_value) == (1, 0, 0, None, None)
    assert got["x"].purchase_number is None and got["y"].purchase_number is None


def test_city_keys():
    assert len({city_key(n) for n in ("São  Paulo", "sao paulo ", "SÃO PAULO", "\tSão Paulo")}) == 1
    assert city_key("São José") == "sao jose"
