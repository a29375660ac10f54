"""Column functions, the week calendar, histograms, box statistics and quantiles."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from leadtime.functions.columns import round_half_even, stand_in_prediction, weekday_name
from leadtime.operators.distribution import box_stats, equal_width_histogram, tukey_fences
from leadtime.operators.profile import missing_cells, profile_counts, sample_values
from leadtime.operators.quantiles import approx_quantiles, exact_quantiles


def test_round_half_even(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-0.5,), (2.4999,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x")).collect()] == [2, 4, 0, 2]


def test_weekday_name(spark):
    df = spark.createDataFrame([(dt.date(2017, 1, 1),), (dt.date(2017, 1, 2),)], "d date")
    assert [r[0] for r in df.select(weekday_name("d")).collect()] == ["Sunday", "Monday"]


def test_stand_in_prediction(spark):
    df = spark.createDataFrame([(12, -20.0), (-3, 1.1234565)], "seller_zip_code_prefix int, customer_lat double")
    got = [r[0] for r in df.select(stand_in_prediction()).collect()]
    assert got == [pytest.approx(21 - 10 + 0.5), pytest.approx(round(21 + 0.5617283 + 0.5, 6))]


def test_histogram_two_bins(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "v double")
    rows = equal_width_histogram(df, "v", 2).orderBy("bin").collect()
    assert [(r.bin, r.lower, r.upper, r.rows) for r in rows] == [(1, 0.0, 5.0, 1), (2, 5.0, 10.0, 2)]


def test_histogram_constant_and_empty(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    assert [tuple(r) for r in equal_width_histogram(df, "v", 80).collect()] == [(1, 3.0, 3.0, 2)]
    empty = spark.createDataFrame([(None,)], "v double")
    assert equal_width_histogram(empty, "v", 80).count() == 0


def test_histogram_rows_add_up(spark):
    rng = random.Random(3)
    df = spark.createDataFrame([(rng.uniform(-5, 5),) for _ in range(500)], "v double")
    rows = equal_width_histogram(df, "v", 37).collect()
    assert len(rows) == 37 and sum(r.rows for r in rows) == 500
    for r in rows:
        assert r.lower <= r.upper


def test_fences_hand_case(spark):
    df = spark.createDataFrame([(v,) for v in (1, 2, 3, 4, 100)], "v int")
    for small in (True, False):
        r = tukey_fences(df, "v", small_domain=small).first()
        assert (r.lower_fence, r.upper_fence, r.below, r.above) == (-1.0, 7.0, 0, 1)


def test_box_whiskers(spark):
    df = spark.createDataFrame([(v,) for v in (1, 2, 3, 4, 100)], "v int")
    r = box_stats(df, "v").first()
    assert (r.whisker_low, r.whisker_high, r.outliers, r.median) == (1.0, 4.0, 1, 3.0)


@pytest.mark.parametrize("n", [1, 2, 7, 100, 2001])
def test_bracketed_quantiles_match_sorting(spark, n):
    rng = random.Random(n)
    vals = [round(rng.gauss(0, 10), rng.choice([0, 1, 3])) for _ in range(n)]
    df = spark.createDataFrame([(i % 3, v) for i, v in enumerate(vals)], "g int, v double")
    probs = {"a": 0.0, "b": 0.25, "c": 0.5, "d": 0.95, "e": 1.0}

    def brute(xs, p):
        xs = sorted(xs)
        h = (len(xs) - 1) * p
        lo = int(h)
        hi = min(lo + 1, len(xs) - 1)
        return xs[lo] + (h - lo) * (xs[hi] - xs[lo])

    for small in (False, True):
        got = {r.g: r for r in exact_quantiles(df, "v", probs, ["g"], small_domain=small).collect()}
        for g in got:
            xs = [v for i, v in enumerate(vals) if i % 3 == g]
            for k, p in probs.items():
                assert got[g][k] == pytest.approx(brute(xs, p)), (g, k, small)


def test_wide_brackets_are_narrowed(spark):
    """Few groups of many values, with heavy repeats in one, give the quantiles of a plain sort."""
    df = spark.range(60_000).selectExpr(
        "id % 3 AS g", "CASE WHEN id % 3 = 0 AND id % 5 < 3 THEN 7.5 ELSE (id * 7919 % 60013) / 8 END AS v")
    probs = {"least": 0.0, "low": 0.001, "middle": 0.5, "high": 0.95, "most": 1.0}
    found = exact_quantiles(df, "v", probs, ["g"], accuracy=100, max_window=20, large=True)
    values = df.toPandas().groupby("g")["v"]
    for row in found.collect():
        assert row.n == 20_000
        for name, p in probs.items():
            assert row[name] == pytest.approx(values.get_group(row.g).quantile(p)), (row.g, name)
    whole = exact_quantiles(df, "v", {"middle": 0.5}, max_window=20, large=True).first()
    assert whole.middle == pytest.approx(df.toPandas()["v"].median())


def test_approx_quantiles_are_data_values(spark):
    vals = [float(i) for i in range(1000)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    r = approx_quantiles(df, "v", {"q1": 0.25, "median": 0.5}).first()
    assert r.q1 in vals and abs(r.q1 - 250) <= 11 and abs(r.median - 500) <= 11


def test_profile_counts_and_missing_share(spark):
    # made-up rows for the test: one NULL and one empty string in six cells
    df = spark.createDataFrame([("a", 1.0, None), ("", float("nan"), 2)], "s string, d double, i int")
    prof = {r.column_name: r for r in profile_counts(df, "t").collect()}
    assert prof["d"].missing == 1 and prof["d"].non_null == 1 and prof["s"].distinct_values == 2
    assert all(r.non_null + r.missing == r.row_count for r in prof.values())
    m = missing_cells(df, "t").first()
    assert (m.cells, m.missing_cells) == (6, 3)  # NULL, NaN and ''
    samples = {r.column_name: r for r in sample_values(df).collect()}
    assert samples["s"].sample_3 is None


def test_missing_share_hand_case(spark):
    df = spark.createDataFrame([("x", "", 1), ("y", "z", None)], "a string, b string, c int")
    m = missing_cells(df, "t").first()
    assert m.share == pytest.approx(1 / 3)
