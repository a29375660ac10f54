"""Profiling and exploration jobs against brute-force pandas versions over the same files."""

from __future__ import annotations

import math
import re
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows
from leadtime.plans import explore, profile
from leadtime.sources.schemas import SOURCE_TABLES


@pytest.fixture(params=["sf01", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _frame(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pandas()


def _missing(series):
    if series.dtype.kind == "f":
        return series.isna()
    return series.isna()


def test_column_profile_counts(spark, folder):
    got = {(r.table_name, r.column_name): r for r in profile.column_profile(spark, folder).collect()}
    for table in SOURCE_TABLES:
        df = _frame(folder, table)
        for c in df.columns:
            r = got[(table, c)]
            miss = _missing(df[c])
            assert r.row_count == len(df)
            assert r.missing == int(miss.sum()), (table, c)
            assert r.non_null + r.missing == r.row_count
            present = df[c][~miss]
            assert r.distinct_values == present.astype(str).nunique() if df[c].dtype.kind != "f" \
                else r.distinct_values == present.nunique(), (table, c)
            if len(df) >= 3:
                assert r.sample_1 is not None or df[c].isna().any()


def test_approx_profile_within_five_percent(spark, folder):
    exact = {(r.table_name, r.column_name): r.distinct_values
             for r in profile.column_profile(spark, folder, samples=0).collect()}
    for r in profile.approx_column_profile(spark, folder).collect():
        e = exact[(r.table_name, r.column_name)]
        assert abs(r.distinct_estimate - e) <= 0.05 * e, (r.table_name, r.column_name)


def test_numeric_summary(spark, folder):
    got = {(r.table_name, r.column_name): r for r in profile.numeric_summary(spark, folder).collect()}
    for table in SOURCE_TABLES:
        df = _frame(folder, table)
        for c in df.columns:
            if df[c].dtype.kind not in "if" or df[c].dtype == bool:
                continue
            vals = df[c].dropna().astype(float)
            r = got[(table, c)]
            if len(vals) == 0:
                assert r.median is None
                continue
            assert r.min == pytest.approx(vals.min()) and r.max == pytest.approx(vals.max())
            assert r.mean == pytest.approx(vals.mean())
            assert r.median == pytest.approx(float(np.quantile(vals, 0.5))), (table, c)


def test_source_missing_share(spark, folder):
    got = {r.table_name: r for r in profile.source_missing_share(spark, folder).collect()}
    for table in SOURCE_TABLES:
        df = _frame(folder, table)
        missing = 0
        for c in df.columns:
            s = df[c]
            m = s.isna()
            if s.dtype.kind == "f":
                m = m | np.isinf(s.fillna(0))
            if s.dtype == object:
                m = m | (s == "")
            missing += int(m.sum())
        assert got[table].cells == df.size and got[table].missing_cells == missing, table


TS = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")


def _bad_ts(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return False
    if not TS.match(v):
        return True
    try:
        datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
        return False
    except ValueError:
        return True


def test_validate_sources(spark, folder, scratch_root):
    got = {(r.table_name, r.column_name, r.problem): r.rows
           for r in profile.validate_sources(spark, folder, root=scratch_root).collect()}
    expected = {}
    for table in SOURCE_TABLES:
        df = _frame(folder, table)
        for c in df.columns:
            if df[c].dtype == object and c.endswith(("_timestamp", "_date", "_at")):
                n = int(df[c].map(_bad_ts).sum())
                if n:
                    expected[(table, c, "bad_timestamp")] = n
        n = int(df[df.columns[0]].isna().sum())
        if n:
            expected[(table, df.columns[0], "null_key")] = n
        n = int(df.astype(str).duplicated().sum())
        if n:
            expected[(table, None, "repeated_row")] = n
    assert got == expected


def test_exploration_dataset(spark, folder):
    orders = _frame(folder, "shop_orders")
    items = _frame(folder, "order_items")
    sellers = _frame(folder, "sellers")
    customers = _frame(folder, "shop_customers")
    geo = _frame(folder, "geolocation")
    purchased = pd.to_datetime(orders["order_purchase_timestamp"])
    delivered = pd.to_datetime(orders["order_delivered_customer_date"])
    orders = orders.assign(purchased=purchased,
                           delivery_time=np.floor((delivered - purchased) / pd.Timedelta(days=1)))
    orders = orders[(orders.delivery_time <= 28.5) & (orders.order_status == "delivered")]
    first = geo.drop_duplicates("geolocation_zip_code_prefix", keep="first")
    m = (orders.merge(items[items.order_item_id <= 1], on="order_id")
         .merge(sellers, on="seller_id").merge(customers, on="customer_id")
         .merge(first, left_on="customer_zip_code_prefix", right_on="geolocation_zip_code_prefix"))
    expected = [(r.order_id, r.customer_id, r.purchased.to_pydatetime(), int(r.delivery_time), r.seller_id,
                 r.price, int(r.seller_zip_code_prefix), int(r.customer_zip_code_prefix), r.geolocation_lat,
                 r.geolocation_lng, r.purchased.day_name()) for r in m.itertuples()]
    assert_same_rows(explore.build_exploration_dataset(spark, folder), expected)
    counts = {r.stage: r.row_count for r in explore.exploration_stage_counts(spark, folder).collect()}
    assert counts["join_geolocation"] == len(expected)
    assert counts["first_lines"] == int((items.order_item_id <= 1).sum())


def _box(values):
    vals = sorted(values)
    q1, med, q3 = (float(np.quantile(vals, p)) for p in (0.25, 0.5, 0.75))
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = [v for v in vals if lo <= v <= hi]
    return {"n": len(vals), "q1": q1, "median": med, "q3": q3, "lower_fence": lo, "upper_fence": hi,
            "whisker_low": min(inside), "whisker_high": max(inside),
            "below": sum(v < lo for v in vals), "above": sum(v > hi for v in vals),
            "mean": sum(vals) / len(vals)}


def test_exploration_summaries(spark, folder):
    rows = [r.asDict() for r in explore.build_exploration_dataset(spark, folder).collect()]
    by_day = {}
    for r in rows:
        by_day.setdefault(r["purchase_weekday_name"], []).append(r["delivery_time"])
    got = {r.purchase_weekday_name: r for r in explore.delivery_time_by_weekday(spark, folder).collect()}
    assert set(got) == set(by_day)
    for day, vals in by_day.items():
        e = _box(vals)
        g = got[day]
        assert (g.n, g.outliers) == (e["n"], e["below"] + e["above"])
        for k in ("mean", "q1", "median", "q3", "whisker_low", "whisker_high"):
            assert g[k] == pytest.approx(e[k]), (day, k)
    report = {r.column_name: r for r in explore.exploration_outlier_report(spark, folder).collect()}
    for col in ("delivery_time", "price", "customer_lat", "customer_lng"):
        e = _box([r[col] for r in rows if r[col] is not None])
        g = report[col]
        for k in ("q1", "q3", "lower_fence", "upper_fence", "below", "above"):
            assert g[k] == pytest.approx(e[k]), (col, k)
    prof = {r.column_name: r for r in explore.exploration_profile(spark, folder).collect()}
    assert prof["price"].median == pytest.approx(float(np.quantile([r["price"] for r in rows], 0.5)))
    assert prof["order_id"].distinct_values == len({r["order_id"] for r in rows})
    assert all(p.row_count == len(rows) for p in prof.values())


def test_approx_box_stats_ranks(spark, sf01):
    geo = _frame(sf01, "geolocation")
    got = profile.approx_box_stats(spark, sf01).collect()
    groups = {k: g for k, g in geo.groupby("geolocation_zip_code_prefix")}
    for r in got:
        vals = sorted(groups[r.geolocation_zip_code_prefix][r.column_name])
        n = len(vals)
        assert r.n == n
        for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_quarantine_tables_hold_the_offending_rows(spark, odd_dir, scratch_root):
    from leadtime.session import content_key
    from leadtime.sources import store

    summary = {(r.table_name, r.column_name, r.problem): r.rows
               for r in profile.validate_sources(spark, odd_dir, root=scratch_root).collect()}
    for table in SOURCE_TABLES:
        rows = store.read_table(spark, f"{scratch_root}/quarantine/{content_key(odd_dir)}/{table}").collect()
        counted = {}
        for r in rows:
            key = (table, r.column_name, r.problem)
            counted[key] = counted.get(key, 0) + 1
        assert counted == {k: v for k, v in summary.items() if k[0] == table}
