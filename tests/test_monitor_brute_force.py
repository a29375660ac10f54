"""Weekly monitoring against a week-by-week brute-force computation in plain Python."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from leadtime.plans import monitor
from leadtime.plans.prepare import prepare_delivery_dataset, train_valid_tables


def _stand_in(r):
    raw = 21 + 0.5 * r["customer_lat"] + 0.25 * (r["seller_zip_code_prefix"] % 5)
    return math.floor(raw * 1e6 + 0.5) / 1e6 if raw >= 0 else -math.floor(-raw * 1e6 + 0.5) / 1e6


def _cdf_stats(a, b):
    xs = sorted(set(a) | set(b))

    def cdf(s, x):
        return sum(v <= x for v in s) / len(s)
    gaps = [abs(cdf(a, x) - cdf(b, x)) for x in xs]
    w = sum(g * (nx - x) for g, x, nx in zip(gaps, xs, xs[1:]))
    return w, max(gaps)


def _abs_corr(xs, ys):
    n = len(xs)
    mx, my = sum(xs) / n, sum(ys) / n
    cov = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / n
    sx = math.sqrt(sum((x - mx) ** 2 for x in xs) / n)
    sy = math.sqrt(sum((y - my) ** 2 for y in ys) / n)
    return None if sx * sy == 0 else abs(cov / (sx * sy))


def test_approx_coordinate_drift_close_to_exact(spark, sf1):
    approx = {r.column_name: r for r in monitor.approx_coordinate_drift(spark, sf1).collect()}
    exact = {r.column_name: r for r in monitor.column_drift_score(spark, sf1).collect()}
    _, valid = train_valid_tables(spark, sf1)
    cur = [r.asDict() for r in prepare_delivery_dataset(spark, sf1).collect()
           if dt.date(2017, 6, 1) <= r.purchase_dt <= dt.date(2017, 7, 31)]
    base = [r.asDict() for r in valid.collect()]
    for col in ("customer_lat", "customer_lng"):
        w, _ = _cdf_stats([b[col] for b in base], [c[col] for c in cur])
        assert abs(approx[col].distance_raw - w) <= 0.01
        assert exact[col].drift_test in ("wasserstein", "ks")
