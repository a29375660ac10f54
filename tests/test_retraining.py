"""Retraining jobs and promised dates, with small models."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import rows_multiset
from leadtime.functions.columns import round_half_even
from leadtime.model import jobs, retraining
from leadtime.model import pipeline as mp
from leadtime.model.promises import calibrate_delivery_windows, open_order_eta, promise_versus_model
from leadtime.plans.prepare import located_lines, prepare_delivery_dataset, train_valid_tables
from leadtime.sources.tables import read_source

SMALL = {"max_iter": 2, "max_depth": 2}


def test_backtest_matches_single_fits(spark, sf01):
    got = {r.month: r for r in retraining.rolling_retrain_backtest(spark, sf01, "2018-06-01", SMALL).collect()}
    rows = prepare_delivery_dataset(spark, sf01, start=None, end=None)
    assert min(got) == dt.date(2018, 6, 1) and got[min(got)].fresh_rmse == got[min(got)].frozen_rmse
    august = got[dt.date(2018, 8, 1)]
    train = rows.where("purchase_dt between '2018-05-01' and '2018-07-31'")
    valid = rows.where("purchase_dt between '2018-08-01' and '2018-08-31'")
    assert (august.n_train, august.n_valid) == (train.count(), valid.count())
    assert august.fresh_rmse == pytest.approx(jobs.rmse_of(mp.fit(train, SMALL).transform(valid)).first().rmse)
    mean = train.agg(F.avg("delivery_time")).first()[0]
    assert august.mean_rmse == pytest.approx(
        valid.agg(F.sqrt(F.avg((F.col("delivery_time") - mean) ** 2))).first()[0])


def test_retraining_goes_on_after_a_failure(spark, sf01, scratch_root, monkeypatch):
    whole = retraining.retrain_on_drift(spark, sf01, params=SMALL, run="whole", root=scratch_root)
    weeks = sorted(whole.collect())
    versions = 1 + sum(w.retrained for w in weeks)
    assert jobs.model_store(spark, sf01, scratch_root).latest("whole").version == versions > 1
    for earlier, later in zip(weeks, weeks[1:]):
        assert later.version == earlier.version + earlier.retrained
        assert earlier.retrained == (earlier.drifted_columns >= 2)

    real, calls = retraining.drift_report, []

    def failing(*args, **kwargs):
        calls.append(1)
        if len(calls) == 4:
            raise RuntimeError("lost")
        return real(*args, **kwargs)
    monkeypatch.setattr(retraining, "drift_report", failing)
    with pytest.raises(RuntimeError):
        retraining.retrain_on_drift(spark, sf01, params=SMALL, run="broken", root=scratch_root)
    again = retraining.retrain_on_drift(spark, sf01, params=SMALL, run="broken", root=scratch_root)
    assert rows_multiset(again.collect()) == rows_multiset(weeks)
    assert len(calls) == 1 + sum(w.num_rows > 0 for w in weeks)  # no finished week ran again
    assert jobs.model_store(spark, sf01, scratch_root).latest("broken").version == versions


def test_promises(spark, sf01, scratch_root):
    jobs.train_delivery_model(spark, sf01, **SMALL, root=scratch_root)
    model = jobs.published_model(spark, sf01, root=scratch_root)
    row = promise_versus_model(spark, sf01, root=scratch_root).first()
    rmse = jobs.model_rmse(spark, sf01, root=scratch_root).first()
    assert (row.n, row.model_rmse) == (rmse.n, pytest.approx(rmse.rmse))
    assert row.promise_late_share <= row.model_late_share and row.promise_bias > row.model_bias

    orders = {r.order_id: r for r in read_source(spark, sf01, "shop_orders").collect()}
    under_way = {o for o, r in orders.items() if r.order_delivered_customer_date is None
                 and r.order_status in ("created", "approved", "invoiced", "processing", "shipped")}
    got = {r.order_id: r for r in open_order_eta(spark, sf01, root=scratch_root).collect()}
    assert set(got) == under_way
    lines = model.transform(located_lines(spark, sf01, read_source(spark, sf01, "shop_orders")
                                          .select("order_id", "customer_id").distinct()))
    scored = {}
    for r in lines.select("order_id", "prediction", round_half_even("prediction").alias("days")).collect():
        scored.setdefault(r.order_id, []).append((r.prediction, r.days))
    for order_id, r in got.items():
        found = scored.get(order_id, [])
        bought = dt.date.fromisoformat(orders[order_id].order_purchase_timestamp[:10])
        promised = dt.date.fromisoformat(orders[order_id].order_estimated_delivery_date[:10])
        eta = bought + dt.timedelta(days=max(found)[1]) if found else None
        assert (r.scored_lines, r.eta_dt) == (len(found), eta)
        assert r.late_risk == (eta > promised if found else None)


def test_delivery_windows(spark, sf01, scratch_root):
    jobs.train_delivery_model(spark, sf01, **SMALL, root=scratch_root)
    model = jobs.published_model(spark, sf01, root=scratch_root)

    def errors(rows):
        scored = model.transform(rows).select("purchase_dt", "delivery_time", "prediction").toPandas()
        return scored.assign(error=scored["delivery_time"] - scored["prediction"])
    low, high = errors(train_valid_tables(spark, sf01)[1])["error"].quantile([0.05, 0.95])
    history = errors(prepare_delivery_dataset(spark, sf01))
    weeks = calibrate_delivery_windows(spark, sf01, root=scratch_root).collect()
    assert any(w.num_rows for w in weeks) and any(w.num_rows == 0 for w in weeks)
    for week in weeks:
        days = (week.week_start, week.week_start + dt.timedelta(days=6))
        error = history["error"][history["purchase_dt"].between(*days)]
        assert week.num_rows == len(error) and (week.low_days, week.high_days) == pytest.approx((low, high))
        shares = (week.inside_share, week.sooner_share, week.later_share)
        if len(error):
            edge = 1e-9
            assert shares == pytest.approx((error.between(low - edge, high + edge).mean(), (error < low - edge).mean(),
                                            (error > high + edge).mean())) and sum(shares) == pytest.approx(1)
        else:
            assert shares == (None, None, None)
