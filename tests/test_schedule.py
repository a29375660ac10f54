"""Scheduled jobs and the date bounds of the weekly jobs."""

import datetime as dt
import time
from leadtime.plans import kpis, monitor
from leadtime.plans.prepare import prepare_delivery_dataset
from leadtime.streaming.schedule import run_every


def test_a_failed_run_is_followed_by_the_next(spark, scratch_root):
    calls = []

    def job():
        calls.append(time.time())
        if len(calls) == 1:
            raise RuntimeError("made up for the test")
    query = run_every(spark, job, f"{scratch_root}/ticks", "1 second")
    try:
        until = time.time() + 60
        while len(calls) < 2 and time.time() < until:
            time.sleep(0.2)
        assert len(calls) >= 2 and query.isActive
    finally:
        query.stop()


def test_weeks_are_filtered_in_the_scan(spark, sf01):
    rows = monitor.in_week_range(prepare_delivery_dataset(spark, sf01), "2017-06-01", "2017-07-31")
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(purchase_dt,2017-06-05)" in plan and "LessThanOrEqual(purchase_dt,2017-08-06)" in plan
    assert all(dt.date(2017, 6, 5) <= r.purchase_dt <= dt.date(2017, 8, 6) for r in rows.collect())


def test_sellers_are_ranked_slowest_first(spark, sf01):
    ranked = kpis.seller_delivery_ranking(spark, sf01).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
    assert all(a["p90_days"] >= b["p90_days"] for a, b in zip(ranked, ranked[1:]))
