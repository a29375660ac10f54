"""The delivery model: quality against the mean predictor, persistence, robustness to
unseen and missing inputs, importances, and the trial ranking."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from leadtime.model import jobs
from leadtime.model import pipeline as mp
from leadtime.plans.prepare import train_valid_tables

PARAMS = {"max_iter": 20, "step_size": 0.1, "max_depth": 4, "min_instances_per_node": 1}


@pytest.fixture(scope="module")
def fitted(spark, sf01):
    train, valid = train_valid_tables(spark, sf01)
    return mp.fit(train, PARAMS), train, valid


def test_default_model_beats_mean_predictor(spark, sf1):
    # About a thousand training rows: enough for the weak signal of the features.
    train, valid = train_valid_tables(spark, sf1)
    model = mp.fit(train, mp.DEFAULT_PARAMS)
    rmse = jobs.rmse_of(model.transform(valid)).first()["rmse"]
    floor = jobs.mean_predictor_rmse(spark, sf1).first()["rmse"]
    assert rmse < floor


def test_reloaded_model_predicts_the_same(spark, fitted, tmp_path):
    model, _, valid = fitted
    path = str(tmp_path / "model")
    model.write().save(path)
    again = PipelineModel.load(path)
    a = {tuple(r[:3]): r.prediction for r in mp.score(model, valid).collect()}
    b = {tuple(r[:3]): r.prediction for r in mp.score(again, valid).collect()}
    assert a.keys() == b.keys() and all(a[k] == pytest.approx(b[k]) for k in a)


def test_unseen_and_missing_inputs_get_finite_predictions(spark, fitted):
    model, _, _ = fitted
    rows = spark.createDataFrame(
        [(99_999_999, -23.5, -46.5), (None, -23.5, -46.5), (9350, None, None)],
        "seller_zip_code_prefix int, customer_lat double, customer_lng double")
    preds = [r.prediction for r in mp.score(model, rows).collect()]
    assert len(preds) == 3 and all(p is not None and math.isfinite(p) for p in preds)


def test_encoder_matches_target_encoding_table(spark, sf01, fitted):
    model, _, _ = fitted
    table = {r.seller_zip_code_prefix: r.encoded for r in jobs.seller_prefix_target_encoding(spark, sf01).collect()}
    rows = spark.createDataFrame([(k,) for k in table if k is not None] + [(None,), (-1,)],
                                 "seller_zip_code_prefix int")
    encoded = model.stages[0].transform(rows).collect()
    for r in encoded:
        key = r.seller_zip_code_prefix if r.seller_zip_code_prefix in table else None
        assert r["seller_zip_code_prefix__te"] == pytest.approx(table[key])


def test_importances_sum_to_100(fitted):
    model, _, _ = fitted
    imp = mp.feature_importances(model)
    assert [f for f, _ in imp] == ["seller_zip_code_prefix", "customer_lat", "customer_lng"]
    assert sum(v for _, v in imp) == pytest.approx(100.0) and all(v >= 0 for _, v in imp)


def test_seeded_search_space():
    a, b = jobs.draw_trials(15, 42), jobs.draw_trials(15, 42)
    assert a == b and len(a) == 15
    for p in a:
        assert p["max_iter"] in range(100, 501, 50) and 0.01 <= p["step_size"] <= 0.3
        assert 4 <= p["max_depth"] <= 10 and 1 <= p["min_instances_per_node"] <= 10


def _trials(spark):
    t = dt.datetime(2018, 1, 1)
    # A made-up trial log for the test.
    rows = [("e1", 1, 100, 0.1, 4, 1, 3.0, "m/1", True, t), ("e1", 2, 100, 0.1, 4, 1, None, "m/2", True, t),
            ("e1", 3, 100, 0.1, 4, 1, 2.0, "m/3", True, t), ("e1", 4, 100, 0.1, 4, 1, 2.0, "m/4", True, t),
            ("e1", 5, 100, 0.1, 4, 1, 1.0, "m/5", False, t), ("e2", 6, 100, 0.1, 4, 1, None, "m/6", True,
                                                                t + dt.timedelta(days=1))]
    return spark.createDataFrame(rows, "experiment string, trial_id bigint, max_iter int, step_size double, "
                                       "max_depth int, min_instances_per_node int, rmse double, "
                                       "model_path string, active boolean, started_at timestamp_ntz")


def test_best_trials_order(spark):
    got = [(r.rank, r.trial_id) for r in jobs.best_trials_of(_trials(spark), "e1", 5).collect()]
    assert got == [(1, 3), (2, 4), (3, 1), (4, 2)]
    assert jobs.best_trials_of(_trials(spark), "nope", 5).count() == 0
    latest = jobs.best_trials_of(_trials(spark), None, 5).collect()
    assert [r.experiment for r in latest] == ["e2"]


def test_register_rejects_unknown_or_failed_experiment(spark, sf01, scratch_root):
    with pytest.raises(ValueError):
        jobs._register(spark, sf01, _trials(spark), "nope", "m", scratch_root)
    with pytest.raises(ValueError):
        jobs._register(spark, sf01, _trials(spark), "e2", "m", scratch_root)


def test_publish_versions_and_batch_scoring(spark, sf01, scratch_root, fitted):
    model, _, valid = fitted
    store = jobs.model_store(spark, sf01, scratch_root)
    assert store.publish(model, "m", params=PARAMS)["version"] == 1
    assert store.publish(model, "m", params=PARAMS)["version"] == 2
    scored = jobs.batch_score_file(spark, sf01, model_name="m", root=scratch_root)
    assert scored.columns == ["seller_zip_code_prefix", "customer_lat", "customer_lng", "prediction"]
    assert scored.count() == valid.count()
    assert scored.where(F.col("prediction").isNull() | F.isnan("prediction")).count() == 0


def test_search_logs_trials_and_publishes_the_winner(spark, sf01, scratch_root):
    space = {"max_iter": [3, 4], "step_size": (0.05, 0.2), "max_depth": [2, 3], "min_instances_per_node": [1, 5]}
    log = jobs.tune_delivery_model(spark, sf01, "small-search", trials=3, root=scratch_root,
                                   parallelism=3, space=space).collect()
    assert len({r.trial_id for r in log}) == 3 and all(r.active for r in log)
    _, valid = train_valid_tables(spark, sf01)
    for r in log:
        assert r.max_iter in (3, 4) and 0.05 <= r.step_size <= 0.2 and r.max_depth in (2, 3)
        saved = PipelineModel.load(r.model_path)
        assert jobs.rmse_of(saved.transform(valid)).first()["rmse"] == pytest.approx(r.rmse)
    store = jobs.model_store(spark, sf01, scratch_root)
    assert store.trials().where("experiment = 'small-search'").count() == 3
    published = jobs._register(spark, sf01, store.trials(), "small-search", "small", scratch_root).first()
    best = min(log, key=lambda r: (r.rmse, r.trial_id))
    assert (published.trial_id, published.version) == (best.trial_id, 1)


def test_searches_at_once_draw_different_ids():
    from leadtime.model.registry import ModelStore
    first, second = ModelStore.new_trial_ids(15), ModelStore.new_trial_ids(15)
    assert len(set(first + second)) == 30 and max(first + second) < 2 ** 63


def test_prediction_error_by_week_matches_scored_rows(spark, sf01, scratch_root):
    weekly = {r.week_start: r for r in jobs.prediction_error_by_week(spark, sf01, root=scratch_root).collect()}
    assert len(weekly) == 9
    model = jobs.published_model(spark, sf01, root=scratch_root)
    from leadtime.plans.prepare import prepare_delivery_dataset
    rows = mp.score(model, prepare_delivery_dataset(spark, sf01), keep=("delivery_time", "purchase_dt")).collect()
    for week, r in weekly.items():
        errs = [x.prediction - x.delivery_time for x in rows
                if week <= x.purchase_dt <= week + dt.timedelta(days=6)]
        assert r.labelled_rows == len(errs)
        if errs:
            assert r.rmse == pytest.approx(math.sqrt(sum(e * e for e in errs) / len(errs)))
            assert r.mean_error == pytest.approx(sum(errs) / len(errs))
        else:
            assert r.rmse is None


def test_backfill_rerun_replaces_weeks(spark, sf01, scratch_root):
    first = jobs.weekly_drift_backfill(spark, sf01, root=scratch_root).collect()
    again = jobs.weekly_drift_backfill(spark, sf01, root=scratch_root).collect()
    assert len(first) == len(again) == 9
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, again), key=repr)
    series = jobs.metric_series(spark, sf01, "share_missing_values", "2017-06-01", "2017-07-31",
                                root=scratch_root).collect()
    # The ninth week is stamped with its Sunday, 6 August, outside the range.
    assert [r.time for r in series] == sorted(r.time for r in series) and len(series) == 8
    assert len(jobs.metric_series(spark, sf01, "share_missing_values", root=scratch_root).collect()) == 9
    with pytest.raises(ValueError):
        jobs.metric_series(spark, sf01, "not_a_metric", root=scratch_root)


def test_exploration_model_in_sample_error_below_label_spread(spark, sf01):
    r = jobs.train_exploration_model(spark, sf01).first()
    assert r.n_rows > 0 and r.rmse < r.label_std


def test_scheduled_training_publishes_a_version(spark, sf001, scratch_root):
    import os
    import time

    space = {"max_iter": [2], "step_size": (0.1, 0.1), "max_depth": [2], "min_instances_per_node": [1]}
    query = jobs.schedule_training(spark, sf001, os.path.join(scratch_root, "training-schedule"),
                                   interval="1 second", experiment="scheduled", trials=1,
                                   model_name="scheduled-model", root=scratch_root, space=space)
    store = jobs.model_store(spark, sf001, scratch_root)
    try:
        deadline = time.time() + 300
        while store.latest("scheduled-model") is None and time.time() < deadline:
            time.sleep(2)
    finally:
        query.stop()
    assert store.latest("scheduled-model") is not None
