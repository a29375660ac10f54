"""Model, monitoring and request jobs called as a user calls them, on the smallest tables."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from leadtime.model import jobs
from leadtime.operators.quantiles import exact_quantiles
from leadtime.plans import monitor, profile
from leadtime.plans.prepare import train_valid_tables
from leadtime.sources.tables import read_source

SMALL = {"max_iter": 3, "max_depth": 2}


def _folder(scratch_root):
    return tempfile.mkdtemp(prefix="jobs-", dir=os.path.dirname(scratch_root))


def test_trained_model_is_the_one_explained_and_measured(spark, sf001, scratch_root):
    scored = jobs.train_delivery_model(spark, sf001, root=scratch_root, **SMALL)
    _, valid = train_valid_tables(spark, sf001)
    assert scored.columns == [*jobs.mp.FEATURES, "delivery_time", "prediction"]
    assert scored.count() == valid.count()
    rmse = jobs.model_rmse(spark, sf001, root=scratch_root).first()
    errors = [(r.prediction - r.delivery_time) ** 2 for r in scored.collect() if r.delivery_time is not None]
    assert rmse.n == len(errors) and rmse.rmse == pytest.approx((sum(errors) / len(errors)) ** 0.5)

    before = jobs.feature_importance(spark, sf001, root=scratch_root).collect()
    assert [r.feature for r in before] == list(jobs.mp.FEATURES)
    # A model that a search publishes later under the same name changes nothing here.
    train, _ = train_valid_tables(spark, sf001)
    other = jobs.mp.fit(train, {**jobs.mp.DEFAULT_PARAMS, "max_iter": 1, "max_depth": 1})
    jobs.model_store(spark, sf001, scratch_root).publish(other, jobs.D.MODEL_NAME, experiment="search", trial_id=1)
    assert jobs.feature_importance(spark, sf001, root=scratch_root).collect() == before


def test_best_logged_trial_is_refitted_and_published(spark, sf001, scratch_root):
    source = _folder(scratch_root)
    for table in ("shop_orders", "order_items", "sellers", "shop_customers", "geolocation"):
        shutil.copyfile(f"{sf001}/{table}.parquet", f"{source}/{table}.parquet")
    # A made-up log of two trials for the test.
    schema = pq.read_schema(f"{sf001}/tuning_trials.parquet")
    trial = {"experiment": "e", "max_iter": 2, "step_size": 0.1, "max_depth": 2, "min_instances_per_node": 1,
             "model_path": "m", "active": True, "started_at": dt.datetime(2018, 1, 1)}
    log = [{**trial, "trial_id": 1, "rmse": 5.0}, {**trial, "trial_id": 2, "rmse": 4.0, "max_iter": 3}]
    pq.write_table(pa.Table.from_pylist(log, schema), f"{source}/tuning_trials.parquet")
    published = jobs.register_best_model(spark, source, root=scratch_root).first()
    assert (published.trial_id, published.max_iter, published.version) == (2, 3, 1)
    assert jobs.model_rmse(spark, source, root=scratch_root).first()["n"] > 0


def test_end_to_end_training_publishes_this_runs_best_trial(spark, sf001, scratch_root):
    space = {"max_iter": [2, 3], "step_size": (0.05, 0.2), "max_depth": [2], "min_instances_per_node": [1]}
    published = jobs.end_to_end_training(spark, sf001, "run", trials=2, root=scratch_root, space=space).first()
    best = jobs.best_trials_of(jobs.model_store(spark, sf001, scratch_root).trials(), "run", 1).first()
    assert (published.trial_id, published.version) == (best.trial_id, 1)


def test_scores_written_to_a_folder_are_plain_csv(spark, sf001, scratch_root):
    folder = _folder(scratch_root)
    with open(f"{folder}/in.csv", "w") as f:
        # Made-up features; one prefix is written as a decimal number.
        f.write("seller_zip_code_prefix,customer_lat,customer_lng,note\n9350.0,-23.5,-46.6,a\n1037,-22.9,-43.2,b\n")
    jobs.batch_score_file(spark, sf001, f"{folder}/in.csv", f"{folder}/out", root=scratch_root)
    out = spark.read.option("header", True).option("inferSchema", True).csv(f"{folder}/out")
    assert out.columns == [*jobs.mp.FEATURES, "prediction"]
    assert sorted(r[0] for r in out.collect()) == [1037, 9350]


def test_weekly_prediction_summary_counts_history(spark, sf001, scratch_root):
    weeks = jobs.weekly_prediction_summary(spark, sf001, root=scratch_root).collect()
    history = jobs.prepare_delivery_dataset(spark, sf001)
    assert len(weeks) == 9
    for w in weeks:
        assert w.num_rows == history.where(F.col("purchase_dt").between(w.week_start, w.week_end)).count()
        assert (w.mean_prediction is None) == (w.num_rows == 0)


def test_seller_prefix_chi_square_reports_a_p_value(spark, sf01):
    rows = monitor.seller_prefix_drift_chi_square(spark, sf01).collect()
    assert rows and all(0 <= value <= 1 for r in rows for name, value in r.asDict().items()
                        if name in ("p_value", "score") and value is not None)


def test_column_catalog_shows_the_stored_types(spark, sf001, scratch_root):
    source = _folder(scratch_root)
    for entry in os.listdir(sf001):
        shutil.copyfile(f"{sf001}/{entry}", f"{source}/{entry}")
    # The seller export has changed: its prefix is text now, and a column was added.
    pq.write_table(pa.table({"seller_id": ["s"], "seller_zip_code_prefix": ["01037"], "rating": [4.5]}),
                   f"{source}/sellers.parquet")
    rows = profile.typed_column_catalog(spark, source).where("table_name = 'sellers'").orderBy("position").collect()
    assert [(r.column_name, r.position, r.kind) for r in rows] == [
        ("seller_id", 1, "string"), ("seller_zip_code_prefix", 2, "string"), ("rating", 3, "numeric")]


def test_split_csv_keeps_file_order(spark, scratch_root):
    folder = _folder(scratch_root)
    with open(f"{folder}/geolocation.csv", "w") as f:
        f.write("geolocation_zip_code_prefix,geolocation_lat,geolocation_lng,geolocation_city,geolocation_state\n")
        f.writelines(f"1,{i},0.0,c,SP\n" for i in range(5000))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        points = read_source(spark, folder, "geolocation", with_file_order=True)
        assert points.rdd.getNumPartitions() > 3
        assert [r[0] for r in points.orderBy("_file_path", "_row_index").select("geolocation_lat").collect()] == \
            list(range(5000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_quantiles_scan_their_input_twice(spark, sf001):
    points = read_source(spark, sf001, "geolocation")
    found = exact_quantiles(points, "geolocation_lat", {"median": 0.5}, ["geolocation_state"],
                            extra_aggs={"mean": F.avg("_v")})
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 2
