"""Boosted trees over feature levels: equal to MLlib's, and without a job for every level of a tree."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from leadtime.model import grid_boosting, jobs
from leadtime.model import pipeline as mp


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up features: one with few values, one with many, one with a very frequent value.
    made = spark.range(900).select(
        (F.col("id") % 7).cast("double").alias("a"), (F.xxhash64("id") % 1000 / 7).alias("b"),
        F.when(F.col("id") % 3 == 0, 5.0).otherwise(F.xxhash64("id", F.lit(1)) % 200 / 3).alias("c"))
    label = F.col("a") * 1.7 + F.sin(F.col("b") / 40) * 9 + F.abs("c") / 11 + F.xxhash64("b", "c") % 100 / 50
    return VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(
        made.withColumn("delivery_time", label)).select("features", "delivery_time").checkpoint()


@pytest.mark.parametrize("trees, depth, least", [(1, 3, 1), (1, 6, 10), (8, 4, 5)])
def test_trees_equal_those_of_mllib(spark, rows, trees, depth, least):
    params = {"max_iter": trees, "step_size": 0.2, "max_depth": depth, "min_instances_per_node": least}
    model = grid_boosting.fit(spark, grid_boosting.summarise(rows, "delivery_time"), params)
    theirs = mp.regressor(params).fit(rows)
    both = model.transform(rows.withColumn("id", F.monotonically_increasing_id())).join(
        theirs.transform(rows.withColumn("id", F.monotonically_increasing_id())).select(
            "id", F.col("prediction").alias("theirs")), "id")
    assert both.agg(F.max(F.abs(F.col("prediction") - F.col("theirs")))).first()[0] < 1e-6
    assert list(model.featureImportances) == pytest.approx(list(theirs.featureImportances.toArray()), rel=1e-6)


def test_single_value_and_unseen_rows_get_a_prediction(spark):
    assemble = VectorAssembler(inputCols=["a", "b"], outputCol="features", handleInvalid="keep")
    rows = assemble.transform(spark.createDataFrame([(1.0, 2.0, 4)] * 3 + [(1.0, 3.0, 8)], "a double, b double, y int"))
    model = grid_boosting.fit(spark, grid_boosting.summarise(rows, "y"), {
        "max_iter": 1, "step_size": 0.1, "max_depth": 4, "min_instances_per_node": 1})
    unseen = assemble.transform(spark.createDataFrame([(0.0, 2.5), (9.0, 2.6), (9.0, None)], "a double, b double"))
    assert [r.prediction for r in model.transform(unseen).collect()] == [4.0, 8.0, 8.0]


def test_search_runs_fewer_jobs_than_it_grows_trees(spark, sf001, scratch_root):
    space = {"max_iter": [400], "step_size": (0.05, 0.2), "max_depth": [5], "min_instances_per_node": [1]}
    started = spark.sparkContext.statusTracker().getJobIdsForGroup
    before = max(started(), default=0)
    trials = jobs.tune_delivery_model(spark, sf001, "many-trees", trials=2, root=scratch_root, space=space).collect()
    assert len(trials) == 2 and all(t.rmse is not None for t in trials)
    assert max(started()) - before < 400
