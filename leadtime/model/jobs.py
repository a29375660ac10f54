"""Model jobs: train, search parameters, publish, score, explain and monitor the
delivery-time regressor.

Models are stored per source folder under the shared store (``models/<source key>``)
unless a ``root`` is given: the trial log, the registry of published versions and the
saved ``PipelineModel`` folders.
"""

from __future__ import annotations

import logging
import random
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leadtime.functions.calendar import week_calendar
from leadtime.model import grid_boosting
from leadtime.model import pipeline as mp
from leadtime.model.registry import ModelStore
from leadtime.plans import defaults as D
from leadtime.plans import monitor
from leadtime.plans.explore import build_exploration_dataset
from leadtime.plans.prepare import prepare_delivery_dataset, refresh_delivery_datasets, train_valid_tables
from leadtime.session import content_key, store_root
from leadtime.sources import store
from leadtime.sources.schemas import CATEGORICAL_FEATURES, LABEL, NUMERICAL_FEATURES
from leadtime.sources.tables import read_csv, read_source

logger = logging.getLogger(__name__)

# The search space of the parameter search.
SEARCH_SPACE = {
    "max_iter": list(range(100, 501, 50)),
    "step_size": (0.01, 0.3),
    "max_depth": list(range(4, 11)),
    "min_instances_per_node": list(range(1, 11)),
}


def model_store(spark: SparkSession, source_dir: str, root: str | None = None) -> ModelStore:
    return ModelStore(spark, root or f"{store_root(spark)}/models/{content_key(source_dir)}")


def rmse_of(scored: DataFrame, label: str = LABEL) -> DataFrame:
    """One row: ``n`` labelled rows with a prediction and their ``rmse`` (NULL when n = 0)."""
    ok = F.col(label).isNotNull() & F.col("prediction").isNotNull()
    err = F.when(ok, F.col("prediction") - F.col(label))
    return scored.agg(F.count_if(ok).cast("bigint").alias("n"),
                      F.sqrt(F.avg(err * err)).alias("rmse"))


# ---------------------------------------------------------------- train

def train_delivery_model(spark: SparkSession, source_dir: str, max_iter: int = mp.DEFAULT_PARAMS["max_iter"],
                         step_size: float = mp.DEFAULT_PARAMS["step_size"],
                         max_depth: int = mp.DEFAULT_PARAMS["max_depth"],
                         min_instances_per_node: int = mp.DEFAULT_PARAMS["min_instances_per_node"],
                         model_name: str = D.MODEL_NAME, root: str | None = None) -> DataFrame:
    """Fit on the training rows, publish the model as a new version of ``model_name``
    and return the validation rows with their predictions."""
    params = {"max_iter": max_iter, "step_size": step_size, "max_depth": max_depth,
              "min_instances_per_node": min_instances_per_node}
    train, valid = train_valid_tables(spark, source_dir)
    model = mp.fit(train, params)
    model_store(spark, source_dir, root).publish(model, model_name, params=params)
    return model.transform(valid).select(*mp.FEATURES, LABEL, F.col("prediction").cast("double"))


def published_model(spark: SparkSession, source_dir: str, model_name: str = D.MODEL_NAME,
                    root: str | None = None):
    """The newest published version of ``model_name``; the first call fits one with the
    default parameters on the training rows and publishes it as version 1."""
    ms = model_store(spark, source_dir, root)
    model = ms.load(model_name)
    if model is None:
        train, _ = train_valid_tables(spark, source_dir)
        model = mp.fit(train, mp.DEFAULT_PARAMS)
        ms.publish(model, model_name, params=mp.DEFAULT_PARAMS)
    return model


# ---------------------------------------------------------------- search

def draw_trials(n: int, seed: int = D.SEED, space=SEARCH_SPACE) -> list[dict]:
    """``n`` parameter sets drawn from the search space by a seeded generator."""
    rng = random.Random(seed)
    lo, hi = space["step_size"]
    return [{"max_iter": rng.choice(space["max_iter"]), "step_size": rng.uniform(lo, hi),
             "max_depth": rng.choice(space["max_depth"]),
             "min_instances_per_node": rng.choice(space["min_instances_per_node"])}
            for _ in range(n)]


def tune_delivery_model(spark: SparkSession, source_dir: str, experiment: str = D.EXPERIMENT_NAME,
                        trials: int = 15, seed: int = D.SEED, parallelism: int = 8,
                        root: str | None = None, space=SEARCH_SPACE) -> DataFrame:
    """Fit ``trials`` seeded parameter sets on the training rows, score each on the
    validation rows, save every model and append every trial to the trial log.

    The features are fitted, and the training rows summed up by feature levels, once for all
    trials.  Each trial then grows its trees in a task of its own (see ``grid_boosting``);
    ``parallelism`` trials run at once, the longest first.  Returns this run's trials.
    """
    ms = model_store(spark, source_dir, root)
    train, valid = train_valid_tables(spark, source_dir)
    features, rows = mp.fit_features(mp.training_frame(train, mp.FEATURES))
    grid = grid_boosting.summarise(mp.store_for_boosting(rows), LABEL)
    valid = features.transform(valid).select("features", LABEL).persist()
    drawn = list(zip(ms.new_trial_ids(trials), draw_trials(trials, seed, space)))

    def run(trial):
        trial_id, params = trial
        path = ms.new_model_path("trial_models", f"{experiment}/{trial_id}")
        try:
            trees = grid_boosting.fit(spark, grid, params)
            rmse = rmse_of(trees.transform(valid)).first()["rmse"]
            PipelineModel([*features.stages, trees]).write().save(path)
        except Exception:
            logger.exception("trial %s of %s failed", trial_id, experiment)
            # A trial that cannot be fitted or saved stays in the log as failed
            # (NULL rmse), so one bad trial does not lose the others.
            rmse = None
        return (experiment, trial_id, int(params["max_iter"]), float(params["step_size"]),
                int(params["max_depth"]), int(params["min_instances_per_node"]),
                float(rmse) if rmse is not None else None, path, True)

    try:
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, trials))) as pool:
            longest_first = sorted(drawn, key=lambda trial: -trial[1]["max_iter"] * trial[1]["max_depth"])
            results = sorted(pool.map(run, longest_first))
    finally:
        valid.unpersist()
    log = spark.createDataFrame(results, "experiment string, trial_id bigint, max_iter int, "
                                "step_size double, max_depth int, min_instances_per_node int, "
                                "rmse double, model_path string, active boolean") \
        .withColumn("started_at", F.localtimestamp())
    ms.append_trials(log)
    return log.drop("started_at")


# ---------------------------------------------------------------- trial ranking

def _latest_experiment(trials: DataFrame):
    """Scalar subquery: the experiment of the most recently started trial."""
    return trials.agg(F.max_by("experiment", "started_at")).scalar()


def _trial_order():
    return [F.col("rmse").asc_nulls_last(), F.col("trial_id").asc()]


def best_trials_of(trials: DataFrame, experiment=None, k: int = 5) -> DataFrame:
    exp = F.lit(experiment) if experiment is not None else _latest_experiment(trials)
    top = (trials.where((F.col("experiment") == exp) & F.col("active"))
           .orderBy(*_trial_order()).limit(k))
    # ``top`` holds at most k rows, so ranking them in one window partition is cheap.
    return top.select(F.row_number().over(Window.orderBy(*_trial_order())).cast("int").alias("rank"),
                      "experiment", "trial_id", "max_iter", "step_size", "max_depth",
                      "min_instances_per_node", "rmse", "model_path")


def best_trials(spark: SparkSession, source_dir: str, experiment: str | None = None, k: int = 5) -> DataFrame:
    """The ``k`` best active trials of an experiment (default: the latest one) by
    validation RMSE, NULL errors last, ties to the lower trial id."""
    return best_trials_of(read_source(spark, source_dir, "tuning_trials"), experiment, k)


def best_trial_per_experiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every experiment's winning trial with its active and failed trial counts.

    One aggregate: ``min_by`` over the ranking key is associative, so it combines
    map-side like the counts.
    """
    trials = read_source(spark, source_dir, "tuning_trials").where(F.col("active"))
    key = F.struct(F.col("rmse").isNull().alias("failed"), F.col("rmse"), F.col("trial_id"))
    return trials.groupBy("experiment").agg(
        F.min_by(F.struct("trial_id", "rmse"), key).alias("w"),
        F.count(F.lit(1)).alias("n_active"),
        F.count_if(F.col("rmse").isNull()).alias("n_failed")).select(
        "experiment", "w.trial_id", "w.rmse", F.col("n_active").cast("bigint"),
        F.col("n_failed").cast("bigint"))


# ---------------------------------------------------------------- publish

def _register(spark: SparkSession, source_dir: str, trials: DataFrame, experiment, model_name: str,
              root: str | None, refit: bool = True) -> DataFrame:
    winner = best_trials_of(trials, experiment, 1).first()
    if winner is None:
        raise ValueError(f"no active trial for experiment {experiment!r}")
    if winner["rmse"] is None:
        raise ValueError(f"the best trial of experiment {winner['experiment']!r} has no rmse")
    params = {"max_iter": winner["max_iter"], "step_size": winner["step_size"],
              "max_depth": winner["max_depth"], "min_instances_per_node": winner["min_instances_per_node"]}
    if refit:
        model = mp.fit(train_valid_tables(spark, source_dir)[0], params)
    else:
        model = PipelineModel.load(winner["model_path"])
    rec = model_store(spark, source_dir, root).publish(
        model, model_name, experiment=winner["experiment"], trial_id=winner["trial_id"], params=params)
    return spark.createDataFrame(
        [(winner["experiment"], winner["trial_id"], params["max_iter"], params["step_size"],
          params["max_depth"], params["min_instances_per_node"], model_name, rec["version"],
          rec["model_path"])],
        "experiment string, trial_id bigint, max_iter int, step_size double, max_depth int, "
        "min_instances_per_node int, model_name string, version int, model_path string")


def register_best_model(spark: SparkSession, source_dir: str, experiment: str | None = None,
                        model_name: str = D.MODEL_NAME, root: str | None = None) -> DataFrame:
    """Refit the best active trial of an experiment (default: the latest) from the
    tuning log on the training rows and publish it as the next version of
    ``model_name``.  An unknown experiment, or a winner without an error, is an error."""
    return _register(spark, source_dir, read_source(spark, source_dir, "tuning_trials"), experiment,
                     model_name, root)


def end_to_end_training(spark: SparkSession, source_dir: str, experiment: str = D.EXPERIMENT_NAME,
                        trials: int = 15, model_name: str = D.MODEL_NAME,
                        root: str | None = None, space=SEARCH_SPACE) -> DataFrame:
    """One scheduled run: refresh the delivery table and splits, search parameters,
    then publish the model of this run's best trial, which was fitted on the same rows."""
    refresh_delivery_datasets(spark, source_dir)
    tried = tune_delivery_model(spark, source_dir, experiment, trials, root=root, space=space)
    return _register(spark, source_dir, tried, experiment, model_name, root, refit=False)


def schedule_training(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                      interval: str = "1 day", **kwargs):
    """Run ``end_to_end_training`` every ``interval`` on a Structured Streaming trigger.
    Returns the ``StreamingQuery``."""
    from leadtime.streaming.schedule import run_every
    return run_every(spark, lambda: end_to_end_training(spark, source_dir, **kwargs),
                     checkpoint_dir, interval)


# ---------------------------------------------------------------- score

def typed_features(rows: DataFrame) -> DataFrame:
    """The model's features in their declared types; a file may write a prefix as ``9350.0``."""
    return rows.withColumns({c: F.col(c).cast("double") for c in NUMERICAL_FEATURES}
                            | {c: F.col(c).cast("double").cast("int") for c in CATEGORICAL_FEATURES})


def batch_score_file(spark: SparkSession, source_dir: str, input_path: str | None = None,
                     output_dir: str | None = None, keep=(), model_name: str = D.MODEL_NAME,
                     root: str | None = None) -> DataFrame:
    """Score a headed file of delivery features with the published model and write the
    features plus the unrounded ``prediction`` as a headed CSV.

    Without ``input_path`` the validation rows are scored; ``keep`` names pass-through columns.
    ``output_dir`` must be a new folder, which then holds the CSV files and nothing else.
    Without it the output replaces the stored scores as a new committed version.
    """
    model = published_model(spark, source_dir, model_name, root)
    rows = typed_features(read_csv(spark, input_path)) if input_path else train_valid_tables(spark, source_dir)[1]
    scored = mp.score(model, rows, keep=keep)
    if output_dir:
        return store.write_csv(scored, output_dir)
    return store.write_table(scored, f"{store_root(spark)}/scored/{content_key(source_dir, input_path)}", fmt="csv")


def model_rmse(spark: SparkSession, source_dir: str, model_name: str = D.MODEL_NAME,
               root: str | None = None) -> DataFrame:
    """RMSE of the published model on the validation rows."""
    model = published_model(spark, source_dir, model_name, root)
    _, valid = train_valid_tables(spark, source_dir)
    return rmse_of(model.transform(valid))


def mean_predictor_rmse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation RMSE of always predicting the training mean: the floor to beat."""
    train, valid = train_valid_tables(spark, source_dir)
    mean = train.agg(F.avg(LABEL)).scalar()
    labelled = valid.where(F.col(LABEL).isNotNull())
    err = mean - F.col(LABEL)
    return labelled.agg(F.count(F.lit(1)).cast("bigint").alias("n_valid"),
                        F.sqrt(F.avg(err * err)).alias("rmse")).select(
        mean.alias("train_mean"), "n_valid", F.when(F.col("n_valid") > 0, F.col("rmse")).alias("rmse"))


def feature_importance(spark: SparkSession, source_dir: str, model_name: str = D.MODEL_NAME,
                       root: str | None = None) -> DataFrame:
    """Importance of each input feature of the trained model, scaled to sum to 100.

    It explains the newest model of ``train_delivery_model``, whatever a parameter search has
    published since.  Where there is none, one with the default parameters is fitted and kept
    under a name of its own, so the published model stays in place.
    """
    model = model_store(spark, source_dir, root).load(model_name, searched=False)
    if model is None:
        model = published_model(spark, source_dir, f"{model_name}-default", root)
    return spark.createDataFrame(mp.feature_importances(model), "feature string, importance double")


def seller_prefix_target_encoding(spark: SparkSession, source_dir: str, smoothing: float = 10.0) -> DataFrame:
    """Smoothed mean delivery days per seller prefix of the training rows, plus the
    value (the training mean) used for NULL and unseen prefixes."""
    train, _ = train_valid_tables(spark, source_dir)
    labelled = train.where(F.col(LABEL).isNotNull())
    ybar = labelled.agg(F.avg(LABEL)).scalar()
    per = labelled.where(F.col("seller_zip_code_prefix").isNotNull()).groupBy("seller_zip_code_prefix").agg(
        F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("label_sum"))
    encoded = per.select("seller_zip_code_prefix", F.col("n").cast("bigint"),
                         F.col("label_sum").cast("bigint"),
                         ((F.col("label_sum") + F.lit(smoothing) * ybar) / (F.col("n") + F.lit(smoothing)))
                         .alias("encoded"))
    fallback = labelled.agg(F.avg(LABEL).alias("encoded")).select(
        F.lit(None).cast("int").alias("seller_zip_code_prefix"), F.lit(0).cast("bigint").alias("n"),
        F.lit(0).cast("bigint").alias("label_sum"), "encoded")
    return encoded.unionByName(fallback)


def train_exploration_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the six-feature variant (three categories, three numbers) with the learner's
    default parameters on the whole exploration table; report the in-sample error."""
    explore = build_exploration_dataset(spark, source_dir)
    cats = ["seller_zip_code_prefix", "customer_zip_code_prefix", "weekday_index"]
    nums = ["customer_lat", "customer_lng", "price"]
    indexer = StringIndexer(inputCol="purchase_weekday_name", outputCol="weekday_index", handleInvalid="keep")
    stages = [indexer, *mp.feature_stages(cats, nums),
              GBTRegressor(featuresCol="features", labelCol=LABEL, seed=D.SEED)]
    # Every stage's fit and the scoring pass read these rows; materialise the joins once.
    rows = explore.where(F.col(LABEL).isNotNull()).checkpoint()
    model = Pipeline(stages=stages).fit(rows)
    return model.transform(rows).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.stddev_pop(LABEL).alias("label_std"),
        F.sqrt(F.avg((F.col("prediction") - F.col(LABEL)) ** 2)).alias("rmse"))


# ---------------------------------------------------------------- monitor

def weekly_prediction_summary(spark: SparkSession, source_dir: str, start=D.BACKFILL_START,
                              end=D.BACKFILL_END, model_name: str = D.MODEL_NAME,
                              root: str | None = None) -> DataFrame:
    """Rows and mean predicted delivery days per backfill week, empty weeks included."""
    model = published_model(spark, source_dir, model_name, root)
    weeks = week_calendar(spark, start, end)
    history = monitor.in_week_range(prepare_delivery_dataset(spark, source_dir), start, end)
    rows = monitor.in_weeks(model.transform(history), weeks)
    agg = rows.groupBy("week_start").agg(F.count(F.lit(1)).alias("num_rows"),
                                         F.avg("prediction").alias("mean_prediction"))
    return weeks.join(agg, "week_start", "left").select(
        "week_start", "week_end", F.coalesce("num_rows", F.lit(0)).cast("bigint").alias("num_rows"),
        "mean_prediction")


def prediction_error_by_week(spark: SparkSession, source_dir: str, start=D.BACKFILL_START,
                             end=D.BACKFILL_END, model_name: str = D.MODEL_NAME,
                             root: str | None = None) -> DataFrame:
    """Weekly error of the published model on rows whose delivery is known: labelled
    rows, RMSE and mean error (prediction minus label) per backfill week, empty weeks
    included.  Unlike the drift metrics it uses the labels, so it shows whether the
    model got worse, not only whether its inputs moved."""
    model = published_model(spark, source_dir, model_name, root)
    weeks = week_calendar(spark, start, end)
    scored = model.transform(monitor.in_week_range(prepare_delivery_dataset(spark, source_dir), start, end))
    rows = monitor.in_weeks(scored, weeks).where(F.col(LABEL).isNotNull())
    err = F.col("prediction") - F.col(LABEL)
    agg = rows.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("labelled_rows"), F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err).alias("mean_error"))
    return weeks.join(agg, "week_start", "left").select(
        "week_start", "week_end", F.coalesce("labelled_rows", F.lit(0)).cast("bigint").alias("labelled_rows"),
        "rmse", "mean_error")


def weekly_drift_backfill(spark: SparkSession, source_dir: str, start=D.BACKFILL_START,
                          end=D.BACKFILL_END, model_name: str = D.MODEL_NAME, root: str | None = None,
                          jdbc_url: str | None = None) -> DataFrame:
    """Score the validation baseline and the history once, compute every week's drift
    and data-quality metrics, and replace the metrics table with one row per week."""
    model = published_model(spark, source_dir, model_name, root)
    _, valid = train_valid_tables(spark, source_dir)
    history = monitor.in_week_range(prepare_delivery_dataset(spark, source_dir), start, end)
    # Each scored sample feeds several aggregates; checkpoint them so the model runs
    # once per sample instead of once per branch of the plan.
    base = model.transform(valid).select(*valid.columns, F.col("prediction").cast("double")).checkpoint()
    hist = model.transform(history).select(*history.columns, F.col("prediction").cast("double")).checkpoint()
    metrics = monitor.weekly_metrics(spark, base, hist, week_calendar(spark, start, end))
    return monitor.write_metrics(metrics.select(*monitor.METRICS_COLUMNS),
                                 monitor.metrics_table_dir(spark, source_dir, root), jdbc_url)


def metric_series(spark: SparkSession, source_dir: str, metric: str = "prediction_drift",
                  time_from=None, time_to=None, root: str | None = None) -> DataFrame:
    """One stored weekly metric as a time series, in time order; runs the backfill
    first when no metrics table exists yet."""
    metrics = monitor.read_metrics(spark, monitor.metrics_table_dir(spark, source_dir, root))
    if metrics is None:
        metrics = weekly_drift_backfill(spark, source_dir, root=root)
    return monitor.metric_series_of(metrics, metric, time_from, time_to)


# ------------------------------------------------------------ SQL statements of the results
# Plain SQL statements of what some jobs above return, over the source tables
# registered as views under their own names.

def _split_sql(tail: str) -> str:
    from leadtime.plans.prepare import DELIVERY_CTES_SQL
    return DELIVERY_CTES_SQL + """,
train AS (SELECT * FROM delivery WHERE purchase_dt BETWEEN DATE '2017-02-01' AND DATE '2017-04-30'),
valid AS (SELECT * FROM delivery WHERE purchase_dt BETWEEN DATE '2017-05-01' AND DATE '2017-05-31')
""" + tail


MEAN_PREDICTOR_RMSE_SQL = _split_sql("""
SELECT (SELECT avg(delivery_time) FROM train) AS train_mean, count(delivery_time) AS n_valid,
       CASE WHEN count(delivery_time) > 0
            THEN sqrt(avg(((SELECT avg(delivery_time) FROM train) - delivery_time) ^ 2)) END AS rmse
FROM valid""")

SELLER_PREFIX_TARGET_ENCODING_SQL = _split_sql("""
SELECT seller_zip_code_prefix, count(*) AS n, sum(delivery_time) AS label_sum,
       (sum(delivery_time) + 10 * (SELECT avg(delivery_time) FROM train WHERE delivery_time IS NOT NULL))
       / (count(*) + 10) AS encoded
FROM train WHERE delivery_time IS NOT NULL AND seller_zip_code_prefix IS NOT NULL GROUP BY 1
UNION ALL
SELECT NULL, 0, 0, avg(delivery_time) FROM train WHERE delivery_time IS NOT NULL""")

BEST_TRIALS_SQL = """
WITH latest AS (SELECT arg_max(experiment, started_at) AS e FROM tuning_trials),
ranked AS (
  SELECT row_number() OVER (ORDER BY rmse ASC NULLS LAST, trial_id) AS rank, *
  FROM tuning_trials WHERE experiment = (SELECT e FROM latest) AND active)
SELECT CAST(rank AS INTEGER) AS rank, experiment, trial_id, max_iter, step_size, max_depth,
       min_instances_per_node, rmse, model_path
FROM ranked WHERE rank <= 5"""

BEST_TRIAL_PER_EXPERIMENT_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY rmse ASC NULLS LAST, trial_id) AS r
  FROM tuning_trials WHERE active)
SELECT experiment, max(CASE WHEN r = 1 THEN trial_id END) AS trial_id,
       max(CASE WHEN r = 1 THEN rmse END) AS rmse, count(*) AS n_active,
       count(*) - count(rmse) AS n_failed
FROM ranked GROUP BY experiment"""
