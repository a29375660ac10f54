"""How fast models age, and retraining them when their inputs drift.

* ``rolling_retrain_backtest`` -- month by month, a model fitted on the three months before
  against one that was never refitted.
* ``retrain_on_drift`` -- go through the monitored weeks and publish a new model version
  whenever the features have moved away from what the current one was checked on.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.functions.calendar import week_range
from leadtime.model import pipeline as mp
from leadtime.model.jobs import model_store, rmse_of
from leadtime.operators.drift import drift_report, to_long
from leadtime.operators.filters import between_dates
from leadtime.plans import defaults as D
from leadtime.plans.monitor import CATEGORICAL, FEATURES
from leadtime.plans.prepare import prepare_delivery_dataset
from leadtime.session import content_key
from leadtime.sources import store
from leadtime.sources.schemas import LABEL

TRAINING_MONTHS = 3


def _months_later(month: dt.date, months: int) -> dt.date:
    years, index = divmod(month.year * 12 + month.month - 1 + months, 12)
    return dt.date(years, index + 1, 1)


def rolling_retrain_backtest(spark: SparkSession, source_dir: str, first_month: str = "2017-05-01",
                             params: dict | None = None, parallelism: int = 8) -> DataFrame:
    """One row per month with deliveries from ``first_month`` on: validation errors of always
    predicting the training mean, of a model fitted on the three months before, and of the model
    fitted for ``first_month``.

    The delivery rows are stored once, in date order, so each fit reads its own months only.  The
    fits are independent and run side by side: a boosted fit is a chain of short jobs that leaves
    most of a cluster idle.  The driver holds one row per month.
    """
    first = dt.date.fromisoformat(first_month)
    rows = prepare_delivery_dataset(spark, source_dir, start=None, end=None)
    month_of = F.trunc("purchase_dt", "month")
    y = F.col(LABEL)
    sums = {r["month"]: (r["n"], r["total"], r["squares"]) for r in rows.groupBy(month_of.alias("month")).agg(
        F.count(y).alias("n"), F.sum(y).alias("total"), F.sum(y * y).alias("squares")).collect() if r["month"]}
    months = sorted(m for m in sums if m >= first)

    def training_sums(month: dt.date) -> tuple[int, int]:
        before = [sums.get(_months_later(month, -i), (0, 0, 0)) for i in range(1, TRAINING_MONTHS + 1)]
        return sum(s[0] for s in before), sum(s[1] for s in before)

    def errors(month: dt.date, validation: DataFrame) -> dict[dt.date, float]:
        """Errors by month of the model fitted for ``month``; none without training rows."""
        if not training_sums(month)[0]:
            return {}
        train = rows.where(between_dates("purchase_dt", _months_later(month, -TRAINING_MONTHS),
                                         month - dt.timedelta(days=1)))
        scored = mp.fit(train, params).transform(validation)
        error = F.col("prediction") - y
        return {r["month"]: r["rmse"] for r in scored.groupBy(month_of.alias("month")).agg(
            F.sqrt(F.avg(error * error)).alias("rmse")).collect()}

    def in_month(month: dt.date) -> DataFrame:
        return rows.where(between_dates("purchase_dt", month, _months_later(month, 1) - dt.timedelta(days=1)))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        frozen = pool.submit(errors, first, rows.where(between_dates("purchase_dt", first, None)))
        fresh = {m: pool.submit(errors, m, in_month(m)) for m in months if m != first}
        frozen = frozen.result()
        fresh = {m: found.result().get(m) for m, found in fresh.items()} | {first: frozen.get(first)}

    def row(month: dt.date) -> tuple:
        n_train, total = training_sums(month)
        n, valid_total, squares = sums[month]
        mean = total / n_train if n_train else None
        mean_rmse = math.sqrt(squares / n - 2 * mean * valid_total / n + mean * mean) if n_train else None
        return month, n_train, n, mean_rmse, fresh[month], frozen.get(month)

    return spark.createDataFrame([row(m) for m in months], "month date, n_train bigint, n_valid bigint, "
                                 "mean_rmse double, fresh_rmse double, frozen_rmse double")


WEEKS_SCHEMA = ("week_start date, num_rows bigint, version int, drifted_columns int, retrained boolean, rmse double, "
                "baseline_start date, baseline_end date")


def retrain_on_drift(spark: SparkSession, source_dir: str, start=D.BACKFILL_START, end=D.BACKFILL_END,
                     params: dict | None = None, run: str | None = None, root: str | None = None) -> DataFrame:
    """One row per week: the model version in force, its error, how many features drifted from its
    baseline, and whether a new version was fitted.

    Version 1 learns from the training rows and is compared with the validation rows.  When at
    least half of the features drifted in a week, a new version learns from as many days up to
    that week's Sunday; it is in force from the next week on, with those days as its baseline.

    Models are published under the run's name.  Each finished week is appended to the run's log,
    together with the baseline that the next week needs: a run that failed goes on after its last
    finished week when it is called again with the same ``run``.
    """
    run = run or f"retrained-{uuid.uuid4().hex[:12]}"
    models = model_store(spark, source_dir, root)
    log = f"{models.root}/retraining/{run}/{content_key(start, end, params)}"
    delivery = prepare_delivery_dataset(spark, source_dir)
    first, last = week_range(start, end)
    training_days = dt.date.fromisoformat(D.TRAIN_END) - dt.date.fromisoformat(D.TRAIN_START)

    def version(number: int, days: tuple) -> mp.PipelineModel:
        """The run's published version ``number``, fitted on ``days`` unless a failed run left it."""
        model = models.load(run, version=number)
        if model is None:
            model = mp.fit(delivery.where(between_dates("purchase_dt", *days)), params)
            models.publish(model, run, params={**mp.DEFAULT_PARAMS, **(params or {})})
        return model

    done = store.read_log(spark, log, WEEKS_SCHEMA).orderBy(F.desc("week_start")).first()
    if done is None:
        monday, number, baseline = first, 1, (D.VALID_START, D.VALID_END)
        model = version(number, (D.TRAIN_START, D.TRAIN_END))
    else:
        monday, number = done["week_start"] + dt.timedelta(days=7), done["version"] + done["retrained"]
        baseline = done["baseline_start"], done["baseline_end"]
        model = version(number, baseline)
    while monday < last:
        sunday = monday + dt.timedelta(days=6)
        rows = delivery.where(between_dates("purchase_dt", monday, sunday))
        found = rmse_of(model.transform(rows)).first()
        drifted = 0
        if found["n"]:
            base = delivery.where(between_dates("purchase_dt", *baseline))
            drifted = drift_report(to_long(base, FEATURES), to_long(rows, FEATURES),
                                   categorical=CATEGORICAL).where("drifted").count()
        retrain = 2 * drifted >= len(FEATURES)
        in_force = number
        if retrain:
            number, baseline = number + 1, (sunday - training_days, sunday)
            model = version(number, baseline)
        baseline = tuple(dt.date.fromisoformat(d) if isinstance(d, str) else d for d in baseline)
        store.append_rows(spark.createDataFrame(
            [(monday, found["n"], in_force, drifted, retrain, found["rmse"], *baseline)], WEEKS_SCHEMA), log)
        monday += dt.timedelta(days=7)
    return store.read_log(spark, log, WEEKS_SCHEMA).drop("baseline_start", "baseline_end")
