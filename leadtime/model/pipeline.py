"""The delivery-time model: an MLlib pipeline of target encoding, imputation, vector
assembly and gradient-boosted regression trees.

* The seller postal prefix is a high-cardinality category.  ``TargetEncoder`` replaces
  it with the smoothed mean label of its training rows, (label_sum + m * mean) / (n + m);
  NULL and prefixes unseen in training get the training mean.  A ``SQLTransformer``
  then re-emits the encoded value as a plain number, so the tree learner treats it as
  continuous instead of as a category with thousands of levels.
* Missing coordinates are imputed with the training means, so a row with a missing
  feature still gets a finite prediction.
* ``GBTRegressor`` fits squared-error boosted trees.

Fitting, saving, loading and scoring are all distributed; scoring is a narrow
projection (no shuffle) shared by batch and streaming jobs.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, SQLTransformer, TargetEncoder, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtime.plans import defaults as D
from leadtime.session import ensure_checkpoint_dir
from leadtime.sources.schemas import CATEGORICAL_FEATURES, LABEL, NUMERICAL_FEATURES

FEATURES = (*CATEGORICAL_FEATURES, *NUMERICAL_FEATURES)

# Parameters of a fit when the caller gives none: shallow trees, at least ten rows per
# leaf and a small step, because the three features carry little signal and deeper
# trees fit noise in small training sets.
DEFAULT_PARAMS = {"max_iter": 50, "step_size": 0.05, "max_depth": 3, "min_instances_per_node": 10}
DEFAULT_SMOOTHING = 10.0
ROWS_PER_TASK = 50_000
# Every task of a boosted fit is sent the trees grown since the last checkpoint.
TREES_PER_CHECKPOINT = 4


def feature_stages(categorical=CATEGORICAL_FEATURES, numerical=NUMERICAL_FEATURES,
                   label: str = LABEL, smoothing: float = DEFAULT_SMOOTHING) -> list:
    encoded = [f"{c}__te" for c in categorical]
    numeric_cats = [f"{c}__num" for c in categorical]
    imputed = [f"{c}__imp" for c in numerical]
    stages = []
    if categorical:
        stages.append(TargetEncoder(inputCols=list(categorical), outputCols=encoded, labelCol=label,
                                    targetType="continuous", handleInvalid="keep", smoothing=smoothing))
        plain = ", ".join(f"`{e}` + 0.0D AS `{n}`" for e, n in zip(encoded, numeric_cats))
        stages.append(SQLTransformer(statement=f"SELECT *, {plain} FROM __THIS__"))
    if numerical:
        stages.append(Imputer(inputCols=list(numerical), outputCols=imputed, strategy="mean"))
    stages.append(VectorAssembler(inputCols=numeric_cats + imputed, outputCol="features",
                                  handleInvalid="keep"))
    return stages


def regressor(params: dict, label: str = LABEL, seed: int = D.SEED) -> GBTRegressor:
    p = {**DEFAULT_PARAMS, **(params or {})}
    return GBTRegressor(featuresCol="features", labelCol=label, predictionCol="prediction",
                        lossType="squared", maxIter=int(p["max_iter"]), stepSize=float(p["step_size"]),
                        maxDepth=int(p["max_depth"]), checkpointInterval=TREES_PER_CHECKPOINT,
                        minInstancesPerNode=int(p["min_instances_per_node"]), seed=seed)


def delivery_pipeline(params: dict | None = None, categorical=CATEGORICAL_FEATURES,
                      numerical=NUMERICAL_FEATURES, label: str = LABEL, seed: int = D.SEED,
                      smoothing: float = DEFAULT_SMOOTHING) -> Pipeline:
    return Pipeline(stages=[*feature_stages(categorical, numerical, label, smoothing),
                            regressor(params or {}, label, seed)])


def training_frame(train: DataFrame, columns, label: str = LABEL) -> DataFrame:
    """Training rows with a label, pruned to the model's columns."""
    return train.select(*columns, label).where(F.col(label).isNotNull())


def _out_of_fold(rows: DataFrame, column: str, label: str, smoothing: float, folds: int = 5) -> DataFrame:
    """``rows`` with ``<column>__te`` learned from the other folds only.

    A row's own label never enters its encoding.  Sums per value and fold are subtracted from the
    value's totals, so one aggregate serves all folds.
    """
    fold = F.pmod(F.xxhash64(*[c for c in rows.columns if "__" not in c]), F.lit(folds))
    rows = rows.withColumn("__fold", fold)
    sums = rows.groupBy(column, "__fold").agg(F.count(label).alias("__n"), F.sum(label).alias("__s"))
    totals = sums.groupBy(column).agg(F.sum("__n").alias("__tn"), F.sum("__s").alias("__ts"))
    mean = rows.agg(F.avg(label)).scalar()
    others = (sums.alias("f").join(totals.alias("t"), F.col(f"f.{column}").eqNullSafe(F.col(f"t.{column}")))
              .select(F.col(f"f.{column}").alias("__value"), F.col("__fold").alias("__of"),
                      ((F.col("__ts") - F.col("__s") + smoothing * mean)
                       / (F.col("__tn") - F.col("__n") + smoothing)).alias("__encoded")))
    return (rows.join(others, F.col(column).eqNullSafe(F.col("__value")) & (F.col("__fold") == F.col("__of")))
            .withColumn(f"{column}__te", F.col("__encoded"))
            .drop("__fold", "__value", "__of", "__encoded"))


def fit_features(rows: DataFrame, categorical=CATEGORICAL_FEATURES, numerical=NUMERICAL_FEATURES,
                 label: str = LABEL, smoothing: float = DEFAULT_SMOOTHING) -> tuple[PipelineModel, DataFrame]:
    """The fitted feature stages, and ``features`` and ``label`` of the rows to train on."""
    model = Pipeline(stages=feature_stages(categorical, numerical, label, smoothing)).fit(rows)
    stages = list(model.stages)
    encoded = rows
    if categorical:
        encoded = stages.pop(0).transform(rows)
        for column in categorical:
            encoded = _out_of_fold(encoded, column, label, smoothing)
    for stage in stages:
        encoded = stage.transform(encoded)
    # Boosting runs several jobs for each tree: no more tasks than the rows are worth.  The rows are
    # dealt anew: with merged partitions these few tasks would also do all the joins and sorts above.
    tasks = max(1, math.ceil(rows.count() / ROWS_PER_TASK))
    return model, encoded.select("features", label).repartition(tasks)


def store_for_boosting(rows: DataFrame) -> DataFrame:
    """``rows`` stored in the checkpoint folder, for the thousands of short jobs of a boosted fit.

    Spark sends each task all steps that lead to its rows.  Cached rows would still bring the joins
    before them along, and would hold all fits of a search to the few executors that cache them.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def fit(train: DataFrame, params: dict | None = None, categorical=CATEGORICAL_FEATURES,
        numerical=NUMERICAL_FEATURES, label: str = LABEL, seed: int = D.SEED) -> PipelineModel:
    """Fit features and regressor; the training features are stored once for the boosting iterations."""
    model, rows = fit_features(training_frame(train, [*categorical, *numerical], label), categorical, numerical, label)
    return PipelineModel([*model.stages, regressor(params, label, seed).fit(store_for_boosting(rows))])


def score(model: PipelineModel, df: DataFrame, features=FEATURES, keep=()) -> DataFrame:
    """The feature columns (plus ``keep``) and the unrounded ``prediction``."""
    return model.transform(df).select(*keep, *features, F.col("prediction").cast("double"))


def gbt_stage(model: PipelineModel):
    return model.stages[-1]


def feature_importances(model: PipelineModel, features=FEATURES) -> list[tuple[str, float]]:
    """(feature, importance) pairs scaled to sum to 100, or all 0 without any split."""
    imp = gbt_stage(model).featureImportances.toArray()
    total = float(sum(imp))
    return [(f, float(v) * 100.0 / total if total > 0 else 0.0) for f, v in zip(features, imp)]
