"""Boosted trees over a grid of feature levels, for searches that fit thousands of trees.

A tree learner that bins its features into a few levels treats all rows of one grid cell alike: it
needs only their number and the sum of their labels.  ``summarise`` lets Spark count both over all
rows.  With three features and 32 levels that leaves 32,768 cells at most, however many rows there
are, so one task grows a model's trees without a distributed job for every level of every tree.

The trees are those of ``GBTRegressor`` with squared error: a first tree on the labels, later ones on
twice the residuals, each split at the largest variance gain.  As every split lies between two
levels, the trees together are a table of one prediction per cell, which is what the model keeps.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

LEVELS = 32


class Grid(NamedTuple):
    """Per feature the values between its levels; per cell its rows and the sum of their labels."""
    thresholds: list[list[float]]
    count: np.ndarray
    total: np.ndarray


def _shape(thresholds: list[list[float]]) -> tuple[int, ...]:
    return tuple(len(t) + 1 for t in thresholds)


def _cells(thresholds: list[list[float]], features: pd.Series) -> np.ndarray:
    """The number of each row's cell; a value equal to a threshold lies below it."""
    if not len(features):
        return np.zeros(0, dtype=np.int64)
    values = np.stack(features.to_numpy())
    return np.ravel_multi_index([np.searchsorted(t, values[:, k]) for k, t in enumerate(thresholds)],
                                _shape(thresholds))


def _thresholds(features: DataFrame, levels: int) -> list[list[float]]:
    """Values that part each feature into levels of about equally many rows, or into its single
    values if they are few.

    A frequent value may fill several levels; the values after it then get one each until the
    levels are used up, as MLlib's tree learners do.
    """
    by_value = Window.partitionBy("feature").orderBy("value")
    whole = Window.partitionBy("feature")
    middle = F.sum("n").over(by_value) - F.col("n") / 2
    number = F.row_number().over(by_value)
    filled = F.when((number == 1) | (F.count("value").over(whole) <= levels), number) \
        .otherwise(F.ceil(levels * middle / F.sum("n").over(whole)))
    ranges = (features.select(F.posexplode("features").alias("feature", "value"))
              .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
              .select("feature", "value", number.alias("number"), filled.alias("filled"))
              .select("feature", "value",
                      (F.col("number") + F.min(F.col("filled") - F.col("number")).over(by_value)).alias("level"))
              .groupBy("feature", "level").agg(F.min("value").alias("low"), F.max("value").alias("high"))
              .orderBy("feature", "level").collect())
    found = [[] for _ in range(1 + max(r["feature"] for r in ranges))]
    for below, above in zip(ranges, ranges[1:]):
        if below["feature"] == above["feature"]:
            found[below["feature"]].append((below["high"] + above["low"]) / 2)
    return found


def summarise(rows: DataFrame, label: str, levels: int = LEVELS) -> Grid:
    """The grid of ``features`` (few of them) and ``label`` over all rows."""
    rows = rows.select(vector_to_array("features").alias("features"), F.col(label).cast("double").alias("label"))
    thresholds = _thresholds(rows, levels)

    @F.pandas_udf("long")
    def cell(features: pd.Series) -> pd.Series:
        return pd.Series(_cells(thresholds, features))

    count, total = np.zeros((2, int(np.prod(_shape(thresholds)))))
    for r in rows.groupBy(cell("features").alias("cell")).agg(F.count(F.lit(1)).alias("n"),
                                                              F.sum("label").alias("total")).collect():
        count[r["cell"]], total[r["cell"]] = r["n"], r["total"]
    return Grid(thresholds, count, total)


def boost(grid: Grid, max_iter: int, step_size: float, max_depth: int,
          min_instances_per_node: int) -> tuple[np.ndarray, np.ndarray]:
    """The prediction of every cell after ``max_iter`` trees, and the variance gain by feature."""
    shape = _shape(grid.thresholds)
    levels, width = np.indices(shape).reshape(len(shape), -1), max(shape)
    prediction, gains = np.zeros(len(grid.count)), np.zeros(len(shape))
    for tree in range(max_iter):
        residual = grid.total - grid.count * prediction
        node = np.zeros(len(residual), dtype=np.int64)
        for depth in range(max_depth):
            # Rows and residuals of each node at or below each level of each feature.
            places = [(node * width + level, 2 ** depth * width) for level in levels]
            n, s = (np.stack([np.bincount(at, cells, size).reshape(-1, width) for at, size in places], axis=1)
                    .cumsum(axis=2) for cells in (grid.count, residual))
            all_n, all_s = n[:, :, -1:], s[:, :, -1:]
            allowed = np.minimum(n, all_n - n) >= max(1, min_instances_per_node)
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(allowed, s ** 2 / n + (all_s - s) ** 2 / (all_n - n) - all_s ** 2 / all_n, 0)
            gain = gain.reshape(len(gain), -1)
            best = gain.argmax(axis=1)
            gain = gain[np.arange(len(gain)), best]
            split = gain > 1e-9
            if not split.any():
                break
            feature, level = np.divmod(best, width)
            gains += np.bincount(feature[split], gain[split], len(shape)) * (4 if tree else 1)
            # Cells of a node without a split all go on to its first child.
            level = np.where(split, level, width)
            node = 2 * node + (levels[feature[node], np.arange(len(node))] > level[node])
        n, s = np.bincount(node, grid.count), np.bincount(node, residual)
        prediction += (2 * step_size if tree else 1) * (s / np.maximum(n, 1))[node]
    return prediction, gains


class GridBoostedModel(Model, HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Boosted trees as one prediction per cell of the feature grid."""

    thresholds = Param(Params._dummy(), "thresholds", "values between the levels of each feature",
                       TypeConverters.toList)
    predictions = Param(Params._dummy(), "predictions", "prediction of each cell", TypeConverters.toListFloat)
    gains = Param(Params._dummy(), "gains", "variance gain of the splits on each feature", TypeConverters.toListFloat)

    @property
    def featureImportances(self) -> DenseVector:
        gains = np.array(self.getOrDefault(self.gains))
        return Vectors.dense(gains / (gains.sum() or 1))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        thresholds, predictions = self.getOrDefault(self.thresholds), np.array(self.getOrDefault(self.predictions))

        @F.pandas_udf("double")
        def predict(features: pd.Series) -> pd.Series:
            return pd.Series(predictions[_cells(thresholds, features)])

        return dataset.withColumn(self.getPredictionCol(), predict(vector_to_array(self.getFeaturesCol())))


def fit(spark: SparkSession, grid: Grid, params: dict) -> GridBoostedModel:
    """The model of one parameter set, its trees grown in one task."""
    predictions, gains = spark.sparkContext.parallelize([params], 1).map(lambda p: boost(grid, **p)).first()
    return GridBoostedModel()._set(thresholds=grid.thresholds, predictions=predictions.tolist(), gains=gains.tolist())
