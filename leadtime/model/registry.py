"""Model storage: the trial log of parameter searches and the registry of published
model versions.  Both are append-only Parquet tables; models are saved as MLlib
``PipelineModel`` folders under fresh paths (never overwritten)."""

from __future__ import annotations

import time
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.sources import store

TRIALS_SCHEMA = ("experiment string, trial_id bigint, max_iter int, step_size double, max_depth int, "
                 "min_instances_per_node int, rmse double, model_path string, active boolean, "
                 "started_at timestamp_ntz")
# Loaded models by (Spark application, path).  A saved version is never rewritten, so
# a path always names the same model and the loaded object can be reused.
_LOADED: dict[tuple[str, str], PipelineModel] = {}

REGISTRY_SCHEMA = ("model_name string, version int, model_path string, experiment string, "
                   "trial_id bigint, max_iter int, step_size double, max_depth int, "
                   "min_instances_per_node int, registered_at timestamp_ntz")


class ModelStore:
    """Folders of one model store: ``trials/``, ``registry/`` and ``models/``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def trials_dir(self) -> str:
        return f"{self.root}/trials"

    @property
    def registry_dir(self) -> str:
        return f"{self.root}/registry"

    def trials(self) -> DataFrame:
        return store.read_log(self.spark, self.trials_dir, TRIALS_SCHEMA)

    def registry(self) -> DataFrame:
        return store.read_log(self.spark, self.registry_dir, REGISTRY_SCHEMA)

    def new_model_path(self, kind: str, name: str) -> str:
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        return f"{self.root}/{kind}/{name}/{stamp}-{uuid.uuid4().hex[:8]}"

    def save(self, model: PipelineModel, kind: str, name: str) -> str:
        path = self.new_model_path(kind, name)
        model.write().save(path)
        return path

    @staticmethod
    def new_trial_ids(count: int) -> list[int]:
        """``count`` ids in a row for one search's trials.

        They start at a random 62-bit number, not after the log's largest one, which a second
        search running at the same time would read as well.
        """
        first = uuid.uuid4().int >> 66
        return list(range(first, first + count))

    def append_trials(self, rows: DataFrame) -> None:
        store.append_rows(rows.select(*[c.split()[0] for c in TRIALS_SCHEMA.split(", ")]),
                          self.trials_dir, partition_by=["experiment"])

    def latest(self, model_name: str, searched: bool = True, version: int | None = None):
        """The newest registry row of a model name, or that of one ``version``; None if there is none.

        Without ``searched``, versions that a parameter search chose don't count.
        """
        rows = self.registry().where(F.col("model_name") == F.lit(model_name))
        if not searched:
            rows = rows.where("experiment is null")
        if version is not None:
            rows = rows.where(F.col("version") == version)
        return rows.orderBy(F.col("version").desc()).limit(1).first()

    def publish(self, model: PipelineModel, model_name: str, experiment=None, trial_id=None,
                params: dict | None = None) -> dict:
        """Save a model as the next version of ``model_name`` and record it."""
        last = self.latest(model_name)
        version = (last["version"] + 1) if last is not None else 1
        path = self.save(model, "models", f"{model_name}/v{version}")
        p = params or {}
        record = {"model_name": model_name, "version": int(version), "model_path": path,
                  "experiment": experiment, "trial_id": trial_id,
                  "max_iter": p.get("max_iter"), "step_size": p.get("step_size"),
                  "max_depth": p.get("max_depth"),
                  "min_instances_per_node": p.get("min_instances_per_node")}
        row = self.spark.createDataFrame([tuple(record[c.split()[0]] if c.split()[0] in record else None
                                                for c in REGISTRY_SCHEMA.split(", "))], REGISTRY_SCHEMA)
        store.append_rows(row.withColumn("registered_at", F.localtimestamp()), self.registry_dir)
        return record

    def load(self, model_name: str, searched: bool = True, version: int | None = None) -> PipelineModel | None:
        last = self.latest(model_name, searched, version)
        if last is None:
            return None
        key = (self.spark.sparkContext.applicationId, last["model_path"])
        if key not in _LOADED:
            _LOADED[key] = PipelineModel.load(last["model_path"])
        return _LOADED[key]
