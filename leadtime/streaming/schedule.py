"""Periodic batch jobs on Structured Streaming triggers.

A rate source ticks and ``foreachBatch`` runs the job once per trigger, so the schedule
is Spark's own processing-time trigger with a checkpoint, and no separate scheduler process
is needed.  A run that fails is logged; the job is called again at the next trigger.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)


def run_every(spark: SparkSession, job, checkpoint_dir: str, interval: str):
    """Start a streaming query that calls ``job()`` once per ``interval``; returns it."""
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()

    def run(_batch: DataFrame, _epoch: int) -> None:
        try:
            job()
        except Exception:
            logger.exception("the scheduled job failed; it runs again at the next trigger")

    return (ticks.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint_dir)
            .trigger(processingTime=interval).start())
