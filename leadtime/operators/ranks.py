"""Ranks over a whole column without a window over the whole column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def mean_ranks(counts: DataFrame, value: str, count: str, by=()) -> DataFrame:
    """``counts`` with ``mean_rank``: the mean rank, from 1, that equal values share in their group.

    ``counts`` holds how often each value occurs (``count``); a value may have several rows.
    Rows are range-partitioned by group and value, so a partition's ranks follow from its own
    rows and the number of values in the partitions before it.  Windows therefore hold one
    partition's part of a group, whatever the group's size.  The partition numbers are
    checkpointed: a task that runs again must not deal them anew.
    """
    by = list(by)
    rows = counts.repartitionByRange(*by, value).withColumn("_part", F.spark_partition_id()).checkpoint()
    part = [*by, "_part"]
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(*part).agg(F.sum(count).alias("_size")).select(
        *part, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    up_to = Window.partitionBy(*part).orderBy(value).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ties = F.sum(count).over(Window.partitionBy(*part, value))
    ranked = rows.withColumns({"_last": F.sum(count).over(up_to), "_ties": ties})
    return (ranked.join(offsets, part)
            .withColumn("mean_rank", F.col("_offset") + F.col("_last") - (F.col("_ties") - 1) / F.lit(2.0))
            .drop("_part", "_last", "_ties", "_offset"))
