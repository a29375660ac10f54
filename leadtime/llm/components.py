"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtime.session import ensure_checkpoint_dir


class Rounds:
    """Tables of an iteration, written to the shared folder.

    Reading a table back cuts its lineage and gives the planner its true size.  A finished
    round's tables are removed once the next round has replaced them.
    """

    def __init__(self, df: DataFrame):
        self.spark = df.sparkSession
        self.folder = f"{ensure_checkpoint_dir(self.spark)}/components-{uuid.uuid4().hex}"
        self.current: dict[str, str] = {}
        self.count = 0

    def write(self, name: str, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{name}-{self.count}"
        df.write.parquet(path)
        if name in self.current:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.current[name])
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
        self.current[name] = path
        return self.spark.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for links with columns ``a``, ``b``.

    Each round hangs every node below its smallest neighbour, follows these pointers a few steps
    and contracts the graph to the nodes pointed at, so the links left shrink quickly.  Rounds
    end when no link is left.  No links give no rows.
    """
    rounds = Rounds(links)
    links = rounds.write("links", links.select("a", "b").where("a <> b").distinct())
    labels = rounds.write("labels", links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
                          .withColumn("component", F.col("node")))
    while not links.isEmpty():
        up = rounds.write("up", links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("top"))
                          .groupBy("node").agg(F.min("top").alias("top")))
        for _ in range(2):
            further = up.toDF("top", "further")
            up = up.join(further, "top", "left").select("node", F.coalesce("further", "top").alias("top"))
        up = rounds.write("folded", up)

        def lifted(table: DataFrame, column: str) -> DataFrame:
            return (table.join(up.withColumnRenamed("node", column), column, "left")
                    .withColumn(column, F.coalesce("top", column)).drop("top"))
        labels = rounds.write("labels", lifted(labels, "component"))
        links = rounds.write("links", lifted(lifted(links, "a"), "b").select("a", "b").where("a <> b").distinct())
    return labels
