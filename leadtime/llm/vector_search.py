"""Exact search for the vectors with the largest inner products.

Vectors are dealt into shards by a hash of their id and queries into blocks; a task holds one
shard and one block.  It builds a ball tree over the shard and descends it with all queries of
the block at once.  A ball is skipped by the queries whose inner product with any point in it
can't reach their current k-th score.  That score starts from a small sample that all shards
see, so even the first balls of a shard can be skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadtime.llm.text import read_table

LEAF = 256
NONE = np.iinfo(np.int64).min


class Ball:
    """A node of the tree: its centre, radius and either two children or its points."""

    def __init__(self, points: np.ndarray, ids: np.ndarray):
        self.centre = points.mean(axis=0)
        self.radius = float(np.sqrt(((points - self.centre) ** 2).sum(axis=1).max()))
        self.children: tuple[Ball, Ball] | None = None
        self.points, self.ids = points, ids
        if len(points) > LEAF and self.radius > 0:
            far = points[np.argmax(((points - self.centre) ** 2).sum(axis=1))]
            order = np.argsort(points @ (far - self.centre), kind="stable")
            halves = order[:len(order) // 2], order[len(order) // 2:]
            self.children = tuple(Ball(points[half], ids[half]) for half in halves)

    def bound(self, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """No point of the ball has a larger inner product; rounding is allowed for."""
        reach = norms * self.radius
        return queries @ self.centre + reach + 1e-9 * (norms * np.linalg.norm(self.centre) + reach) + 1e-6


class Search:
    """The best ``k`` points so far of each query in a block."""

    def __init__(self, queries: np.ndarray, ids: np.ndarray, floor: np.ndarray, k: int):
        self.queries, self.ids, self.floor = queries, ids, floor
        self.norms = np.linalg.norm(queries, axis=1)
        self.scores = np.full((len(ids), k), NONE)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def visit(self, ball: Ball, who: np.ndarray) -> None:
        """Search a ball for the queries ``who``, the more promising half first for each."""
        current = np.maximum(self.scores[who, -1], self.floor[who])
        who = who[ball.bound(self.queries[who], self.norms[who]) >= current]
        if not len(who):
            return
        if ball.children is None:
            for at in range(0, len(ball.ids), LEAF):
                self.compare(ball.points[at:at + LEAF], ball.ids[at:at + LEAF], who)
            return
        left, right = ball.children
        leftwards = left.bound(self.queries[who], self.norms[who]) >= right.bound(self.queries[who], self.norms[who])
        self.visit(left, who[leftwards])
        self.visit(right, who)
        self.visit(left, who[~leftwards])

    def compare(self, points: np.ndarray, ids: np.ndarray, who: np.ndarray) -> None:
        scores = np.rint(self.queries[who] @ points.T).astype(np.int64)
        scores[self.ids[who][:, None] == ids] = NONE
        better = (scores >= np.maximum(self.scores[who, -1], self.floor[who])[:, None]).any(axis=1)
        who, scores = who[better], scores[better]
        scores = np.hstack([self.scores[who], scores])
        found = np.hstack([self.found[who], np.broadcast_to(ids, (len(who), len(ids)))])
        best = np.lexsort((found, -scores.astype(np.float64)), axis=1)[:, :self.scores.shape[1]]
        self.scores[who] = np.take_along_axis(scores, best, axis=1)
        self.found[who] = np.take_along_axis(found, best, axis=1)


def integer_vectors(table: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector``: every component x as floor(scale * x).

    Null vectors and vectors with a null or non-finite component are left out.
    """
    def finite(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (table.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.col("embedding").isNotNull() & F.forall("embedding", finite))
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x * scale)).alias("vector")))


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = 8192,
                 block_rows: int = 8192, sample_rows: int = 1024) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best partners of each query.

    Equal scores rank by ``vec_id``; a row is no partner of itself, and a query with fewer than
    ``k`` partners has them all.  Only vectors as long as the query are compared.  Products stay
    exact below 2**53.
    """
    vectors = vectors.withColumn("size", F.size("vector"))
    queries = queries.withColumn("size", F.size("vector"))
    shards = max(1, math.ceil(vectors.count() / shard_rows))
    blocks = max(1, math.ceil(queries.count() / block_rows))
    sample = (vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < (sample_rows / (shards * shard_rows)) * (1 << 20))
              .select("vec_id", "size", "vector").collect())
    seeds = {size: (np.array([r["vec_id"] for r in sample if r["size"] == size]),
                    np.array([r["vector"] for r in sample if r["size"] == size], np.float64))
             for size in {r["size"] for r in sample}}

    def with_floor(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each query's k-th score within the sample, which its k-th score overall can't miss."""
        for batch in batches:
            floors = []
            for query_id, size, vector in zip(batch["vec_id"], batch["size"], batch["vector"]):
                ids, points = seeds.get(size, (np.array([]), None))
                others = ids != query_id
                if others.sum() < k:
                    floors.append(NONE)
                else:
                    floors.append(int(np.rint(np.partition((points @ vector)[others], -k)[-k])))
            yield batch.assign(floor=floors)

    def search(key: tuple, points: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if points.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        run = Search(np.stack(asked["vector"]).astype(np.float64), asked["vec_id"].to_numpy(),
                     asked["floor"].to_numpy(), k)
        run.visit(Ball(np.stack(points["vector"]).astype(np.float64), points["vec_id"].to_numpy()),
                  np.arange(len(asked)))
        there = run.scores > NONE
        return pd.DataFrame({"query_id": np.repeat(run.ids, k)[there.ravel()], "vec_id": run.found[there],
                             "score": run.scores[there]})

    def numbers(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    cell = ["size", "shard", "block"]
    dealt = (vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
             .withColumn("block", numbers(blocks)))
    asked = (queries.select("vec_id", "size", "vector")
             .mapInPandas(with_floor, "vec_id long, size int, vector array<long>, floor long")
             .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
             .withColumn("shard", numbers(shards)))
    found = dealt.groupBy(cell).cogroup(asked.groupBy(cell)).applyInPandas(
        search, "query_id long, vec_id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best partners of every hundredth vector of the ``embeddings`` table."""
    vectors = integer_vectors(read_table(spark, folder, "embeddings"))
    return top_products(vectors, vectors.where("vec_id % 100 = 0"))
