"""Similarity join of documents by the Jaccard index of their five-word shingles.

The join multiplies the document-by-shingle matrix with its transpose, in blocks:

1. Column blocks of the matrix find the shingles that more than one document has.  A document
   whose other shingles already cost it too much of the union can have no partner and goes.
2. Of each remaining document only the rarest shingles are paired: two similar documents share
   one of them, at places in both that leave room for the overlap their sizes ask for.
3. The product is taken for these pairs only, one column block after another.  Overlaps add up, and
   a pair goes as soon as the columns left can't bring it to the overlap that both sizes ask for.

Only the classes of linked documents are wanted, so pairs within a class are never listed:
documents are first compared with one partner for each rare shingle, and afterwards only pairs
between different classes.  That keeps thousands of near copies linear, and loses no link that
would join two classes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.llm.components import connected_components
from leadtime.llm.text import read_table, row_key, without_rows
from leadtime.session import ensure_checkpoint_dir

WIDTH = 5
#: Documents handled at once in a task.
ROWS = 1000
#: Shingles cut into column blocks at once: at least these, and more when there are many blocks.
CUT_SHINGLES, MOST_CUT_SHINGLES = 500_000, 10_000_000
#: Each column block has two tasks to fall into, so few tasks get several; beyond this number they share.
MOST_BLOCK_TASKS = 50_000
#: Where the column blocks of the product end, as shares of all columns.  The first ones are small:
#: most pairs go there.
PRODUCT_BLOCKS = (0.1, 0.3, 1.0)
#: Shingles in a column block, on average.  Each block names the owners of its shingles anew, so few
#: large blocks move less than many small ones.
BLOCK_SHINGLES = 3_000_000
#: Documents put together again in one task, on average.
BUCKET_DOCUMENTS = 4000
#: Documents looked at for shingles so common that they would fill a block, and the share that counts.
SAMPLE, COMMON = 4000, 0.005
#: Counts of documents stop here: they only order shingles by rarity, and ties have an order too.
MOST_COUNTED = 2**16 - 1

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                 0xA0761D6478BD642F], np.uint64)


def shingle_hashes(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the five-word shingles of a text.

    Words lie between ASCII blanks and ignore the case of A-Z.  A shorter text is one shingle of
    all its words; a text without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(WIDTH, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, np.uint64)
    for i in range(width):
        total += hashes[i:i + count] * _ODD[i]
    total ^= total >> np.uint64(32)
    total *= _ODD[0]
    return np.unique(total ^ total >> np.uint64(29))


def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            yield batch.iloc[at:at + ROWS]


def shingle_counts(docs: DataFrame) -> DataFrame:
    """``row_key``, ``doc_id``, the size ``n`` of its set and a hash ``set_key`` equal for equal sets."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts(batches):
            sets = [shingle_hashes(text) for text in part["text"]]
            yield pd.DataFrame({"row_key": part["row_key"].array, "has_id": part["has_id"].array, "id": part["id"].array,
                                "n": [len(s) for s in sets],
                                "set_key": [xxhash.xxh3_64_intdigest(s.tobytes()) >> 1 for s in sets]})
    # A column with nulls would reach pandas as floats, which can't hold every id.
    return (docs.select("row_key", F.col("doc_id").isNotNull().alias("has_id"),
                        F.coalesce("doc_id", F.lit(0)).cast("long").alias("id"), "text")
            .mapInPandas(count, "row_key long, has_id boolean, id long, n long, set_key long")
            .select("row_key", F.when(F.col("has_id"), F.col("id")).alias("doc_id"), "n", "set_key"))


def common_shingles(docs: DataFrame, documents: int) -> np.ndarray:
    """Shingles found in many documents of a small sample.

    They are known to be shared, so they needn't meet in one block.  Missing one only makes a
    block larger; it changes no result.
    """
    chosen = docs.where(F.pmod(F.xxhash64("row_key"), F.lit(1 << 30)) < SAMPLE / max(documents, 1) * (1 << 30))

    def count(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        found, times = np.unique(np.concatenate([shingle_hashes(text) for text in group["text"]]), return_counts=True)
        return pd.DataFrame({"shingles": [found[times >= max(COMMON * SAMPLE, 2)].tobytes()]})

    rows = (chosen.select("text").groupBy(F.lit(0).alias("all")).applyInPandas(count, "shingles binary").collect())
    return np.frombuffer(bytes(rows[0]["shingles"]), np.uint64) if rows else np.zeros(0, np.uint64)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where a new value begins in sorted values."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][:len(values)])


def shared_shingles(docs: DataFrame, blocks: int, buckets: int, common: np.ndarray) -> DataFrame:
    """The shingles that more than one document has, one row per column block and ``bucket``.

    A document is in the bucket ``row_key`` modulo ``buckets``.  ``owners`` (``row_key``), ``shingles``
    (both 64 bits) and ``counts`` (16 bits: how many documents have the shingle) run in parallel.
    Between the two steps an owner is written once for up to 255 of its shingles of a block.
    """
    at_once = min(max(CUT_SHINGLES, 20 * blocks), MOST_CUT_SHINGLES)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, sizes, keys = [], [], []
        for part in parts(batches):
            sets = [shingle_hashes(text) for text in part["text"]]
            held += sets
            keys.append(part["row_key"].to_numpy(np.int64))
            sizes += map(len, sets)
            if sum(sizes) >= at_once:
                yield from blocked(np.concatenate(held), np.repeat(np.concatenate(keys), sizes))
                held, sizes, keys = [], [], []
        if keys:
            yield from blocked(np.concatenate(held), np.repeat(np.concatenate(keys), sizes))

    def blocked(hashes: np.ndarray, owners: np.ndarray) -> Iterator[pd.DataFrame]:
        everywhere = np.isin(hashes, common)
        column = ((hashes >> np.uint64(32)) % np.uint64(blocks)).astype(np.int64)
        for known in (True, False):
            own = np.flatnonzero(everywhere == known)
            own = own[np.argsort(column[own], kind="stable")]
            rows, starts = [], run_starts(column[own])
            for start, end in zip(starts, np.r_[starts[1:], len(own)]):
                run = own[start:end]
                heads = run_starts(owners[run])
                lengths = np.diff(np.r_[heads, len(run)])
                pieces = -(-lengths // 255)
                sizes = np.full(pieces.sum(), 255)
                sizes[np.cumsum(pieces) - 1] = lengths - 255 * (pieces - 1)
                rows.append((column[run[0]], known, np.repeat(owners[run[heads]], pieces).tobytes(),
                             sizes.astype(np.uint8).tobytes(), hashes[run].tobytes()))
            yield pd.DataFrame(rows, columns=["block", "common", "owners", "sizes", "hashes"])

    def count(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        def joined(column: str, kind) -> np.ndarray:
            return np.frombuffer(b"".join(group[column]), kind)
        hashes = joined("hashes", np.uint64)
        owners = np.repeat(joined("owners", np.int64), joined("sizes", np.uint8))
        known = np.repeat(group["common"].to_numpy(bool), group["hashes"].str.len() // 8)
        order = np.argsort(hashes, kind="stable")
        times = np.diff(np.r_[run_starts(hashes[order]), len(order)])
        counts = np.empty(len(order), np.uint16)
        counts[order] = np.repeat(np.minimum(times, MOST_COUNTED), times)
        counts[known] = MOST_COUNTED
        shared = np.flatnonzero(counts > 1)
        shared = shared[np.argsort(owners[shared] % buckets, kind="stable")]
        bucket = owners[shared] % buckets
        starts = run_starts(bucket)
        runs = [(bucket[a], shared[a:b]) for a, b in zip(starts, np.r_[starts[1:], len(shared)])]
        return pd.DataFrame([(i, owners[run].tobytes(), hashes[run].tobytes(), counts[run].tobytes()) for i, run in runs],
                            columns=["bucket", "owners", "shingles", "counts"])

    return (docs.select("row_key", "text")
            .mapInPandas(cut, "block long, common boolean, owners binary, sizes binary, hashes binary")
            .repartition(2 * min(blocks, MOST_BLOCK_TASKS), "block")
            .groupBy("block").applyInPandas(count, "bucket long, owners binary, shingles binary, counts binary"))


def linkable_documents(shared: DataFrame, sizes: DataFrame, buckets: int, percent: int) -> DataFrame:
    """Documents of ``sizes`` with enough shared shingles for a partner.

    Columns: ``row_key``, ``n``, its sorted shared shingles in the column ``blocks`` of the product and the
    ``rarest`` of them, as (``shingle``, ``place``), among which a similar document must have one;
    places count the document's own shingles first.
    """
    edges = np.array([int(share * 2**64) - 2**63 for share in PRODUCT_BLOCKS[:-1]], np.int64)

    def put_together(key: tuple, found: pd.DataFrame, sizes: pd.DataFrame) -> pd.DataFrame:
        owners, ids = (np.frombuffer(b"".join(found[c]), np.int64) for c in ("owners", "shingles"))
        counts = np.frombuffer(b"".join(found["counts"]), np.uint16)
        order = np.lexsort((ids, counts, owners))
        owners, ids = owners[order], ids[order]
        # A repeated row has brought the same shingles again.
        new = np.r_[True, (owners[1:] != owners[:-1]) | (ids[1:] != ids[:-1])][:len(owners)]
        owners, ids = owners[new], ids[new]
        keys, ns = sizes["row_key"].to_numpy(np.int64), sizes["n"].to_numpy(np.int64)
        starts, ends = np.searchsorted(owners, keys), np.searchsorted(owners, keys, side="right")
        rows = []
        for i in np.flatnonzero(100 * (ends - starts) >= percent * ns):
            n, own = int(ns[i]), ids[starts[i]:ends[i]]
            alone = n - len(own)
            rare = own[:n * (100 - percent) // 100 + 1 - alone].tolist()
            own = np.sort(own)
            rows.append((keys[i], n, [block.tobytes() for block in np.split(own, np.searchsorted(own, edges))],
                         [{"shingle": shingle, "place": alone + k} for k, shingle in enumerate(rare)]))
        return pd.DataFrame(rows, columns=["row_key", "n", "blocks", "rarest"])

    return (shared.groupBy("bucket")
            .cogroup(sizes.withColumn("bucket", F.pmod("row_key", F.lit(buckets))).groupBy("bucket"))
            .applyInPandas(put_together, "row_key long, n long, blocks array<binary>, "
                                         "rarest array<struct<shingle: long, place: long>>"))


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar, by their exact overlap.

    For each column block, both documents' shingles of that block meet and their overlap is added.
    Sizes ask for an overlap of percent / (100 + percent) of both together; a pair stays while the
    shingles of later blocks can still bring it there.
    """
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            both = [len(np.intersect1d(np.frombuffer(a, np.int64), np.frombuffer(b, np.int64), assume_unique=True))
                    for a, b in zip(batch.pop("block_a"), batch.pop("block_b"))]
            batch["both"] += both
            reach = batch["both"] + batch[["rest_a", "rest_b"]].min(axis=1)
            yield batch[(100 + percent) * reach >= percent * batch["total"]]

    found = pairs.select("a", "b", F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("both"))
    for number in range(len(PRODUCT_BLOCKS)):
        for name in ("a", "b"):
            rest = sum((F.octet_length(F.col("blocks")[i]) for i in range(number + 1, len(PRODUCT_BLOCKS))), F.lit(0)) / 8
            found = found.drop(f"rest_{name}").join(sets.select(
                F.col("row_key").alias(name), F.col("blocks")[number].alias(f"block_{name}"),
                rest.cast("long").alias(f"rest_{name}"), F.col("n").alias(f"n_{name}")), name)
        found = found.withColumn("total", F.col("n_a") + F.col("n_b")).select(
            "a", "b", "total", "both", "rest_a", "rest_b", "block_a", "block_b").mapInPandas(
            add, "a long, b long, total long, both long, rest_a long, rest_b long")
    return found.select("a", "b")


def room_for_overlap(percent: int):
    """Whether the places of a shared shingle in both documents leave room for the overlap.

    A document of n shingles that shares none before place p overlaps by n - p at most, and
    similarity asks for percent / (100 + percent) of both sizes together.
    """
    def room(one: str, other: str):
        return (100 + percent) * (F.col(f"{one}.n") - F.col(f"{one}.place")) >= percent * (
            F.col(f"{one}.n") + F.col(f"{other}.n"))
    return room("x", "y") & room("y", "x")


def similarity_classes(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``row_key`` and ``component_key`` of every document.

    Documents link when their shingle sets have a Jaccard index of ``percent`` / 100 or more;
    ``component_id`` is the smallest ``doc_id`` reachable by links, its own included.  Null texts
    and texts without words have no shingles and link with nothing.  Repeated rows each get the
    same result.

    Documents are told apart by ``row_key``, so one ``doc_id`` may stand for several texts.
    ``component_key`` is the key of the document that ``component_id`` names; in a class without
    any ``doc_id`` only the key is set.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(row_key("doc_id", "text").alias("row_key"), "doc_id", "text")
    sizes = shingle_counts(docs).checkpoint()
    total, documents = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    blocks = max(1, math.ceil(total / BLOCK_SHINGLES))
    buckets = documents // BUCKET_DOCUMENTS | 1

    # Equal sets are one document from here on, the one with the smallest id.
    filled = sizes.where("n > 0")
    head = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row_key")
    classes = (filled.groupBy("n", "set_key").agg(F.min(head).alias("head"))
               .withColumn("first", F.col("head.row_key")))
    shared = shared_shingles(docs, blocks, buckets, common_shingles(docs, documents))
    sets = linkable_documents(shared, classes.select(F.col("first").alias("row_key"), "n"), buckets, percent).checkpoint()
    rare = sets.select("row_key", "n", F.explode("rarest").alias("r")).select("row_key", "n", "r.shingle", "r.place")

    # One partner for each rare shingle: the document in which it comes first.
    hubs = rare.groupBy("shingle").agg(F.min(F.struct("place", "row_key", "n")).alias("hub")).select(
        "shingle", "hub.*")
    stars = (rare.alias("x").join(hubs.alias("y"), "shingle").where("x.row_key <> y.row_key")
             .where(room_for_overlap(percent))
             .select(F.least("x.row_key", "y.row_key").alias("a"), F.greatest("x.row_key", "y.row_key").alias("b")).distinct())
    near = connected_components(verified(stars, sets, percent))

    # What is left are pairs between different classes, found from the side of the smaller ones.
    labelled = (rare.join(near.withColumnRenamed("node", "row_key"), "row_key", "left")
                .withColumn("component", F.coalesce("component", "row_key")))
    main = (labelled.groupBy("shingle", "component").agg(F.count("n").alias("documents"))
            .groupBy("shingle").agg(F.max(F.struct("documents", "component")).alias("main"), F.count("component").alias("classes"))
            .where("classes > 1").select("shingle", F.col("main.component").alias("main")))
    mixed = labelled.join(main, "shingle").checkpoint()
    across = (mixed.where("component <> main").alias("x").join(mixed.alias("y"), "shingle")
              .where("x.component <> y.component and (y.component = y.main or x.row_key < y.row_key)")
              .where(room_for_overlap(percent))
              .select(F.least("x.row_key", "y.row_key").alias("a"), F.greatest("x.row_key", "y.row_key").alias("b")).distinct())
    links = (near.select(F.col("node").alias("a"), F.col("component").alias("b"))
             .union(verified(across, sets, percent)))
    found = connected_components(links)

    # Components are named by a key; what counts is their smallest id.
    found = found.withColumnRenamed("node", "first")
    heads = found.join(classes, "first").groupBy("component").agg(F.min("head").alias("top"))
    of_class = (classes.join(found.join(heads, "component"), "first", "left")
                .select("n", "set_key", F.coalesce("top", "head").alias("head")))
    return (sizes.join(of_class, ["n", "set_key"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("head").isNull(), F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("component_id"),
                    "row_key", F.coalesce("head.row_key", "row_key").alias("component_key")))


def keep_one_of_each_class(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One row of each class of ``docs``: that with the smallest ``doc_id``."""
    classes = similarity_classes(docs, percent).select("row_key", "component_key").checkpoint()
    kept = without_rows(docs, classes.where("row_key <> component_key"))
    repeated = classes.where("row_key = component_key").groupBy("row_key").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def document_similarity_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of the ``documents`` table."""
    return similarity_classes(read_table(spark, folder, "documents"))
