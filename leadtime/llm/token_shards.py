"""Token sequences in training order, in binary files for sequential reads.

Documents are tokenised once and joined end to end into sequences of equal length.  A keyed
Feistel permutation gives each sequence its slot in the training order, without a shuffle seed
per task or a sort by random numbers.  Slots are range-partitioned into shards: record ``r`` of
shard ``s`` is slot ``s * records + r`` and starts at byte ``r * stride``, so a reader resumes at
any slot by one division.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.llm.text import read_table
from leadtime.llm.word_tokens import read_word_tokenizer, word_tokens
from leadtime.session import store_root

END_OF_TEXT, PADDING = 1, 0
ROWS = 500


def record_type(tokens: int) -> np.dtype:
    """The layout of one record: 16-bit little-endian ids and a line feed."""
    return np.dtype([("ids", "<u2", tokens), ("end", "u1")])


def token_sequences(docs: DataFrame, tokenizer_json: str, tokens: int) -> DataFrame:
    """Sequences of ``tokens`` ids, cut from the documents of each partition laid end to end.

    Columns: ``part`` and ``number`` within it, ``length`` without padding, the ``doc_ids`` with ids
    in it, ``ids_crc32`` of the record and its compressed ``ids``.  Only the last sequence of a
    partition is padded.  A null text is an empty document of one end mark.
    """
    width = 2 * tokens

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number = TaskContext.get().partitionId(), 0
        encode, compress = word_tokens(tokenizer_json).encode, zstandard.ZstdCompressor(level=3).compress
        rest, owners = b"", []  # the open sequence and its documents

        def row(ids: bytes, doc_ids: list) -> tuple:
            nonlocal number
            number += 1
            full = ids.ljust(width, bytes([PADDING]))
            return part, number - 1, len(ids) // 2, doc_ids, zlib.crc32(full), compress(full)

        for batch in batches:
            for at in range(0, len(batch), ROWS):
                rows, some = [], batch.iloc[at:at + ROWS]
                for doc_id, ids in zip(some["doc_id"], encode(some["text"].tolist())):
                    ids = np.append(np.frombuffer(ids, "<u4"), END_OF_TEXT)
                    if ids.max() > 0xFFFF:
                        raise ValueError("the tokenizer has ids over 16 bits")
                    rest, owners = rest + ids.astype("<u2").tobytes(), [*owners, doc_id]
                    full = len(rest) // width
                    for i in range(full):
                        rows.append(row(rest[i * width:(i + 1) * width], owners if i == 0 else [doc_id]))
                    if full:
                        rest = rest[full * width:]
                        owners = [doc_id] if rest else []
                yield pd.DataFrame(rows, columns=columns)
        if rest:
            yield pd.DataFrame([row(rest, owners)], columns=columns)

    columns = ["part", "number", "length", "doc_ids", "ids_crc32", "ids"]
    return docs.select("doc_id", "text").mapInPandas(
        join, "part int, number long, length int, doc_ids array<long>, ids_crc32 long, ids binary")


def permute(index: np.ndarray, size: int, key: int, rounds: int = 4) -> np.ndarray:
    """A permutation of 0 .. size - 1 that depends on ``key``.

    A Feistel network permutes the numbers of an even count of bits; those that land outside the
    range walk on along their cycle until they are inside.
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = [np.uint64(xxhash.xxh3_64_intdigest(f"{key}/{i}".encode())) for i in range(rounds)]

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xC2B2AE3D27D4EB4F)
            left, right = right, left ^ (mixed >> np.uint64(32) & mask)
        return left << half | right

    out = once(index.astype(np.uint64))
    while (outside := out >= size).any():
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def write_training_shards(docs: DataFrame, tokenizer_json: str, folder: str, tokens: int = 2048,
                          records: int = 8192, key: int = 0) -> DataFrame:
    """Write ``folder``/shards and return where each sequence went.

    Columns: ``slot``, ``shard``, ``record``, ``length``, ``doc_ids`` and ``ids_crc32``.  Every
    ``shard=s`` folder holds one file of up to ``records`` records of :func:`record_type`.  The
    sequences are stored before they are numbered, so a repeated task can't renumber them.  No
    documents give no shards and no rows.
    """
    spark = docs.sparkSession
    token_sequences(docs, tokenizer_json, tokens).write.option("compression", "none").parquet(f"{folder}/sequences")
    stored = spark.read.parquet(f"{folder}/sequences")
    counts = stored.groupBy("part").count().orderBy("part").collect()  # one row for each input partition
    starts, total = {}, 0
    for part, count in counts:
        starts[part], total = total, total + count

    @F.pandas_udf("long")
    def slot(part: pd.Series, number: pd.Series) -> pd.Series:
        return pd.Series(permute(part.map(starts).to_numpy(np.int64) + number.to_numpy(), total, key))

    placed = (stored.withColumn("slot", slot("part", "number"))
              .withColumn("shard", F.floor(F.col("slot") / records)))

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                some = batch.iloc[at:at + ROWS]
                yield pd.DataFrame({"shard": some["shard"].array, "slot": some["slot"].array,
                                    "record": [expand(ids) for ids in some["ids"]]})

    (placed.select("shard", "slot", "ids").repartitionByRange("shard")
     .mapInPandas(unpack, "shard long, slot long, record binary").sortWithinPartitions("shard", "slot")
     .select("shard", F.col("record").cast("string"))
     .write.partitionBy("shard").text(f"{folder}/shards", lineSep="\n"))
    return placed.select("slot", "shard", (F.col("slot") % records).alias("record"), "length", "doc_ids", "ids_crc32")


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table as shards in training order, in a new folder of the shared store."""
    return write_training_shards(read_table(spark, folder, "documents"), read_word_tokenizer(),
                                 f"{store_root(spark)}/training-shards-{uuid.uuid4().hex}")
