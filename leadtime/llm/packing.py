"""Packing of tokenised documents into as few fixed-length training sequences as possible.

Documents longer than a sequence are cut; everything else stays whole.  Pieces are dealt into
groups of some thousand sequences, large enough to fill nearly every sequence exactly and small
enough for one task.  Within a group, bin completion takes the largest piece left and searches
the undominated sets of pieces that fill the rest of its sequence, starting from the best fit
and stopping at the first set without waste.  If that leaves more sequences than the tokens need,
it goes back and branches into other fillings, as long as their waste stays below that of the
best packing so far.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from random import Random

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.llm.text import read_table, row_key
from leadtime.llm.word_tokens import read_word_tokenizer, word_tokens
from leadtime.session import ensure_checkpoint_dir

#: Documents encoded at once.
ROWS = 500
END_OF_TEXT = 1
#: Other branches followed when the best-fit packing has sequences to spare.
BRANCHES = 6


def token_pieces(docs: DataFrame, tokenizer_json: str, max_tokens: int = 4096,
                 end: int = END_OF_TEXT) -> DataFrame:
    """Pieces of at most ``max_tokens`` ids of each document, which ends with the id ``end``.

    Columns: ``row_key`` (tells apart rows of one ``doc_id``), ``doc_id``, ``piece``, ``start``,
    ``length`` and ``ids_crc32`` of the little-endian 32-bit ids.  A null or empty text is one
    piece of one id.
    """
    width = 4 * max_tokens
    last = end.to_bytes(4, "little")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = word_tokens(tokenizer_json)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.iloc[at:at + ROWS]
                rows = []
                for key, doc_id, ids in zip(part["row_key"], part["doc_id"], tokens.encode(part["text"].tolist())):
                    ids += last
                    rows += [(key, doc_id, start // width, start // 4, len(ids[start:start + width]) // 4,
                              zlib.crc32(ids[start:start + width])) for start in range(0, len(ids), width)]
                yield pd.DataFrame(rows, columns=["row_key", "doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(row_key("doc_id", "text").alias("row_key"), "doc_id", "text").mapInPandas(
        cut, "row_key long, doc_id long, piece int, start long, length long, ids_crc32 long")


def best_filling(room: int, lengths: int, left: dict[int, int], start: int | None = None,
                 max_nodes: int = 2000) -> list[int]:
    """The lengths that leave the least of ``room`` unused.

    ``lengths`` has a bit for each available length and ``left`` their numbers.  The first
    descent takes the largest that fits each time: the best-fit solution that others must beat.
    A shorter piece in its place is only tried while another piece fits beside it; otherwise
    the longer one dominates it.  With ``start`` the first piece has at most this length and may be
    followed by longer ones: another branch.  After ``max_nodes`` steps the best filling so far is taken.
    """
    best: list[int] = []
    waste, nodes = room, 0
    smallest = (lengths & -lengths).bit_length() - 1 if lengths else 0

    def search(room: int, most: int, chosen: list[int]) -> None:
        nonlocal best, waste, nodes
        if room < waste:
            best, waste = chosen, room
        length = min(room, most)
        while waste and nodes < max_nodes:
            length = (lengths & ((1 << (length + 1)) - 1)).bit_length() - 1
            if length <= 0:
                break
            if chosen.count(length) < left[length]:
                nodes += 1
                search(room - length, length if start is None else room, [*chosen, length])
                # Shorter ones only where another piece fits beside them.
                length = min(length - 1, max(room - smallest, 0))
            else:
                length -= 1

    search(room, room if start is None else start, [])
    return best


def fillings(lengths: list[int], capacity: int, most_waste: int | None = None, draw: Random | None = None
             ) -> list[list[int]] | None:
    """The lengths in each bin, or None once more than ``most_waste`` is left unused.

    The largest length left opens each bin.  Without ``draw`` the best fit completes it; with it the
    search begins at a random length, which spares the short pieces that best fit uses up early.
    """
    left = Counter(lengths)
    available = sum(1 << length for length in left)
    bins, waste = [], 0

    def take(length: int) -> None:
        nonlocal available
        left[length] -= 1
        if not left[length]:
            available ^= 1 << length

    while available:
        largest = available.bit_length() - 1
        take(largest)
        room, filling = capacity - largest, []
        smallest = (available & -available).bit_length() - 1 if available else 0
        for _ in range(4 if draw else 1):
            found = best_filling(room, available, left, draw and draw.randint(min(smallest, room), room), 300 if draw else 2000)
            filling = max(filling, found, key=sum)
            if sum(filling) == room:
                break
        for length in filling:
            take(length)
        bins.append([largest, *filling])
        # What the last bin leaves is no loss.
        waste += room - sum(filling) if available else 0
        if most_waste is not None and waste > most_waste:
            return None
    return bins


def pack_lengths(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """The bin and the offset in it of each item, for items of 1 to ``capacity``."""
    total = sum(lengths)
    best = fillings(lengths, capacity)
    for branch in range(BRANCHES):
        if (len(best) - 1) * capacity < total:
            break
        # One bin fewer has room for this much waste, its last bin's included.
        best = fillings(lengths, capacity, (len(best) - 1) * capacity - total, Random(branch)) or best
    items = defaultdict(list)
    for i, length in enumerate(lengths):
        items[length].append(i)
    placed: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    for number, filling in enumerate(best):
        offset = 0
        for length in filling:
            placed[items[length].pop()] = (number, offset)
            offset += length
    return placed


def pack_pieces(pieces: DataFrame, max_tokens: int = 4096, sequences_per_group: int = 8192) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``.

    Each group leaves at most about one sequence partly filled; pieces are dealt to groups by
    a hash, so copies and hot sources spread evenly.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    pieces = pieces.checkpoint()
    total = pieces.agg(F.sum("length")).first()[0] or 0
    groups = max(1, math.ceil(total / (max_tokens * sequences_per_group)))
    fields = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "row_key", "piece"], ignore_index=True)
        placed = pack_lengths(group["length"].tolist(), max_tokens)
        group["sequence_id"] = [(key[0] << 32) + number for number, _ in placed]
        group["offset"] = [offset for _, offset in placed]
        return group[[field.split()[0] for field in fields.split(", ")]]

    return (pieces.withColumn("group", F.pmod(F.xxhash64("row_key", "piece"), F.lit(groups)))
            .groupBy("group").applyInPandas(pack, fields))


def pack_documents(docs: DataFrame, tokenizer_json: str, max_tokens: int = 4096) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    return pack_pieces(token_pieces(docs, tokenizer_json, max_tokens), max_tokens)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), read_word_tokenizer())
