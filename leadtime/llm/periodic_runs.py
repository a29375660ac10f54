"""Passages that repeat themselves: runs of words with a period.

A run of period q and length l is a pair of equal stretches of words, l - q long, that lie q
apart and can't be widened to either side: a maximal pair.  Maximal pairs are the pairs of
occurrences below a node of the suffix tree that come from different children and follow
different words.  The tree is built bottom-up from the longest common prefixes of neighbouring
suffixes.  Where the distance is small enough for the length, a maximal pair is a run, so no
match has to be extended.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: A run has at least this many words and holds its period at least this many times.
MIN_WORDS, MIN_REPEATS = 24, 3
#: The equal stretches of such a run have at least this many words.
MIN_STRETCH = MIN_WORDS - MIN_WORDS // MIN_REPEATS
#: Characters of text handled at once in a task; a longer text is handled alone.
CHUNK_CHARS = 4_000_000

RUN = T.StructType().add("start", "long").add("length", "long").add("period", "long")
RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in RUN.names]))


def repeated_stretches(codes: np.ndarray) -> np.ndarray:
    """Places whose next ``MIN_STRETCH`` words occur again somewhere.

    Equal stretches have equal hashes, so none is missed; a place that only shares a hash does no
    harm.
    """
    assert MIN_STRETCH & (MIN_STRETCH - 1) == 0
    hashes, width = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 1
    while width < MIN_STRETCH and len(hashes) > width:
        mixed = (hashes[:-width] ^ hashes[:-width] >> np.uint64(31)) * np.uint64(0xC2B2AE3D27D4EB4F)
        hashes, width = mixed + hashes[width:], 2 * width
    if width < MIN_STRETCH:
        return np.zeros(0, np.int64)
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    return np.sort(order[np.r_[same, False] | np.r_[False, same]])


def suffixes(codes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``places`` in the order of the suffixes that start there, and the longest common prefix of
    each with the one before it (0 for the first).

    Stretches of 1, 2, 4, ... words are numbered until no two in a row of the order are equal.
    """
    levels = [np.unique(codes, return_inverse=True)[1].astype(np.int32)]
    while len(np.unique(levels[-1][places])) < len(places):
        step, last = 1 << (len(levels) - 1), levels[-1].astype(np.int64) + 1
        following = np.zeros_like(last)
        following[:len(last) - step] = last[step:]
        levels.append(np.unique(last * (len(last) + 1) + following, return_inverse=True)[1].astype(np.int32))
    order = places[np.argsort(levels[-1][places])]
    one, other = order[:-1].copy(), order[1:].copy()
    common = np.zeros(len(one), np.int64)
    for level in reversed(range(len(levels))):
        inside = np.maximum(one, other) < len(codes)
        equal = np.zeros(len(one), bool)
        equal[inside] = levels[level][one[inside]] == levels[level][other[inside]]
        for values in (one, other, common):
            values[equal] += 1 << level
    return order, np.r_[0, common]


def runs_below(places: list[int], common: list[int], left: np.ndarray, found: dict) -> None:
    """Add the runs among ``places``, neighbouring suffixes whose prefixes of ``common`` words are equal.

    An open node of the tree keeps its places in order.  A child that joins it looks up its places
    there, the smaller side in the larger one, and pairs with the nearest place on each side if the
    words to the left belong to different classes.  Nearest places are enough: a run's two first
    occurrences have none between them.
    """
    def joined(one: list[int], other: list[int], depth: int) -> list[int]:
        if len(one) < len(other):
            one, other = other, one
        for place in other:
            at = bisect(one, place)
            for near in one[max(at - 1, 0):at + 1]:
                period = abs(near - place)
                if ((MIN_REPEATS - 1) * period <= depth and depth + period >= MIN_WORDS and left[near] != left[place]):
                    key = min(near, place), depth + period
                    found[key] = min(period, found.get(key, period))
        if len(other) == 1:
            one.insert(bisect(one, other[0]), other[0])
        else:
            one += other
            one.sort()
        return one

    nodes: list[tuple[int, list[int]]] = []
    below = [places[0]]
    for place, depth in zip([*places[1:], -1], [*common[1:], 0]):
        while nodes and nodes[-1][0] > depth:
            open_depth, members = nodes.pop()
            below = joined(members, below, open_depth)
        if nodes and nodes[-1][0] == depth:
            nodes[-1] = depth, joined(nodes[-1][1], below, depth)
        else:
            nodes.append((depth, below))
        below = [place]


def periodic_runs(documents: list[list]) -> list[list[tuple[int, int, int]]]:
    """The runs of each document, a list of words, as (start, length, period) in this order.

    A run is a stretch of words with smallest period ``period`` that no neighbouring word extends,
    at least ``MIN_WORDS`` and ``MIN_REPEATS`` periods long.
    """
    sizes = np.array([len(words) for words in documents], np.int64)
    starts = np.r_[0, np.cumsum(sizes)]
    numbers: dict = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for words in documents for w in words), np.int64, starts[-1])
    owner = np.repeat(np.arange(len(documents)), sizes)
    # A word is another one in each document, so nothing reaches beyond a document.
    codes += owner * len(numbers)
    places = repeated_stretches(codes)
    out: list[list[tuple[int, int, int]]] = [[] for _ in documents]
    if not len(places):
        return out
    # Only documents with a stretch that occurs twice are sorted.
    some = np.unique(owner[places])
    chosen = np.isin(owner, some)
    moved = np.cumsum(chosen) - 1
    codes, owner, places = codes[chosen], owner[chosen], moved[places]
    first = np.r_[True, owner[1:] != owner[:-1]]
    left = np.r_[-1, codes[:-1]]
    left[first] = -1
    order, common = suffixes(codes, places)
    edges = np.r_[np.flatnonzero(common < MIN_STRETCH), len(order)]
    found: dict[tuple[int, int], int] = {}
    for a, b in zip(edges, edges[1:]):
        if b - a > 1:
            runs_below(order[a:b].tolist(), common[a:b].tolist(), left, found)
    begins = dict(zip(owner[first].tolist(), np.flatnonzero(first).tolist()))
    for (start, length), period in found.items():
        document = int(owner[start])
        out[document].append((start - begins[document], length, period))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in out]


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words one blank apart, without those that lie in a run after its first period."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [word for word, covered in zip(words, np.cumsum(change)) if not covered]
    return b" ".join(words)


def _chunks(texts: list[str]) -> Iterator[list[list[bytes]]]:
    """The words of the texts, as many texts at once as their length allows."""
    chunk, chars = [], 0
    for text in texts:
        if chunk and chars + len(text) > CHUNK_CHARS:
            yield chunk
            chunk, chars = [], 0
        chunk.append(text.encode().split())
        chars += len(text)
    yield chunk


def collapse_periodic_runs(docs: DataFrame, column: str = "text") -> DataFrame:
    """``docs`` with ``runs``, the periodic runs of the text, and ``collapsed``, its words without repeats.

    Words lie between ASCII blanks and are compared exactly; their numbers start at 0.  Each run
    keeps its first period.  A null or blank text has no runs and collapses to an empty text.  A
    row's result depends on its text alone, so repeated rows get equal results.  Columns of ``docs``
    named like the new ones are replaced.
    """
    others = [field for field in docs.schema if field.name not in ("runs", "collapsed")]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column(column).to_pylist()]
            runs, kept = [], []
            for chunk in _chunks(texts):
                found = periodic_runs(chunk)
                runs += [[dict(zip(("start", "length", "period"), run)) for run in of] for of in found]
                kept += [collapsed(words, of).decode() for words, of in zip(chunk, found)]
            columns = [batch.column(field.name) for field in others]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(runs, RUNS), pa.array(kept, pa.string())],
                names=[*[field.name for field in others], "runs", "collapsed"])

    schema = T.StructType([*others]).add("runs", T.ArrayType(RUN)).add("collapsed", "string")
    return docs.mapInArrow(find, schema)
