"""Spelling variants: frequent words and the rare words one edit away from them.

Words are first written in a reduced alphabet of a few symbols, each standing for several letters.
Words one edit apart are at most one edit apart there too, so all spellings within one edit of a
reduced word can be listed, which the full alphabet has too many letters for.  The lists are joined
to the reduced vocabulary, and the pairs found are checked letter by letter.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtime.session import ensure_checkpoint_dir

LETTERS = re.compile("[a-zÀ-ÿ]+")
#: Different words counted in a task before their counts are passed on.
HELD_WORDS = 500_000
#: Words whose neighbourhoods are listed at once.
ROWS = 2000
#: Base of the numbers that stand for reduced words, modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)


def word_counts(docs: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n`` for each run of letters (Latin-1, A-Z in lower case) long and frequent enough.

    Words are counted in each task before they are shuffled, so frequent ones cost no more than others.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                # Bytes have no other capitals than A-Z.
                held.update(LETTERS.findall((text or "").encode().lower().decode()))
                if len(held) > HELD_WORDS:
                    yield table(held)
                    held = Counter()
        yield table(held)

    def table(held: Counter) -> pd.DataFrame:
        long_enough = [(word, n) for word, n in held.items() if len(word) >= min_letters]
        return pd.DataFrame(long_enough, columns=["word", "n"])

    return (docs.select("text").mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def reduced(words: list[str], symbols: int) -> np.ndarray:
    """Words of one length in the reduced alphabet: a row of symbols from 1 for each."""
    codes = np.array([list(map(ord, word)) for word in words])
    letters, places = np.unique(codes, return_inverse=True)
    symbol = np.array([zlib.crc32(chr(letter).encode()) % symbols + 1 for letter in letters], np.uint64)
    return symbol[places].reshape(codes.shape)


def neighbourhoods(words: np.ndarray, symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """The number of each reduced word, and the numbers of all words at most one edit away from it.

    A word's symbols are the digits of its number.  An edit at one place leaves what is before and
    behind it, so its number follows from the numbers of both parts.  Equal numbers for different
    words only cost a comparison.
    """
    count, length = words.shape
    powers = np.cumprod(np.r_[np.uint64(1), np.full(length + 1, BASE)])
    before = np.zeros((count, length + 1), np.uint64)
    behind = np.zeros((count, length + 1), np.uint64)
    for i in range(length):
        before[:, i + 1] = before[:, i] * BASE + words[:, i]
        at = length - 1 - i
        behind[:, at] = words[:, at] * powers[i] + behind[:, at + 1]
    found = [before[:, length]]
    for i in range(length + 1):
        rest = length - i
        for symbol in range(1, symbols + 1):
            start = before[:, i] * BASE + np.uint64(symbol)
            found.append(start * powers[rest] + behind[:, i])
            if rest:
                found.append(start * powers[rest - 1] + behind[:, i + 1])
        if rest:
            found.append(before[:, i] * powers[rest - 1] + behind[:, i + 1])
    return before[:, length], np.stack(found, axis=1)


def near_words(vocabulary: DataFrame, symbols: int) -> DataFrame:
    """Ordered pairs of words that differ by one inserted, deleted or replaced letter: ``word``, ``n``,
    ``near`` and ``near_n``."""
    def numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths = batch["word"].str.len()
            for length in lengths.unique():
                same = batch[lengths == length]
                for at in range(0, len(same), max(1, ROWS * 8 // length)):
                    some = same.iloc[at:at + max(1, ROWS * 8 // length)]
                    own, around = neighbourhoods(reduced(some["word"].tolist(), symbols), symbols)
                    yield pd.DataFrame({"word": some["word"].array, "n": some["n"].array, "number": own.view(np.int64),
                                        "around": [np.unique(row) for row in around.view(np.int64)]})

    words = vocabulary.mapInPandas(numbered, "word string, n long, number long, around array<long>")
    others = words.select("number", F.col("word").alias("near"), F.col("n").alias("near_n"))
    return (words.select("word", "n", F.explode("around").alias("number")).join(others, "number")
            .where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n"))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached from it by following ``form``.

    Each round doubles the steps taken.  A form is more frequent than its word, so the way ends.
    """
    ways = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("open")).checkpoint()
    while not ways.where("open").isEmpty():
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = ways.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("open")).checkpoint()
    return ways.select("word", "root")


def spelling_variants(docs: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """One row for each word of the texts with at least ``min_letters`` letters and ``min_count`` uses.

    ``n`` counts its uses and ``n_near`` the words one edit away.  ``form`` is the most frequent of
    these (ties: the first in code point order) if it is at least ``ratio`` times as frequent, and
    ``form_n`` counts its uses; both are null otherwise.  ``root`` is where the forms lead, the word
    itself without one.

    Null texts have no words, repeated rows count each time, and no texts give no rows.  The reduced
    alphabet grows slowly with the vocabulary, so that a reduced word stands for few words at any size.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    vocabulary = word_counts(docs, min_letters, min_count).checkpoint()
    symbols = max(4, math.ceil(vocabulary.count() ** (1 / min_letters)))
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), F.col("near")))
    near = near_words(vocabulary, symbols).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.first("n").alias("of"), best.alias("best"))
    frequent = F.col("best.near_n") >= ratio * F.col("of")
    chosen = near.select("word", "n_near", F.when(frequent, F.col("best.near")).alias("form"),
                         F.when(frequent, F.col("best.near_n")).alias("form_n")).checkpoint()
    return (vocabulary.join(chosen, "word", "left").join(roots(chosen.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
