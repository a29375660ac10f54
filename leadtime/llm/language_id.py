"""Language identification of texts that may mix languages.

Each language is a table of log probabilities of hashed four-byte sequences, learned from
labelled documents.  A text is cut into short blocks; expectation-maximisation estimates the
share of each language over the blocks, and the set of languages is the one whose likelihood
pays for its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.llm.text import held_out, read_table, row_key, without_rows

UNKNOWN = "und"
BUCKETS = 1 << 16
#: Bytes of one block, the unit that is in one language.
BLOCK = 32
#: Texts are read in slices of this many characters, so memory stays bounded.
SLICE = 1 << 20

_is_letter = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_SPACED = np.where(_is_letter, np.arange(256), 32).astype(np.uint8)


def has_letter(text: str) -> bool:
    """Whether a text has a letter; digits in circles, fractions and Roman numerals are none."""
    return any(map(str.isalpha, text))


def gram_buckets(text: str) -> np.ndarray:
    """The bucket of the four bytes at each position of the lower-cased text, at least one."""
    data = _SPACED[np.frombuffer(f"  {text.lower()}  ".encode("utf-8", "replace"), np.uint8)].astype(np.uint32)
    grams = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    return (grams * np.uint32(2654435761)) >> 16


def learn_profiles(docs: DataFrame, sample_documents: int = 2000) -> tuple[list[str], np.ndarray]:
    """Languages and their log probabilities by bucket, from the ``lang`` labels of ``docs``.

    About ``sample_documents`` documents of each language are read, chosen by a hash of
    ``doc_id``; the table that goes to the executors has one column per language.  Rows with a
    null text or label teach nothing.  Without labelled rows the list is empty.
    """
    labelled = docs.where("lang is not null and text is not null")
    sizes = dict(labelled.groupBy("lang").count().collect())
    if not sizes:
        return [], np.zeros((BUCKETS, 0), np.float32)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, sample_documents / n)])
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(group: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(BUCKETS, np.int64)
        for text in group["text"]:
            for at in range(0, len(text), SLICE):
                total += np.bincount(gram_buckets(text[at:at + SLICE]), minlength=BUCKETS)
        return pd.DataFrame({"lang": group["lang"].iloc[:1], "grams": [total]})

    counts = sample.select("lang", "text").groupBy("lang").applyInPandas(
        count, "lang string, grams array<long>").collect()
    counts.sort(key=lambda row: row["lang"])
    table = np.array([row["grams"] for row in counts], np.float64).T + 0.1
    return [row["lang"] for row in counts], np.log(table / table.sum(axis=0)).astype(np.float32)


def mixture(blocks: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Shares of the languages (columns) over the blocks and the log likelihood."""
    top = blocks.max(axis=1, keepdims=True)
    likelihood = np.exp(blocks - top)
    shares = np.full(blocks.shape[1], 1 / blocks.shape[1])
    for _ in range(rounds):
        weighted = likelihood * shares
        shares = (weighted / weighted.sum(axis=1, keepdims=True)).mean(axis=0)
    return shares, float(np.log((likelihood * shares).sum(axis=1)).sum() + top.sum())


def text_languages(text: str, profiles: np.ndarray, penalty: float = 6.0) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the languages of ``text``, largest share first, and all languages' shares.

    A further language joins the set only when it raises the log likelihood by more than
    ``penalty`` plus half the logarithm of the number of blocks.
    """
    parts = []
    for at in range(0, len(text), SLICE):
        scores = profiles[gram_buckets(text[at:at + SLICE])]
        parts.append(np.add.reduceat(scores, np.arange(0, len(scores), BLOCK), axis=0))
    blocks = np.concatenate(parts).astype(np.float64)
    shares, _ = mixture(blocks)
    order = np.argsort(-shares, kind="stable")
    cost = penalty + 0.5 * np.log(len(blocks))
    single = int(np.argmax(blocks.sum(axis=0)))
    chosen, best = np.array([single]), blocks[:, single].sum()
    for size in range(2, int((shares > 1e-3).sum()) + 1):
        inner, likelihood = mixture(blocks[:, order[:size]])
        if likelihood - best <= cost:
            break
        chosen, best = order[:size][np.argsort(-inner, kind="stable")], likelihood
    return chosen, shares


def identify_languages(docs: DataFrame, languages: list[str], profiles: np.ndarray) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score``, ``langs`` and ``known_share``, one row per row of ``docs``.

    ``score`` is the share of the text in ``lang_pred``; ``langs`` lists the languages of the
    text and ``known_share`` is their joint share.  Null texts, texts without a letter, and every text when no language was learned are
    ``und`` with score 0 and no languages.  ``known_share`` is 0 without a letter; a text with
    letters has 1 when no language was learned, as nothing speaks against it.
    """
    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                lettered = has_letter(text or "")
                if not languages or not lettered:
                    found.append((UNKNOWN, 0.0, [], float(lettered)))
                    continue
                chosen, shares = text_languages(text, profiles)
                found.append((languages[chosen[0]], float(min(1.0, shares[chosen[0]])),
                              [languages[i] for i in chosen], float(min(1.0, shares[chosen].sum()))))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [x[0] for x in found],
                                "score": [x[1] for x in found], "langs": [x[2] for x in found],
                                "known_share": [x[3] for x in found]})

    return docs.select("doc_id", "text").mapInPandas(
        identify, "doc_id long, lang_pred string, score double, langs array<string>, known_share double")


def keep_known_languages(docs: DataFrame, min_share: float = 0.5) -> DataFrame:
    """``docs`` without texts that are mostly in no known language.

    A text may mix several.  Without labels to learn from, every text with a letter stays.
    """
    keyed = docs.select(row_key("doc_id", "text").alias("doc_id"), "text")
    rejected = identify_languages(keyed, *learn_profiles(docs)).where(F.col("known_share") < min_share)
    return without_rows(docs, rejected.select(F.col("doc_id").alias("row_key")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents that aren't held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = identify_languages(docs, *learn_profiles(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "langs")
