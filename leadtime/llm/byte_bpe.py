"""Byte-level BPE with exact merges in time linear in the text.

The vocabulary is a table of byte strings by rank.  A piece of text is encoded from left to
right by its longest tokens, found by one Aho-Corasick pass.  Two neighbouring tokens are only
accepted when merging their joined bytes would leave the border between them in place; where no
token fits, the last one is taken back and shortened.  Every byte is a token, so this ends, and
the one sequence whose neighbours all fit is the one that merging by rank gives.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.llm.text import read_table

#: The split pattern of the public byte-level vocabularies: merges never cross its matches.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

BLANKS_MEET = re.compile(r"\s ").search
#: Documents sent back at once, so their ids don't pile up in a worker.
ROWS = 500


class BytePairEncoder(dict):
    """Maps a word to the token ids of a space and the word, as little-endian 32-bit integers.

    Short words and pieces are remembered, up to ``max_words`` of each.
    """

    def __init__(self, ranks: dict[bytes, int], max_words: int = 300_000):
        super().__init__()
        self.max_words = max_words
        self.pieces: dict[str, bytes] = {}
        self.split = regex.compile(PIECES).findall
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.rank = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.length = {rank: len(token) for token, rank in self.rank.items()}
        self.fitting: dict[tuple[int, int], bool] = {}
        self.matches = ahocorasick.Automaton()
        self.shorter: dict[int, int | None] = {}
        for token, rank in self.rank.items():
            self.matches.add_word(token, rank)
            self.shorter[rank] = next((self.rank[token[:n]] for n in range(len(token) - 1, 0, -1)
                                       if token[:n] in self.rank), None)
        self.matches.make_automaton()
        # The two tokens whose merge makes each token, found in the order of the merges.
        self.halves: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for token, rank in sorted(self.rank.items(), key=lambda item: item[1]):
            left = self.shorter[rank]
            while left is not None:
                right = self.rank.get(token[self.length[left]:])
                if right is not None and max(left, right) < rank and self.border_stays(left, right):
                    self.halves[rank], self.merged[left, right] = (left, right), rank
                    break
                left = self.shorter[left]

    def border_stays(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens gives these two tokens again.

        Going back through the merges that made them, the tokens at the border must never have
        had a merge that comes before the merge that next changed either of them.
        """
        before = float("inf")
        while True:
            joined = self.merged.get((left, right))
            if joined is not None and joined < before:
                return False
            # Undo the later of the two merges; of one rank, the right one happened last.
            undo_left, undo_right = left in self.halves, right in self.halves
            if undo_left and (left > right or not undo_right):
                before, left = left, self.halves[left][1]
            elif undo_right:
                before, right = right + 1, self.halves[right][0]
            else:
                return True

    def fits(self, left: int, right: int) -> bool:
        known = self.fitting.get((left, right))
        if known is None:
            if len(self.fitting) > 1_000_000:
                self.fitting.clear()
            known = self.fitting[left, right] = self.border_stays(left, right)
        return known

    def merge(self, piece: str) -> list[int]:
        """Token ids of one piece, given as Latin-1 text of its bytes."""
        if piece in self.rank:
            return [self.rank[piece]]
        known, length, longest = self.fitting.get, self.length, self.matches.iter_long
        tokens: list[int] = []
        dead: set[int] = set()
        at, size, last = 0, len(piece), None
        token = next(longest(piece))[1]
        while True:
            while token is not None:
                if last is None or known((last, token)) or self.fits(last, token):
                    if not dead or at + length[token] not in dead:
                        break
                token = self.shorter[token]
            if token is None:
                dead.add(at)
                token = tokens.pop()
                at -= length[token]
                last = tokens[-1] if tokens else None
                continue
            tokens.append(token)
            at += length[token]
            if at == size:
                return tokens
            last, token = token, next(longest(piece, at))[1]

    def encode_pieces(self, text: str) -> bytes:
        ids = []
        for piece in self.split(text):
            known = self.pieces.get(piece)
            if known is None:
                known = array("I", self.merge(piece.encode().decode("latin-1"))).tobytes()
                if len(piece) <= 32 and len(self.pieces) < self.max_words:
                    self.pieces[piece] = known
            ids.append(known)
        return b"".join(ids)

    def __missing__(self, word: str) -> bytes:
        ids = self.encode_pieces(" " + word)
        if len(word) <= 32 and len(self) < self.max_words:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids of a text.

        No piece reaches over the start of a single space, so a text can be cut there; where
        blanks meet, the split pattern has to see them together.
        """
        if BLANKS_MEET(text):
            return self.encode_pieces(text)
        first, *words = text.split(" ")
        return self.encode_pieces(first) + b"".join(map(self.__getitem__, words))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def encoder(rank_file: bytes) -> BytePairEncoder:
    """One encoder per Python worker, from the lines ``<base64 of the bytes> <rank>``."""
    return BytePairEncoder({base64.b64decode(token): int(rank)
                            for token, rank in map(bytes.split, rank_file.splitlines())})


def encode_documents(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian 32-bit integers) and ``decoded`` bytes of every row.

    A null text counts as empty; empty texts have no ids.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = encoder(rank_file)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.iloc[at:at + ROWS]
                ids = [bpe.encode(text or "") for text in part["text"]]
                yield pd.DataFrame({"doc_id": part["doc_id"].array, "ids": ids,
                                    "decoded": [bpe.decode(x) for x in ids]})

    return docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, ids binary, decoded binary")


def read_rank_file(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    """A vocabulary from ``folder`` (``TOKENIZER_DIR`` by default), to send to the executors."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of every document."""
    encoded = encode_documents(read_table(spark, folder, "documents"), read_rank_file())
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
