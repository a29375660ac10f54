"""Token ids of whole texts by a word-level tokenizer file, with a cache of words.

A tokenizer that drops white space and never merges across it gives a text the ids of its
words in order, so each distinct word is encoded once per worker.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
from unicodedata import is_normalized

from tokenizers import Tokenizer

WORD_TOKENIZER = "word_bpe_49k.json"


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


BYTE_LETTERS = _byte_letters()

#: Characters that end a run of letters and form runs of their own.
MARKS = b"!#$%&*+,-./:;=?@|"


class WordTokens:
    """Encodes texts to little-endian 32-bit ids, remembering up to ``max_words`` words.

    For lower-casing tokenizers whose words are runs of letters, with others between them.
    """

    def __init__(self, tokenizer: Tokenizer, max_words: int = 500_000):
        self.tokenizer, self.max_words = tokenizer, max_words
        self.known: dict[bytes, bytes] = {}

    def encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        sigma = "\u03a3" in text  # the capital whose lower case depends on its place
        if not sigma:
            text = text.lower()
        if not sigma and text.isalpha() and is_normalized("NFC", text):
            # One run of letters that no normalisation changes: only the merges are left to do.
            if not text.isascii():
                text = text.encode().decode("latin-1").translate(BYTE_LETTERS)
            return array("I", [token.id for token in self.tokenizer.model.tokenize(text)]).tobytes()
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def learn(self, word: bytes) -> bytes:
        """Ids of a new word; marks that follow its last letter are a word of their own."""
        stem = word.rstrip(MARKS)
        if stem and stem != word and stem[-1:].isalpha():
            marks = word[len(stem):]
            ids = (self.known.get(stem) or self.learn(stem)) + (self.known.get(marks) or self.learn(marks))
        else:
            ids = self.encode_word(word)
        self.known[word] = ids
        return ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; a null text has none."""
        if len(self.known) > self.max_words:
            self.known = {}
        split = [(text or "").encode("utf-8", "replace").lower().split() for text in texts]
        for word in set().union(*split) - self.known.keys():
            self.learn(word)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def word_tokens(tokenizer_json: str) -> WordTokens:
    """One cache per Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return WordTokens(tokenizer)


def read_word_tokenizer(folder: str | None = None, name: str = WORD_TOKENIZER) -> str:
    """A tokenizer file from ``folder`` (``TOKENIZER_DIR`` by default), to send to the executors."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
