"""Encoding, packing and vector search against plain versions."""

import hashlib
import math
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from conftest import spark
from corpus import ODD_TEXTS, documents, rows
from leadtime.llm import byte_bpe, packing, vector_search
from leadtime.llm.word_tokens import read_word_tokenizer, word_tokens

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def public_encoding():
    import base64
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, byte_bpe.read_rank_file().splitlines())}
    return tiktoken.Encoding("own", pat_str=byte_bpe.PIECES, mergeable_ranks=ranks, special_tokens={})


def test_merges_equal_the_public_encoder(public_encoding):
    bpe = byte_bpe.encoder(byte_bpe.read_rank_file())
    draw = random.Random(5)
    vocabulary = sorted(bpe.token_bytes.values())
    texts = [b"".join(draw.choices(vocabulary, k=draw.randint(1, 6))).decode("utf-8", "ignore") for _ in range(3000)]
    texts += ["".join(draw.choices("aebthin é日\n .'s0   \t\x1f\x85", k=draw.randint(0, 40))) for _ in range(3000)]
    texts += ["a" * 20_000, "ab" * 9999, " " * 500 + "x", *filter(None, ODD_TEXTS)]
    for text in texts:
        ids = bpe.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == public_encoding.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()


def test_token_ids_of_a_table(spark, public_encoding):
    expected = []
    for row in spark.read.parquet(f"{SMALL}/documents.parquet").collect():
        ids = public_encoding.encode_ordinary(row.text or "")
        expected.append((row.doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                         hashlib.sha256((row.text or "").encode()).hexdigest()))
    found = byte_bpe.document_token_ids(spark, SMALL)
    assert rows(found, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == sorted(expected, key=repr)


def test_odd_texts_are_encoded(spark):
    found = byte_bpe.encode_documents(documents(spark, ODD_TEXTS), byte_bpe.read_rank_file())
    assert rows(found, "doc_id", "decoded") == sorted([(i, bytearray((t or "").encode())) for i, t in enumerate(ODD_TEXTS)], key=repr)
    assert byte_bpe.encode_documents(documents(spark, []), byte_bpe.read_rank_file()).count() == 0


def test_word_cache_equals_the_tokenizer():
    source = read_word_tokenizer()
    tokens, plain = word_tokens(source), Tokenizer.from_str(source)
    plain.encode_special_tokens = True
    draw = random.Random(3)
    parts = ["a", "É", "ß", "İ", "Σ", "'s", "'", "1", "́", "가", "\x1f", "\x85", " ", " ", "\n", "日", "🙂", "<|endoftext|>",
             "-", ".", ",", "!", "thi", "…", "ﬁ", "ǅ"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(5000)]
    for text, ids in zip(texts, tokens.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def check_packing(pieces, max_tokens):
    """Gapless sequences within their limit; returns how many there are."""
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= max_tokens
    return len(sequences)


def test_packed_pieces_of_a_table(spark):
    plain = Tokenizer.from_str(read_word_tokenizer())
    expected = []
    for row in spark.read.parquet(f"{SMALL}/documents.parquet").collect():
        ids = plain.encode(row.text or "", add_special_tokens=False).ids + [1]
        expected += [(row.doc_id, at // 4096, at, len(ids[at:at + 4096]),
                      zlib.crc32(np.array(ids[at:at + 4096], "<u4").tobytes())) for at in range(0, len(ids), 4096)]
    found = packing.packed_documents(spark, SMALL).collect()
    assert sorted(tuple(p)[:5] for p in found) == sorted(expected)
    assert check_packing(found, 4096) == math.ceil(sum(e[3] for e in expected) / 4096)


def test_odd_texts_are_packed(spark):
    found = packing.pack_documents(documents(spark, [*ODD_TEXTS, None, "a b"]), read_word_tokenizer(), max_tokens=7).collect()
    assert {p["doc_id"] for p in found} == set(range(len(ODD_TEXTS) + 2))
    assert check_packing(found, 7) == math.ceil(sum(p["length"] for p in found) / 7)
    assert packing.pack_documents(documents(spark, []), read_word_tokenizer()).count() == 0


def test_fillings_beat_best_fit():
    # 10: best fit takes 6 beside the 4 needs; only 5 + 5 and 7 + 3 leave nothing over.
    placed = packing.pack_lengths([10, 7, 6, 5, 5, 4, 3], 10)
    assert max(number for number, _ in placed) + 1 == 4


def test_pieces_of_similar_length_fill_sequences():
    draw = random.Random(0)
    lengths = []
    for _ in range(1000):
        one, other = draw.randint(1265, 1465), draw.randint(1265, 1465)
        lengths += [one, other, 4096 - one - other]
    placed = packing.pack_lengths(lengths, 4096)
    ends = sorted((number, offset, offset + length) for (number, offset), length in zip(placed, lengths))
    assert ends[-1][0] + 1 < 1040
    for (number, _, end), (following, start, last) in zip([(-1, 0, 0), *ends], ends):
        assert start == (end if number == following else 0) and last <= 4096


def test_branches_end_with_their_waste():
    assert packing.fillings([6, 6, 6], 10, most_waste=7, draw=random.Random(0)) is None
    assert packing.fillings([6, 6, 6], 10, most_waste=8, draw=random.Random(0)) == [[6], [6], [6]]
    assert packing.pack_lengths([], 10) == []


def brute_top(vectors, queries, k):
    out = []
    for q in queries:
        scored = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scored[:k])]
    return sorted(out)


def test_top_products_of_a_table(spark):
    table = spark.read.parquet(f"{SMALL}/embeddings.parquet").collect()
    vectors = {r.vec_id: [math.floor(1024 * x) for x in r.embedding] for r in table}
    expected = brute_top(vectors, [i for i in vectors if i % 100 == 0], 10)
    assert sorted(tuple(r) for r in vector_search.nearest_embeddings(spark, SMALL).collect()) == expected


@pytest.mark.parametrize("shard_rows, block_rows, sample_rows", [(8192, 8192, 1024), (300, 7, 60)])
def test_top_products_with_ties_and_odd_vectors(spark, shard_rows, block_rows, sample_rows):
    draw = random.Random(1)
    made = {i: [draw.randint(-3, 3) + (5 if i % 3 else -5) for _ in range(4)] for i in range(1500)}
    made |= {i: [1, 2, 3, 4] for i in range(1500, 2200)}
    odd = [(9000, None), (9001, [1.0, None, 0.0, 0.0]), (9002, [float("nan")] * 4), (9003, [float("inf")] * 4)]
    table = spark.createDataFrame([(i, [float(x) for x in v], "x") for i, v in made.items()] + [(i, v, "x") for i, v in odd],
                                  "vec_id long, embedding array<float>, shard string")
    vectors = vector_search.integer_vectors(table, scale=1)
    found = vector_search.top_products(vectors, vectors.where("vec_id % 100 = 0"), 10, shard_rows, block_rows, sample_rows)
    assert sorted(tuple(r) for r in found.collect()) == brute_top(made, range(0, 2200, 100), 10)


def test_fewer_partners_than_asked_for(spark):
    vectors = spark.createDataFrame([(0, [1, 2]), (1, [3, 4]), (2, [1])], "vec_id long, vector array<long>")
    assert rows(vector_search.top_products(vectors, vectors), "query_id", "rank", "vec_id", "score") == [(0, 1, 1, 11), (1, 1, 0, 11)]
    assert vector_search.top_products(vectors.limit(0), vectors.limit(0)).count() == 0
