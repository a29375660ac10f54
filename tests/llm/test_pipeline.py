"""Training shards read back, and the whole pipeline."""

import glob
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from conftest import scratch_root, spark
from corpus import ODD_TEXTS, documents
from leadtime.llm.token_shards import permute, record_type, write_training_shards
from leadtime.llm.word_tokens import read_word_tokenizer


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 65_537])
def test_every_slot_is_used_once(size):
    slots = permute(np.arange(size), size, key=3)
    assert sorted(slots) == list(range(size))
    if size > 100:
        assert not np.array_equal(slots, permute(np.arange(size), size, key=4))
        assert abs(np.corrcoef(slots, np.arange(size))[0, 1]) < 0.15


def test_shards_hold_every_document_once(spark, scratch_root):
    texts = [*ODD_TEXTS, *(f"document {i} says {i * 7} things" for i in range(300))]
    tokens, records = 16, 32
    found = write_training_shards(documents(spark, texts).repartition(3, "doc_id"), read_word_tokenizer(), scratch_root,
                                  tokens, records, key=1).toPandas().sort_values("slot", ignore_index=True)
    assert found["slot"].tolist() == list(range(len(found)))
    read = {}
    for shard in range(len(found) // records + 1):
        [path] = glob.glob(f"{scratch_root}/shards/shard={shard}/part-*")
        for record, content in enumerate(np.fromfile(path, record_type(tokens))):
            read[shard * records + record] = content["ids"]
    assert [zlib.crc32(read[slot].tobytes()) for slot in found["slot"]] == found["ids_crc32"].tolist()
    plain = Tokenizer.from_str(read_word_tokenizer())
    expected = sum(len(plain.encode(t or "", add_special_tokens=False).ids) + 1 for t in texts)
    assert found["length"].sum() == expected
    assert {d for ids in found["doc_ids"] for d in ids} == set(range(len(texts)))


def test_no_documents_give_no_shards(spark, scratch_root):
    assert write_training_shards(documents(spark, []), read_word_tokenizer(), scratch_root).count() == 0


def test_pipeline_keeps_good_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    columns = spark.read.parquet(f"{folder}/documents.parquet").columns
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns
        assert 0.5 * before < docs.count() <= before
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in docs.collect()}


def test_pipeline_takes_odd_and_empty_tables(spark):
    for texts in ([*ODD_TEXTS, *ODD_TEXTS], []):
        docs = documents(spark, texts)
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, "").checkpoint()
        assert docs.count() == 0 or texts
