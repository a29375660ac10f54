"""The similarity join against a comparison of all pairs."""

import os
import random
import re

from pyspark.sql import functions as F

from conftest import spark
from corpus import ODD_TEXTS, documents, rows
from leadtime.llm.components import connected_components
from leadtime.llm.ngram_join import document_similarity_classes, keep_one_of_each_class, similarity_classes


def brute_classes(texts, percent=75):
    """texts: by doc_id."""
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    ids = sorted(texts, key=lambda i: len(sets[i]))
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            if len(sets[a]) * 100 < percent * len(sets[b]):
                break
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return sorted(((i, len(sets[i]), find(i)) for i in texts), key=repr)


def check(spark, texts):
    found = similarity_classes(documents(spark, texts))
    assert rows(found, "doc_id", "n_shingles", "component_id") == brute_classes(dict(enumerate(texts)))


def test_classes_of_a_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = rows(document_similarity_classes(spark, folder), "doc_id", "n_shingles", "component_id")
    assert found == brute_classes(texts)
    assert any(doc_id != component for doc_id, _, component in found)


def test_near_copies_at_every_distance(spark):
    draw = random.Random(4)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(250):
        words = [w if draw.random() > 0.001 * (i % 60) else f"x{draw.randint(0, 99)}" for w in base]
        texts.append(" ".join(words[draw.randint(0, 12) * (i % 2):]))
    chain = [" ".join(f"c{k}" for k in range(4 * i, 4 * i + 80)) for i in range(40)]
    check(spark, texts + chain)


def test_short_texts_ties_and_odd_texts(spark):
    texts = [*ODD_TEXTS, "A b", "a B", "a b c", "a b c d e", "A B C D E", "a b c d e f", "a b c d e f g", "a b c d e f g h",
             "b c d e f g h", *ODD_TEXTS]
    check(spark, texts)
    kept = keep_one_of_each_class(documents(spark, texts))
    assert len(kept.columns) == len(documents(spark, []).columns)
    assert kept.count() == len({c for _, _, c in brute_classes(dict(enumerate(texts)))})


def test_repeated_rows_get_the_same_class(spark):
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join(base), " ".join([*base[:58], "x"]), " ".join(base[30:]), "a b c d e f g", *ODD_TEXTS]
    docs = documents(spark, texts)
    found = rows(similarity_classes(docs.union(docs).union(docs)), "doc_id", "n_shingles", "component_id")
    assert found == sorted(3 * brute_classes(dict(enumerate(texts))), key=repr)


def test_rows_are_told_apart_by_id_and_text(spark):
    first, second = (" ".join(f"{name}{i}" for i in range(60)) for name in "ab")
    texts = [first, first, second, f"{first} x", first, f"{second} y", "only here", "only here"]
    ids = [2**60 + 1, 2**60 + 1, 2**60 + 1, 5, None, None, None, None]
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    found = similarity_classes(docs)
    assert rows(found, "doc_id", "component_id") == sorted(
        zip(ids, [5, 5, 2**60 + 1, 5, 5, 2**60 + 1, None, None]), key=repr)
    assert found.select("component_key").distinct().count() == 3
    assert rows(keep_one_of_each_class(docs), "doc_id", "text") == sorted(
        [(5, f"{first} x"), (2**60 + 1, second), (None, "only here")], key=repr)


def test_different_short_texts_stay_apart(spark):
    docs = spark.range(400_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("item "), "id").alias("text"))
    assert similarity_classes(docs).where("component_id <> doc_id").count() == 0


def test_no_documents(spark):
    assert similarity_classes(documents(spark, [])).count() == 0
    assert similarity_classes(documents(spark, [None, ""])).count() == 2


def test_long_chains_are_one_component(spark):
    links = spark.range(300).selectExpr("(id * 7919) % 301 as a", "((id + 1) * 7919) % 301 as b")
    found = connected_components(links).collect()
    assert len(found) == 301 and {r["component"] for r in found} == {0}
