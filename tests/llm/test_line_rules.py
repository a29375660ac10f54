"""Quality rules and line removal against plain Python versions."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import spark
from corpus import ODD_TEXTS, documents, rows
from leadtime.llm.language_id import keep_known_languages
from leadtime.llm.line_dedup import dedup_lines, document_line_dedup
from leadtime.llm.quality_rules import document_quality_rules, keep_good_documents, quality_verdicts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def base_counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = defaultdict(list)
    for i in range(len(words) - 4):
        windows[tuple(words[i:i + 5])].append(i)
    covered = {i + k for starts in windows.values() if len(starts) > 1 for i in starts for k in range(5)}
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), n < 10 or 100 * len(covered) > 20 * n)


COUNTS = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


def test_counts_match_plain_python(spark):
    texts = ODD_TEXTS + ["a b c d e f g h i a b c d e x y z a b c d e f", "p q r s t p q r s t p q"]
    expected = sorted(((i, *base_counts(t)) for i, t in enumerate(texts)), key=repr)
    assert rows(quality_verdicts(documents(spark, texts)), *COUNTS) == expected


def test_counts_match_plain_python_on_a_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    expected = sorted(((d.doc_id, *base_counts(d.text)) for d in docs), key=repr)
    found = document_quality_rules(spark, folder)
    assert rows(found, *COUNTS) == expected
    assert found.where("not base_failed and not kept").count() <= 0.01 * len(docs)


def line_key(line):
    return re.sub(r"[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))


def plain_rules(docs, max_documents, max_percent, min_left=10):
    """The texts left of (doc_id, text, source) rows with different ids, by doc_id."""
    texts, first, hosts = defaultdict(set), {}, Counter(source for _, _, source in docs)
    passing = {doc_id for doc_id, text, _ in docs if not base_counts(text)[-1]}
    for doc_id, text, source in docs:
        for i, line in enumerate((text or "").split("\n")):
            if WORD.search(line):
                key = source, line_key(line)
                texts[key].add(text)
                if doc_id in passing:
                    first[key] = min(first.get(key, (doc_id, i)), (doc_id, i))
    left = {}
    for doc_id, text, source in docs:
        if doc_id in passing:
            kept = []
            for i, line in enumerate(text.split("\n")):
                key = source, line_key(line)
                if (len(texts[key]) <= max(max_documents, hosts[source] * max_percent / 100) or first[key] == (doc_id, i)):
                    kept.append(line)
            if 100 * base_counts("\n".join(kept))[1] >= min_left * base_counts(text)[1]:
                left[doc_id] = "\n".join(kept)
    return left


@pytest.mark.parametrize("limits", [(3, 0), (3, 2)])
def test_texts_left_of_a_table(spark, limits):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    plain = plain_rules([(d.doc_id, d.text, d.source) for d in docs.collect()], *limits)
    left = keep_good_documents(docs, max_host_documents=limits[0], max_host_percent=limits[1]).collect()
    assert {d.doc_id: d.text for d in left} == plain
    assert any(plain[d.doc_id] != d.text for d in docs.collect() if d.doc_id in plain)


def test_pages_of_boilerplate_go(spark):
    menu = "home about contact imprint privacy terms help login jobs press"
    own = [f"w{i}a w{i}b w{i}c w{i}d w{i}e w{i}f w{i}g w{i}h w{i}i w{i}j w{i}k" for i in range(12)]
    texts = [f"{menu}\n{line}" for line in own] + [f"{menu}\n{menu.upper()}  \nx{i}" for i in range(12)]
    docs = documents(spark, texts, sources=[None] * 24)
    found = quality_verdicts(docs, max_host_documents=5, max_repeat_percent=100)
    assert rows(found.where("kept"), "doc_id") == [(i,) for i in sorted(range(12), key=lambda i: repr((i,)))]
    elsewhere = documents(spark, texts, sources=[f"s{i}" for i in range(24)])
    assert quality_verdicts(elsewhere, max_host_documents=5, max_repeat_percent=100).where("kept").count() == 24


def test_copies_are_not_boilerplate(spark):
    text = "one two three four five six seven eight nine ten eleven"
    docs = documents(spark, [text] * 20)
    assert quality_verdicts(docs, max_host_documents=5).where("kept").count() == 20
    assert keep_good_documents(docs).columns == docs.columns
    assert keep_good_documents(docs).count() == 20


def test_one_of_many_near_copies_stays(spark):
    page = "\n".join(" ".join(f"w{line}x{k}" for k in range(12)) for line in range(10))
    # Made up: the first text fails for its repetition, so it can't stand for the others.
    texts = [f"{page}\n{page}", *(f"{page}\nday {i}" for i in range(120))]
    docs = documents(spark, texts).repartition(4)
    assert rows(keep_good_documents(docs), "doc_id") == [(1,)]


def test_filters_judge_rows_not_ids(spark):
    good = "the old house by the river was sold to a young family from the next town last week"
    docs = documents(spark, [good, "too short"]).withColumn("doc_id", F.lit(None).cast("long"))
    same_id = documents(spark, [good, "12"]).withColumn("doc_id", F.lit(7).cast("long"))
    assert rows(keep_good_documents(docs.union(same_id)), "text") == [(good,), (good,)]
    assert rows(keep_known_languages(docs.union(same_id)), "text") == [(good,), (good,), ("too short",)]


def plain_dedup(texts, min_documents):
    def key(line):
        return re.sub(r"[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))
    found = Counter()
    for text in texts:
        found.update({key(line) for line in (text or "").split("\n")} - {""})
    out = []
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [line for line in lines if found[key(line)] < min_documents]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def test_shared_lines_go(spark):
    many = "\n".join(f"line {i}" if i % 70 else "Shared" for i in range(300))
    texts = ODD_TEXTS + ["a\nShared \nb", "\tSHARED", "shared\nshared\nÉcole", "école\n\n", many, many + "\nlast"]
    found = dedup_lines(documents(spark, texts), min_documents=3)
    assert rows(found, "doc_id", "n_lines", "n_dropped", "text") == sorted(plain_dedup(texts, 3), key=repr)


def test_first_occurrence_stays(spark):
    found = dedup_lines(documents(spark, ["x\na\na", "a\ny", "A", None]), min_documents=2, keep_first=True)
    assert rows(found, "doc_id", "text") == [(0, "x\na"), (1, "y"), (2, ""), (3, "")]


def test_lines_of_a_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = sorted(spark.read.parquet(f"{folder}/documents.parquet").collect(), key=lambda d: d.doc_id)
    plain = plain_dedup([d.text for d in docs], 10)
    expected = [(docs[i].doc_id, n, dropped, hashlib.sha256(text.encode()).hexdigest())
                for i, n, dropped, text in plain]
    found = document_line_dedup(spark, folder)
    assert rows(found, "doc_id", "n_lines", "n_dropped", "kept_sha256") == sorted(expected, key=repr)


@pytest.mark.parametrize("operator", [quality_verdicts, dedup_lines, keep_good_documents])
def test_an_empty_table_gives_no_rows(spark, operator):
    assert operator(documents(spark, [])).count() == 0
