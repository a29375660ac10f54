"""Periodic runs against a plain search for every period."""

import random

from conftest import spark
from corpus import ODD_TEXTS, documents
from leadtime.llm.periodic_runs import collapse_periodic_runs, periodic_runs


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_words(draw):
    words = []
    for _ in range(draw.randrange(6)):
        unit = draw.choices("abc"[:draw.randint(1, 3)], k=draw.randint(1, 12))
        words += (unit * 60)[:draw.randrange(60)] + draw.choices("abcd", k=draw.randrange(3))
    return words


def test_runs_of_many_documents_at_once():
    draw = random.Random(1)
    texts = [made_up_words(draw) for _ in range(1500)]
    texts += texts[:20]  # copies must not pair with each other
    found = periodic_runs(texts)
    assert found == [plain_runs(words) for words in texts]
    assert sum(map(len, found)) > 1000


def test_long_runs():
    assert periodic_runs([list("abcde" * 20_000)]) == [[(0, 100_000, 5)]]
    assert periodic_runs([list("abcde" * 5 + "x" + "abcde" * 5)]) == [[(0, 25, 5), (26, 25, 5)]]
    assert periodic_runs([list("a" * 23)]) == [[]]
    assert periodic_runs([]) == []


def test_table_with_odd_texts(spark):
    draw = random.Random(2)
    texts = [*ODD_TEXTS, *[" ".join(made_up_words(draw)) for _ in range(60)]]
    docs = documents(spark, texts + texts).withColumnRenamed("slice", "runs")
    rows = collapse_periodic_runs(docs).collect()
    assert len(rows) == 2 * len(texts) and rows[0].row_key == "x"
    for row in rows:
        words = (texts[row.doc_id % len(texts)] or "").encode().split()
        runs = plain_runs(words)
        assert [tuple(run) for run in row.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)
    assert collapse_periodic_runs(docs.limit(0)).count() == 0
