"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter

from conftest import spark
from corpus import ODD_TEXTS, documents
from leadtime.llm.spelling import spelling_variants


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same:] == b[same + 1:])


def plain_variants(texts):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    best = {w: min(found, key=lambda v: (-counts[v], v)) for w, found in near.items() if found}
    form = {w: v for w, v in best.items() if counts[v] >= 5 * counts[w]}
    rows = []
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.append((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return sorted(rows)


def test_variants_match_plain_version(spark):
    draw = random.Random(7)
    words = []
    for _ in range(60):
        word = "".join(draw.choices("abcdéÉZ×", k=draw.randint(6, 9)))
        for times in (700, 120, 20, 5):  # chains of forms
            words += [word] * draw.randint(times // 2, times)
            at = draw.randrange(len(word))
            word = draw.choice([word[:at] + word[at + 1:], word[:at] + "e" + word[at:], word[:at] + "f" + word[at + 1:]])
    draw.shuffle(words)
    texts = [" ".join(words[i:i + 90]) for i in range(0, len(words), 90)] + ODD_TEXTS * 3
    expected = plain_variants(texts)
    got = spelling_variants(documents(spark, texts).repartition(5)).collect()
    assert sorted(map(tuple, got)) == expected
    forms = {row[0]: row[1] for row in expected}
    assert any(forms.get(form) for form in forms.values() if form)  # some chains are longer than one


def test_no_words(spark):
    assert spelling_variants(documents(spark, [])).count() == 0
    assert spelling_variants(documents(spark, ["short", None, "rarely used words"])).count() == 0
