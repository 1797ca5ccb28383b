"""Spelling variants against a comparison of all pairs of words.  All texts are made up for these tests."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from emporium.llm import spelling


def edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + b[1:] for a, b in cuts if b} | {a + x + b[1:] for a, b in cuts if b for x in letters} | {a + x + b for a, b in cuts for x in letters}


def grouped(texts):
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in runs.items() if len(w) >= 5 and n >= 3}
    letters = sorted(set("".join(words)))
    form, near = {}, {}
    for w, n in words.items():
        others = [x for x in edits(w, letters) - {w} if x in words]
        near[w] = len(others)
        best = min(others, key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= 2 * n else None
    out = []
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n, near[w], words[form[w]] if form[w] else None))
    return sorted(out)


def test_variants_equal_all_one_letter_edits(spark):
    random = np.random.default_rng(6)
    texts = [None, "", "Öl öl", "ab" * 2000 + " " + "ab" * 1999 + "b " + "ab" * 1000 + "x" + "ab" * 1000]
    texts += ["".join(random.choice(list("aabé"), random.integers(3, 8))) + " " + "".join(random.choice(list("Aab"), random.integers(15, 18))) for _ in range(3000)]
    texts += [f"aaaaaaaa baaaaaaaa aaaaaaaaa {'letters' * 3} {'letters' * 2}lettrs{'letters'[:k]}×÷" for k in range(7)] * 3
    texts += texts[:4] * 3
    df = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string").repartition(3)
    found = spelling.spelling_variants(df)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    want = grouped(texts)
    assert sorted(tuple(r) for r in found.collect()) == want
    assert len({r[2] for r in want}) < len(want) and any(r[1] != r[2] for r in want if r[1])
    assert spelling.spelling_variants(df.limit(0)).count() == 0


def test_acceptor_merges_equal_endings():
    acceptor = spelling.Acceptor()
    start = acceptor.add(sorted(["tapping", "topping", "tipping", "tap"]))
    assert len(acceptor.arcs) < 12
    pairs = {frozenset(p) for p in acceptor.replaced(start)}
    assert pairs == {frozenset(p) for p in (("tapping", "topping"), ("tapping", "tipping"), ("topping", "tipping"))}
