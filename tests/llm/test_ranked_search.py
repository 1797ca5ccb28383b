"""Ranked search against a plain scoring of every document.  All texts are made up for these tests."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from emporium.llm import queries, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, top=10):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    count, length = len(counted), sum(n for *_, n in counted)
    holders = Counter(t for _, c, _ in counted for t in c)
    asked = defaultdict(set)
    for item, text in items:
        asked[item] |= set(terms(text))
    out = []
    for item, wanted in asked.items():
        scores = []
        for i, c, n in counted:
            m = 100 - 90 + 90 * n * count // length
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * holders[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted if c[t])
            scores.append((-score, i is None, i))
        out += [(item, k + 1, i, -s) for k, (s, _, i) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:top]) if s < 0]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def made():
    random = np.random.default_rng(8)
    vocabulary = [f"Wort{i}" for i in range(90)] + ["é", "ß1", "日本", "x"]
    docs = [(i, " ,".join(random.choice(vocabulary, random.integers(1, 40)))) for i in range(300)]
    docs += [(i + 1000, t) for i, t in docs[:40]] + [(7, "x x x"), (None, "é é"), (400, None), (401, ""), (402, " .;"), (403, "wort1 " * 20_000)]
    items = [(i, "-".join(random.choice(vocabulary[i % 3 * 20 :], 12))) for i in range(30)]
    return docs, items + [(3, "x"), (50, None), (51, "nowhere"), (None, "é x")]


def test_search_equals_scoring_every_document(spark, made, monkeypatch):
    docs, items = made
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, item string").repartition(4)
    asked = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id int, text string, doc_id int")
    want = ranked(docs, items)
    assert sorted((tuple(r) for r in ranked_search.search(table, asked).collect()), key=str) == want
    monkeypatch.setattr(ranked_search, "BLOCK_ITEMS", 7)
    monkeypatch.setattr(ranked_search, "SUMS", 2000)
    assert sorted((tuple(r) for r in ranked_search.search(table, asked).collect()), key=str) == want
    assert ranked_search.search(table.limit(0), asked).count() == ranked_search.search(table, asked.limit(0)).count() == 0


def test_shared_sums_add_up_with_fewer_additions():
    random = np.random.default_rng(2)
    common = random.choice(200, 30, replace=False)
    sets = [np.unique(np.append(random.choice(common, 20), random.choice(200, 10))) for _ in range(25)] + [np.zeros(0, int), common, common]
    plan = ranked_search.shared_sums(sets, 200)
    values = random.integers(0, 1000, 200).tolist()
    for parts in plan.shared:
        values.append(sum(values[k] for k in parts))
    assert [sum(values[k] for k in parts) for parts in plan.items] == [sum(values[k] for k in some) for some in sets]
    assert sum(map(len, plan.shared + plan.items)) < 0.8 * sum(map(len, sets))


def test_stored_items_among_the_stored_documents(spark, tiny_dir):
    docs = [(r["doc_id"], r["text"]) for r in queries.documents(spark, tiny_dir).select("doc_id", "text").collect()]
    items = [(r["item_id"], r["text"]) for r in spark.read.parquet(f"{tiny_dir}/benchmark.parquet").collect()]
    found = queries.item_matches(spark, tiny_dir)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == ranked(docs, items)
