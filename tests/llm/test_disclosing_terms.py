"""Terms that disclose personal data, against a plain count over made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict

from emporium.llm import pii


def _expected(texts: dict[int, str]) -> set[str]:
    """Terms over the threshold; every text here is short enough to be near its values as a whole."""
    words = {i: {w for w in re.split(r"[\W_]+", t.lower()) if len(w) > 2} for i, t in texts.items()}
    holders, around = defaultdict(set), defaultdict(set)
    for i, t in texts.items():
        for value in re.findall(r"\S+@\S+", t):
            holders[value].add(i)
            for term in {w for w in re.split(r"[\W_]+", t.replace(value, " ").lower()) if len(w) > 2}:
                around[value, term].add(i)
    found = set()
    for (value, term), both in around.items():
        held_by = sum(term in w for w in words.values())
        told = math.log(len(both) * len(texts) / (held_by * len(holders[value]))) / math.log((len(texts) + 1) / len(holders[value]))
        if len(both) >= pii.SUPPORT and told >= pii.DISCLOSED:
            found.add(term)
    return found


def test_disclosing_terms_are_marked_in_every_text(spark):
    rng = random.Random(3)
    common = [f"word{i}" for i in range(30)]
    texts = {}
    for i in range(300):
        who = rng.randrange(12)
        words = rng.sample(common, 5)
        if who < 4:  # made-up people, each with a nickname and a customer number that give them away
            words += [f"p{who}@mail.example"] * (rng.random() < 0.95) + [f"nick{who}"] * (rng.random() < 0.8) + [f"7700{who}"] * (rng.random() < 0.5)
        rng.shuffle(words)
        texts[i] = " . ".join(["x", *words, f"u{i}", "x"])
    want = _expected(texts)
    assert "nick0" in want and "77000" in want and not want & set(common)
    docs = spark.createDataFrame([(i, t, "kept", 1) for i, t in texts.items()], "doc_id long, text string, mark string, pii_spans int")
    rows = pii.find_personal_data(docs).collect()
    assert len(rows) == 300 and all(r["mark"] == "kept" for r in rows)
    without_value = 0
    for r in rows:
        marked = {s["value"] for s in r["pii_spans"] if s["kind"] == pii.TERM}
        held = {w for w in re.split(r"[\W_]+", r["text"]) if w in want}
        assert marked == held
        without_value += bool(marked) and "@" not in r["text"]
    assert without_value > 0
