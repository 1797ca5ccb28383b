"""Repeated lines against a plain count, through inserts and deletions.  All texts are made up for these tests."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from emporium.llm import line_dedup, queries
from emporium.llm.line_dedup import CuckooFilter, LineIndex
from emporium.session import scratch_path

WHITE = "\x20\t\n\v\f\r"


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(WHITE))


def cleaned(rows, least=3):
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n") if i is not None else ():
            holders[key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(key(x)) < 20 or len(holders[key(x)]) < least or max(holders[key(x)]) == i]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def made_rows():
    random = np.random.default_rng(4)
    lines = [f"a line of some length, number {i}" for i in range(60)] + ["short", "", "é" * 19, "é" * 20, "É" * 20, " " + "x" * 20, "menu | home | about | contact"]
    rows = [(i, "\n".join(random.choice([x, f"\t{x.upper()} "]) for x in random.choice(lines, random.integers(0, 9)))) for i in range(80)]
    common = "this line stands in every text of the table"
    rows = [(i, f"{common}\n{text}\n{common}") for i, text in rows]
    return rows + [(200, None), (201, ""), (None, common), (5, common + "\nanother text under a used id"), (202, "x" * 50_000 + "\r\n" + common)]


@pytest.fixture()
def index(spark):
    return LineIndex(spark, scratch_path(spark, "line-index"))


def found(index, df):
    return sorted((tuple(r) for r in index.clean(df).collect()), key=str)


@pytest.mark.parametrize("limit", [1 << 20, -1])
def test_inserts_and_deletions_equal_a_plain_count(spark, index, monkeypatch, limit):
    monkeypatch.setattr(line_dedup, "BROADCAST_BYTES", limit)
    rows = made_rows()
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, key string, id int").repartition(3)
    assert found(index, table) == cleaned(rows, least=10**6)
    index.insert(table.where("doc_id < 40 or doc_id is null"))
    index.insert(table)
    assert found(index, table) == cleaned(rows)
    index.delete(table.where("doc_id >= 20"))
    few = [r for r in rows if r[0] is not None and r[0] < 20]
    assert found(index, table.where("doc_id < 20")) == cleaned(few)
    index.delete(table.where("doc_id >= 2"))
    assert all(r[2] == 0 for r in found(index, table.where("doc_id < 2")))
    index.insert(table)
    assert found(index, table) == cleaned(rows)


def test_repeated_insert_and_empty_tables(spark, index):
    table = spark.createDataFrame(made_rows(), "doc_id long, text string")
    index.insert(table.limit(0))
    assert index.clean(table.limit(0)).count() == 0
    index.insert(table)
    before = sorted(map(str, index.counts().collect()))
    index.insert(table)
    assert sorted(map(str, index.counts().collect())) == before


def test_filter_never_loses_a_key():
    keys = [hashlib.md5(str(i).encode()).digest() for i in range(12_000)]
    known = CuckooFilter()
    for k in keys:
        known.add(k)
    for k in keys[::2]:
        known.remove(k)
    assert all(k in known for k in keys[1::2])
    assert sum(k in known for k in keys[::2]) < 60
    probe = line_dedup.Probe({int.from_bytes(bytes(2), "big"): known.slots.tobytes()})
    same = [k[:14] + bytes(2) for k in keys]
    assert probe(same).tolist() == [k in known for k in same]


def test_digests_of_the_stored_documents(spark, tiny_dir):
    rows = [(r["doc_id"], r["text"]) for r in queries.documents(spark, tiny_dir).select("doc_id", "text").collect()]
    want = sorted((i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, n, d, t in cleaned(rows))
    assert sorted(tuple(r) for r in queries.repeated_lines(spark, tiny_dir).collect()) == want
    assert sum(r[2] for r in want) > 0
