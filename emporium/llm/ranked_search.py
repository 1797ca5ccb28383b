"""Ranked search for many items at once, in which items share their work.

An item asks for the documents that score highest on its terms.  A document's
score is a sum of one number for each term, so what two items have in common
needs to be summed only once.  Sets of terms that several items share are mined
first; each becomes a partial sum, which may itself be made of smaller ones.
The items and partial sums form a graph, and every document's sums are worked
out along it, thousands of documents at a time.

The corpus is read once, to find how often each document has each asked term.
These counts are stored and give the statistics that weigh the terms.  Each task
then keeps the best documents of each item, and these few are ranked together.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.words import bound_batches, owners, words
from emporium.session import scratch_path

TOP = 10
#: Items are searched in blocks of at most so many items and about so many terms.
BLOCK_ITEMS, BLOCK_TERMS = 512, 20_000
#: Partial sums that a task holds at once.
SUMS = 4_000_000
LAST = np.iinfo(np.int64).max


class Plan(NamedTuple):
    """Sums over terms 0 to ``terms`` - 1: ``shared`` ones, each over terms and earlier sums, then those of the items."""

    terms: int
    shared: list[np.ndarray]
    items: list[np.ndarray]


def shared_sums(sets: list[np.ndarray], terms: int) -> Plan:
    """A plan for items with these sets of terms, given as numbers.

    Again and again, the largest set that two items have in common becomes a
    partial sum and takes the place of its members in every item that has them
    all, until no two items share more than one number.
    """
    has = np.zeros((len(sets), terms), np.float32)
    for i, some in enumerate(sets):
        has[i, some] = 1
    users = has.sum(axis=0)
    number = np.flatnonzero(users > 1).tolist()
    alone = [some[users[some] == 1] for some in sets]
    has, shared = has[:, number], []
    common = has @ has.T
    np.fill_diagonal(common, 0)
    while common.size and common.max() > 1:
        i, j = np.unravel_index(int(common.argmax()), common.shape)
        both = np.flatnonzero(has[i] * has[j])
        users = np.flatnonzero(has[:, both].all(axis=1))
        number.append(terms + len(shared))
        shared.append(np.array([number[k] for k in both]))
        has[np.ix_(users, both)] = 0
        new = np.zeros((len(has), 1), np.float32)
        new[users] = 1
        has = np.hstack([has, new])
        common[users] = has[users] @ has.T
        common[:, users] = common[users].T
        np.fill_diagonal(common, 0)
    return Plan(terms, shared, [np.append(own, [number[k] for k in np.flatnonzero(row)]).astype(int) for own, row in zip(alone, has)])


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [np.unique(some.hashes[a:b]).view(np.int64) for some in words(batch.column("text"), fold_case=True, punctuation=True) for a, b in zip(some.first[:-1], some.first[1:])]
        yield pa.record_batch([batch.column("item"), pa.array(sets, pa.list_(pa.int64()))], ["item", "terms"])


def item_blocks(items: DataFrame) -> Iterator[list[tuple[object, np.ndarray]]]:
    """Items with their distinct terms, a block at a time; rows that repeat an item belong together."""
    terms = items.mapInArrow(_item_terms, f"item {items.schema['item'].dataType.simpleString()}, terms array<long>")
    block, size = [], 0
    for row in terms.groupBy("item").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).toLocalIterator():
        if block and (len(block) == BLOCK_ITEMS or size + len(row["terms"]) > BLOCK_TERMS):
            yield block
            block, size = [], 0
        block.append((row["item"], np.array(row["terms"], np.int64)))
        size += len(row["terms"])
    if block:
        yield block


def _counted(asked: np.ndarray):
    """For each document with terms, its length and how often it has each of the ``asked`` terms (sorted hashes)."""
    filled = np.zeros(1 << 16, bool)
    filled[asked.view(np.uint64) >> np.uint64(48)] = True

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in words(batch.column("text"), fold_case=True, punctuation=True):
                maybe = np.flatnonzero(filled[some.hashes >> np.uint64(48)])
                values = some.hashes[maybe].view(np.int64)
                term = np.minimum(np.searchsorted(asked, values), max(0, len(asked) - 1))
                right = asked[term] == values if len(asked) else np.zeros(0, bool)
                cells, times = np.unique(owners(some.first)[maybe[right]] * len(asked) + term[right], return_counts=True)
                text, term = np.divmod(cells, max(1, len(asked)))
                edges = np.searchsorted(text, np.arange(len(some.first))).astype(np.int32)
                length = np.diff(some.first)
                full = pa.array(length > 0)
                lists = [pa.ListArray.from_arrays(edges, pa.array(x.astype(np.int32))) for x in (term, times)]
                table = pa.record_batch([batch.column("doc").slice(some.row, len(length)), pa.array(length.astype(np.int64)), *lists], ["doc", "n", "terms", "times"])
                yield table.filter(full)

    return counts


def _best(keys: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` highest of each row, equal ones by ascending id."""
    order = np.lexsort((ids, -keys), axis=1)[:, :top]
    return np.take_along_axis(keys, order, 1), np.take_along_axis(ids, order, 1)


def _searched(plan: Plan, weights: np.ndarray, documents: int, length: int, top: int):
    rows = plan.terms + len(plan.shared)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = np.zeros((len(plan.items), 0), np.int64)
        ids = scores
        for whole in batches:
            for at in range(0, len(whole), step := max(1, SUMS // max(1, rows))):
                batch = whole.slice(at, step)
                n = len(batch)
                doc = batch.column("doc").fill_null(LAST).to_numpy()
                m = 100 - 90 + 90 * batch.column("n").to_numpy() * documents // length
                lists = batch.column("terms")
                owner = np.repeat(np.arange(n), lists.value_lengths().to_numpy())
                term, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy().astype(np.int64)
                sums = np.zeros((rows, n), np.int64)
                sums[term, owner] = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * m[owner]))
                for k, parts in enumerate(plan.shared):
                    np.sum(sums[parts], axis=0, out=sums[plan.terms + k])
                by_id = np.argsort(doc, kind="stable")
                found = np.array([sums[parts].sum(axis=0) for parts in plan.items]).reshape(len(plan.items), n)[:, by_id]
                # With its place among the ids below the score, each number is unique.
                ranked = found * n + np.arange(n)[::-1]
                few = np.argpartition(ranked, max(0, n - top), axis=1)[:, -top:]
                scores = np.hstack([scores, np.take_along_axis(found, few, 1)])
                ids = np.hstack([ids, doc[by_id][few]])
                scores, ids = _best(scores, ids, top)
        item, place = np.nonzero(scores > 0)
        doc = ids[item, place]
        yield pa.record_batch([pa.array(item.astype(np.int32)), pa.array(doc, mask=doc == LAST), pa.array(scores[item, place])], ["number", "doc_id", "score"])

    return search


def search(docs: DataFrame, items: DataFrame, item_col: str = "item_id", item_text: str = "text", id_col: str = "doc_id", text_col: str = "text", top: int = TOP) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``top`` documents of each item that score above 0.

    Equal scores rank by ascending id, null ids last.  Documents and items
    without text have no terms.  Rows that repeat a document's id are documents
    of their own; rows that repeat an item's id are one item with all their terms.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    plain = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    asked_items = items.select(F.col(item_col).alias("item"), F.col(item_text).alias("text"))
    kind = asked_items.schema["item"].dataType.simpleString()
    out = spark.createDataFrame([], f"{item_col} {kind}, rank int, {id_col} long, score long")
    for block in item_blocks(asked_items):
        asked = np.unique(np.concatenate([terms for _, terms in block]))
        path = scratch_path(spark, "term-counts")
        plain.mapInArrow(_counted(asked), "doc long, n long, terms array<int>, times array<int>").write.parquet(path)
        counted = spark.read.parquet(path)
        documents, length = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not length:
            break
        holders = np.zeros(len(asked), np.int64)
        for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row for each asked term at most
            holders[row["term"]] = row["count"]
        weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * int(df) + 1))) for df in holders], np.int64)
        plan = shared_sums([np.searchsorted(asked, terms) for _, terms in block], len(asked))
        best = counted.drop("item").mapInArrow(_searched(plan, weights, documents, length, top), "number int, doc_id long, score long")
        names = spark.createDataFrame([(k, item) for k, (item, _) in enumerate(block)], f"number int, item {kind}")
        order = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        out = out.union(ranked.join(F.broadcast(names), "number").select("item", "rank", "doc_id", "score"))
    return out
