"""Approximate nearest neighbours by a forest of random-projection trees.

Trees are grown on a bounded sample of the vectors: each node parts them at
the median along the line between two random ones.  Every vector then goes to
its leaf of each tree.  A query walks all trees at once with one priority
queue, so that it visits the leaves, of whichever tree, whose borders it is
least far behind.  What these leaves hold is ranked by exact cosine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Vectors that the trees are grown on, and the most of them in one leaf.
SAMPLE, LEAF = 20_000, 100
TREES, VISITED = 12, 160
#: Vectors of one leaf that a task compares at once; larger leaves are parted.
PART = 50_000


class Tree(NamedTuple):
    """Nodes in rows; a child under 0 is the leaf -1 - child."""

    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray


def grow(vectors: np.ndarray, random: np.random.Generator, leaf: int = LEAF) -> Tree:
    normals, offsets, children, leaves = [], [], [], 0
    todo = [(np.arange(len(vectors)), None, 0)]
    while todo:
        rows, parent, side = todo.pop()
        left = None
        if len(rows) > leaf:
            a, b = vectors[random.choice(rows, 2, replace=False)]
            along = vectors[rows] @ (a - b)
            middle = np.median(along)
            left = along < middle
        if left is None or not left.any():  # small enough, or too alike to part
            number, leaves = -1 - leaves, leaves + 1
        else:
            number = len(normals)
            normals.append(a - b)
            offsets.append(middle)
            children.append([0, 0])
            todo += [(rows[left], number, 0), (rows[~left], number, 1)]
        if parent is not None:
            children[parent][side] = number
    return Tree(np.array(normals).reshape(-1, vectors.shape[1]), np.array(offsets), np.array(children, np.int64).reshape(-1, 2))


def leaves(tree: Tree, vectors: np.ndarray) -> np.ndarray:
    """The leaf of each vector."""
    at = np.full(len(vectors), 0 if len(tree.offsets) else -1)
    while (inner := np.flatnonzero(at >= 0)).size:
        node = at[inner]
        right = np.einsum("ij,ij->i", vectors[inner], tree.normals[node]) >= tree.offsets[node]
        at[inner] = tree.children[node, right.astype(int)]
    return -1 - at


def nearest_leaves(trees: list[Tree], vector: np.ndarray, visited: int = VISITED) -> list[tuple[int, int]]:
    """Up to ``visited`` leaves, as (tree, leaf), the most promising first."""
    margins = [tree.normals @ vector - tree.offsets for tree in trees]
    queue = [(-np.inf, k, 0 if len(tree.offsets) else -1) for k, tree in enumerate(trees)]
    found = []
    while queue and len(found) < visited:
        behind, k, node = heapq.heappop(queue)
        while node >= 0:
            margin = margins[k][node]
            near = int(margin >= 0)
            heapq.heappush(queue, (max(behind, abs(margin)), k, int(trees[k].children[node, 1 - near])))
            node = int(trees[k].children[node, near])
        found.append((k, -1 - node))
    return found


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    """The vectors in rows, each scaled by a power of two so that no square leaves the range of doubles.

    Such a factor changes neither a cosine nor its rounding.
    """
    rows = column.to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else column.to_numpy()
    vectors = np.stack(rows).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` of the rows whose vector has a direction."""
    values = F.col(vector_col).cast("array<double>")
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    return vectors.select(F.col(id_col).cast("long").alias("id"), values.alias("vector")).where(F.col("id").isNotNull() & F.coalesce(sound, F.lit(False)))


def distinct_vectors(rows: DataFrame, keep: int) -> DataFrame:
    """One row for each vector with the ``keep`` smallest ids that have it, so that copies are compared once.

    The ids are cut down twice, first within 64 shares of the copies.
    """
    order = Window.partitionBy("vector", "share").orderBy("id")
    few = rows.distinct().withColumn("share", F.pmod(F.xxhash64("id"), F.lit(64))).withColumn("place", F.row_number().over(order)).where(F.col("place") <= keep)
    return few.groupBy("vector").agg(F.slice(F.array_sort(F.collect_list("id")), 1, keep).alias("ids"))


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``count`` nearest rows of ``vectors`` found for each row of ``queries``.

    Columns: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score`` (cosine).
    Equal scores rank by smaller id.  A query's own id is no candidate.
    Vectors that are null or zero, or hold nulls, NaN or infinities, take no
    part, nor do rows without an id.  Exact repeats of a row count once; if an
    id has several vectors, each is a candidate, and the query with the
    smallest vector stands for the id.  All vectors must have one length.
    """
    spark = vectors.sparkSession
    schema = "query_id long, rank int, vec_id long, score double"
    index = distinct_vectors(usable(vectors, id_col, vector_col), count + 1)
    sample = index.select("vector", F.xxhash64("vector").alias("order")).orderBy("order").limit(SAMPLE).toPandas()
    if sample.empty:
        return spark.createDataFrame([], schema)
    random = np.random.default_rng(7)
    directions = _unit(_matrix(sample["vector"]))
    trees = [grow(directions, random) for _ in range(TREES)]
    parts = 1 + index.count() // (PART * max(1, len(directions) // LEAF))

    def to_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = _unit(_matrix(batch.column("vector")))
                for k, tree in enumerate(trees):
                    yield pa.record_batch([pa.array(np.full(len(batch), k, np.int32)), pa.array(leaves(tree, found).astype(np.int32)), *batch.columns], ["tree", "leaf", "vector", "ids"])

    def to_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                visits = [nearest_leaves(trees, v) for v in _unit(_matrix(batch.column("vector")))]
                rows = np.repeat(np.arange(len(batch)), [len(v) for v in visits])
                tree, leaf = np.array([x for v in visits for x in v], np.int32).T
                yield pa.record_batch([pa.array(tree), pa.array(leaf), *batch.take(pa.array(rows)).columns], ["tree", "leaf", "query_id", "vector"])

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(held):
            vectors, first = _matrix(held["vector"]), np.array([ids[0] for ids in held["ids"]])
            norms = np.linalg.norm(vectors, axis=1)
            for query, vector in zip(asked["query_id"], _matrix(asked["vector"])):
                scores = (vectors * vector).sum(axis=1) / (norms * np.linalg.norm(vector))
                for i in np.lexsort((first, -scores))[: count + 1]:
                    out += [(query, vec, scores[i]) for vec in held["ids"].iloc[i] if vec != query]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    asked = usable(queries, id_col, vector_col).groupBy(F.col("id").alias("query_id")).agg(F.min("vector").alias("vector"))
    visits = asked.mapInArrow(to_visits, "tree int, leaf int, query_id long, vector array<double>").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    members = index.mapInArrow(to_leaves, "tree int, leaf int, vector array<double>, ids array<long>").withColumn("part", F.pmod(F.xxhash64("vector"), F.lit(parts)).cast("int"))
    keys = ["tree", "leaf", "part"]
    found = visits.groupBy(keys).cogroup(members.groupBy(keys)).applyInPandas(compare, "query_id long, vec_id long, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
