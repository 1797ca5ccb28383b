"""Near-duplicate documents: an exact Jaccard join on sets of word shingles.

Two texts are linked when their sets of distinct five-word shingles have a
Jaccard similarity of at least 0.8.  The join finds them by T-occurrence
search: a linked text must occur in a minimum number of another's inverted
lists.  It runs in three steps.

1. Texts with equal sets form a class; only one member of each goes on.
2. Each class is sketched by its 64 smallest shingle hashes, an even sample
   of its set.  Of a linked pair's sketches at least 26 values are shared, but
   for a chance of about 1e-12.  Classes that share fewer with all others
   together have no partner; that is nearly the whole of a corpus.  The rest
   fall into clusters.  As linked classes share 26 values, they still share one
   when each leaves out its 25 most common ones, so a cluster is joined by rare
   values only, and passages that many texts have join nothing.
3. Within a cluster the full sets are indexed and searched with DivideSkip:
   short lists are merged and counted, long ones are only probed, by binary
   search, for texts that the short ones brought up.  Near copies that are found
   beforehand stand in the lists as one, so they are not compared with each other.

A cluster's texts go to one task only up to a fixed number of shingles; larger
clusters are cut by set size, then into parts, of which each pair is a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.graph import connected_components
from emporium.llm.words import bound_batches, mix, windows, words
from emporium.session import scratch_path

SHINGLE_WORDS = 5
#: Similarity as a percentage, so that the comparison is exact in integers.
PERCENT = 80
SKETCH = 64
SHARED = 26
#: Shingles that one search task holds at once, as 64-bit values.
TASK_SHINGLES = 4_000_000
#: Weighs the short lists' merging against the long ones' probing.
PROBE_WEIGHT = 0.0085
#: A binary search takes about as long as merging so many entries of a list.
PROBE_COST = 30
#: Hashes under which near copies are looked for among neighbours.
NEIGHBOURS = 4


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted set of shingle hashes of each text; a text of fewer words has one shingle."""
    for part in words(column, fold_case=True):
        hashes = windows(part.hashes, SHINGLE_WORDS)
        for a, b in zip(part.first[:-1], part.first[1:]):
            whole = b - a < SHINGLE_WORDS
            found = windows(part.hashes[a:b], SHINGLE_WORDS)[:1] if whole else np.sort(hashes[a : b - SHINGLE_WORDS + 1])
            yield found[np.diff(found, prepend=~found[:1]) != 0] if len(found) else found


def signature(found: np.ndarray) -> int:
    """One value for a whole set."""
    total = mix(found ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64) + np.uint64(len(found))
    return int(mix(np.array([total])).view(np.int64)[0])


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, sketches = [], [], []
        for found in shingle_sets(batch.column("text")):
            sizes.append(len(found))
            keys.append(signature(found))
            sketches.append(found[:SKETCH].view(np.int64).copy())  # a view would keep the whole set in memory
        yield pa.record_batch(
            [batch.column("id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(sketches, pa.list_(pa.int64()))],
            ["id", "text_hash", "n", "key", "sketch"],
        )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        wanted, rows, sets = batch.column("key").to_pylist(), [], []
        for i, found in enumerate(shingle_sets(batch.column("text"))):
            if signature(found) == wanted[i]:  # rows may repeat an id with another text
                rows.append(i)
                sets.append(found.view(np.int64))
        yield pa.record_batch([batch.column("key").take(pa.array(rows, pa.int64())), pa.array(sets, pa.list_(pa.int64()))], ["key", "shingles"])


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... for each range, one after another."""
    before = np.cumsum(length) - length
    return np.arange(int(length.sum())) + np.repeat(start - before, length)


class _Groups:
    """Sets of positions that links have joined."""

    def __init__(self, n: int):
        self.root = list(range(n))

    def find(self, i: int) -> int:
        root = self.root
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    def join(self, i: int, j: int) -> None:
        self.root[self.find(i)] = self.find(j)


def _close_copies(values: np.ndarray, first: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Some of the links, found in linear time, and a number for each set's group.

    Near copies mostly have the same smallest value under a new hash, so sets
    are compared with their neighbour when sorted by it.
    """
    groups, links = _Groups(len(sizes)), []
    for seed in range(1, 1 + NEIGHBOURS):
        least = np.minimum.reduceat(mix(values.view(np.uint64) + np.uint64(seed)), first)
        by_least = np.argsort(least, kind="stable")
        same = np.flatnonzero(np.diff(least[by_least]) == 0)
        for y, x in zip(by_least[same].tolist(), by_least[same + 1].tolist()):
            if 100 * sizes[y] < percent * sizes[x] or groups.find(x) == groups.find(y):
                continue
            both = len(np.intersect1d(values[first[x] : first[x] + sizes[x]], values[first[y] : first[y] + sizes[y]], assume_unique=True))
            if 100 * both >= percent * int(sizes[x] + sizes[y] - both):
                groups.join(x, y)
                links.append((x, y))
    return links, np.unique([groups.find(i) for i in range(len(sizes))], return_inverse=True)[1]


def linked(sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that join all sets of at least ``percent`` similarity, as pairs of positions.

    A set is not compared with others that it is already joined to, so a
    group of n alike sets gives about n links and not n squared.
    """
    order = [i for i in sorted(range(len(sets)), key=lambda i: len(sets[i])) if len(sets[i])]
    if not order:
        return []
    sizes = np.array([len(sets[i]) for i in order])
    first = np.cumsum(sizes) - sizes
    values = np.concatenate([sets[i] for i in order])
    links, group = _close_copies(values, first, sizes, percent)

    total = int(group.max()) + 1
    list_of = np.unique(values, return_inverse=True)[1]
    postings = np.unique(list_of * total + np.repeat(group, sizes))  # ascending, for binary search
    lists, members = np.divmod(postings, total)  # inverted lists, each with the groups that have its value
    lengths = np.bincount(lists)
    starts = np.cumsum(lengths) - lengths
    of_group = np.split(np.argsort(group, kind="stable"), np.cumsum(np.bincount(group))[:-1])  # each from small to large
    own_value = np.zeros(len(lengths), bool)

    joined = _Groups(total)
    for x in range(1, len(order)):
        whole = list_of[first[x] : first[x] + sizes[x]]
        own = whole[lengths[whole] > 1]
        needed = -(-percent * int(sizes[x]) // 100)  # the union is no smaller than this set
        if len(own) < needed:
            continue
        own = own[np.argsort(lengths[own], kind="stable")]
        skipped = min(needed - 1, int(needed / (PROBE_WEIGHT * np.log(lengths[own[-1]]) + 1)))
        short, long = own[: len(own) - skipped], own[len(own) - skipped :]
        counts = np.bincount(members[ranges(starts[short], lengths[short])], minlength=total)
        found = np.flatnonzero(counts >= needed - skipped)
        if lengths[long].sum() < PROBE_COST * len(long) * len(found):  # too many to probe for: merge the long lists as well
            counts += np.bincount(members[ranges(starts[long], lengths[long])], minlength=total)
            found, long = found[counts[found] >= needed], long[:0]
        for other in found[np.argsort(-counts[found], kind="stable")].tolist():
            if joined.find(other) == joined.find(int(group[x])):
                continue
            probes = long * total + other
            at = np.minimum(np.searchsorted(postings, probes), len(postings) - 1)
            if int(counts[other]) + int((postings[at] == probes).sum()) < needed:
                continue  # not even the whole group has enough of the set's values
            smaller = of_group[other][: np.searchsorted(of_group[other], x)]
            smaller = smaller[100 * sizes[smaller] >= percent * sizes[x]]
            if not len(smaller):
                continue
            own_value[whole] = True
            has = own_value[list_of[ranges(first[smaller], sizes[smaller])]]
            own_value[whole] = False
            both = np.add.reduceat(has, np.cumsum(sizes[smaller]) - sizes[smaller], dtype=np.int64)
            alike = smaller[100 * both >= percent * (sizes[x] + sizes[smaller] - both)]
            if len(alike):
                joined.join(int(group[x]), other)
                links.append((x, int(alike[0])))
    return [(order[x], order[y]) for x, y in links]


def _search(table: pa.Table) -> pa.Table:
    keys = table.column("key").to_pylist()
    column = table.column("shingles").combine_chunks()
    sets = [column[i].values.to_numpy() for i in range(len(column))]
    once = list({k: i for i, k in enumerate(keys)}.values())
    links = linked([sets[i] for i in once])
    return pa.table({"a": pa.array([keys[once[i]] for i, _ in links], pa.int64()), "b": pa.array([keys[once[j]] for _, j in links], pa.int64())})


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _sharing(postings: DataFrame) -> DataFrame:
    """Postings of classes that share enough sketch values with others to have a partner.

    Small sets are in their sketches as a whole, so partners share at least
    80 % of the values.  ``lists`` is the number of classes that have a value.
    """
    shared = postings.groupBy("value").agg(F.count(F.lit(1)).alias("lists")).where("lists > 1")
    common = postings.select("key", "n", "value").join(shared, "value")
    return common.join(common.groupBy("key", "n").agg(F.count(F.lit(1)).alias("common")).where(F.col("common") >= _needed()).select("key"), "key", "left_semi")


def _needed() -> Column:
    """How many sketch values a class of ``n`` shingles shares with each partner."""
    return F.least(F.lit(SHARED), F.ceil(F.col("n") * PERCENT / 100)).cast("int")


def _meetings(postings: DataFrame) -> DataFrame:
    """Edges (a, b) that join classes which share one of their rarer values.

    All classes rank values alike, the most common last.  Of two classes that
    share k values, neither loses the rarest of these by leaving out its own
    k - 1 most common ones.
    """
    ranked = postings.groupBy("key", "n").agg(F.sort_array(F.collect_list(F.struct("lists", "value"))).alias("values"))
    rare = ranked.select("key", F.explode(F.slice("values", 1, F.size("values") - _needed() + 1)).alias("v")).select("key", "v.value")
    return rare.join(rare.groupBy("value").agg(F.min("key").alias("hub")), "value").select(F.col("key").alias("a"), F.col("hub").alias("b"))


def _tasks(clusters: DataFrame) -> DataFrame:
    """A ``task`` for each class (key, n, cluster), several for those of very large clusters."""
    weights = clusters.groupBy("cluster").agg(F.sum("n").alias("weight"))
    clusters = clusters.join(weights, "cluster")
    small = clusters.where(F.col("weight") <= TASK_SHINGLES // 4)
    groups = 1 + (small.agg(F.sum("n")).first()[0] or 0) // (TASK_SHINGLES // 4)
    dealt = small.select("key", F.xxhash64(F.lit(0), F.pmod(F.xxhash64("cluster"), F.lit(groups))).alias("task"))

    # Linked sets differ in size by a factor of 1.25 at most, so each pair meets in one of its two size bands.
    band = F.floor(F.log("n") / F.log(F.lit(100 / PERCENT)) + 1e-9)
    large = clusters.where(F.col("weight") > TASK_SHINGLES // 4).withColumn("band", F.explode(F.array(band, band + 1)))
    parts = large.groupBy("cluster", "band").agg(F.ceil(F.sum("n") * 2 / TASK_SHINGLES).alias("parts"))
    part = F.pmod(F.xxhash64("key"), F.col("parts"))
    pairs = large.join(parts, ["cluster", "band"]).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    cut = pairs.select("key", F.xxhash64("cluster", "band", F.least(part, "other"), F.greatest(part, "other")).alias("task"))
    return dealt.unionByName(cut)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that links lead to, the row's own
    included.  A null or wordless text has no shingles and no links.  Rows
    that repeat an id are each judged by their own text.  Null ids get the
    group's smallest id, or null.  Empty tables give an empty result.
    """
    return _grouped(docs, id_col, text_col).select(F.col("id").alias(id_col), "n_shingles", "component_id")


def _grouped(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The same with ``text_hash``, which tells rows that repeat an id apart."""
    bound_batches(docs.sparkSession)
    plain = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    hashed = plain.withColumn("text_hash", F.xxhash64("text"))
    sketches = _stored(hashed.mapInArrow(_sketches, "id long, text_hash long, n long, key long, sketch array<long>"), "sketches")
    classes = sketches.where("n > 0").groupBy("key", "n").agg(F.min(F.struct("id", "text_hash")).alias("row"), F.first("sketch").alias("sketch"))
    postings = classes.select("key", "n", F.explode("sketch").alias("value"))
    for _ in range(2):  # what the first round drops may leave others without partners
        postings = _stored(_sharing(postings), "shared-postings")
    clusters = connected_components(_meetings(postings))
    members = postings.select("key", "n").distinct().join(clusters.select(F.col("node").alias("key"), F.col("component").alias("cluster")), "key")
    members = _stored(members, "clusters")

    wanted = classes.select("key", F.col("row.id").alias("row_id"), F.col("row.text_hash").alias("row_hash")).join(members.select("key"), "key", "left_semi")
    sets = hashed.join(wanted, F.col("id").eqNullSafe(F.col("row_id")) & (F.col("text_hash") == F.col("row_hash"))).select("key", "text").mapInArrow(_full_sets, "key long, shingles array<long>")
    links = sets.join(_tasks(members), "key").groupBy("task").applyInArrow(_search, "a long, b long")
    joined = connected_components(_stored(links, "links"))

    grouped = sketches.where("n > 0").groupBy("key").agg(F.min("id").alias("id")).join(joined.withColumnRenamed("node", "key"), "key", "left")
    grouped = grouped.select("key", F.coalesce("component", "key").alias("component"), "id")
    smallest = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    named = grouped.join(smallest, "component").select("key", "component_id")
    return (
        sketches.join(named, "key", "left")
        .select("id", "text_hash", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
    )


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without near duplicates: of each linked group the row with the smallest id stays.

    Rows with a null id stay, as they cannot be told apart.  Of rows that
    repeat an id, only those whose own text is a near duplicate go.
    """
    gone = _grouped(docs, id_col, text_col).where(F.col("id") > F.col("component_id")).select(F.col("id").alias("_gone_id"), F.col("text_hash").alias("_gone_text")).distinct()
    return docs.join(gone, (docs[id_col] == gone["_gone_id"]) & (F.xxhash64(docs[text_col]) == gone["_gone_text"]), "left_anti")
