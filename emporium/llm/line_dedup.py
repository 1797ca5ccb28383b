"""Removal of lines that many documents repeat, reversible document by document.

An index keeps, for every line of the documents it was given, the exact number
of documents that hold it and the largest id among them.  Beside this table
stands a cuckoo filter in shards, which holds the lines that are over the limit.
Unlike a Bloom filter it can forget: once documents are deleted and a line is no
longer repeated, its fingerprint is taken out and the line comes back.

Texts are cleaned by asking the filter first.  Only the few lines that it may
hold are shuffled, to be looked up in the exact table, so its errors cost a
lookup and change no result.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import reduce
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.words import bound_batches
from emporium.session import matching_paths

#: A line goes if it has so many code points and so many documents hold it.
MIN_LENGTH, MIN_DOCUMENTS = 20, 3
SHARDS = 256
#: A shard's filter is one or more tables of so many buckets of four 16-bit fingerprints.
BUCKETS, SLOTS, KICKS = 1 << 10, 4, 200
#: Larger filters are not sent to every task; all lines are then looked up in the exact table.
BROADCAST_BYTES = 128 << 20
WHITE = b" \t\n\v\f\r"


def line_key(line: bytes) -> bytes | None:
    """What equal lines have in common: a digest without outer white space and case of A-Z; None if too short."""
    line = line.strip(WHITE)
    if len(line) < MIN_LENGTH or len(line) < 4 * MIN_LENGTH and len(line.decode(errors="replace")) < MIN_LENGTH:
        return None
    return md5(line.lower()).digest()


def _texts(column: pa.Array) -> Iterator[bytes]:
    return (value.as_buffer().to_pybytes() if value.is_valid else b"" for value in column.cast(pa.large_binary()))


class CuckooFilter:
    """A set of keys that can be added and removed, kept as short fingerprints.

    A fingerprint may stand in one of two buckets, and moves to its other one to
    make room.  When a table is full, another of the same shape follows it.
    """

    def __init__(self, data: bytes = b""):
        self.slots = array("H", data)

    @staticmethod
    def places(key: bytes) -> tuple[int, int]:
        return int.from_bytes(key[:2], "little") or 1, int.from_bytes(key[2:6], "little") % BUCKETS

    @staticmethod
    def other(bucket: int, fingerprint: int) -> int:
        return bucket ^ fingerprint * 0x9E37 % BUCKETS

    def _find(self, key: bytes) -> int | None:
        mark, bucket = self.places(key)
        for table in range(0, len(self.slots), BUCKETS * SLOTS):
            for b in (bucket, self.other(bucket, mark)):
                for at in range(table + b * SLOTS, table + (b + 1) * SLOTS):
                    if self.slots[at] == mark:
                        return at
        return None

    def __contains__(self, key: bytes) -> bool:
        return self._find(key) is not None

    def add(self, key: bytes) -> None:
        mark, bucket = self.places(key)
        table = max(0, len(self.slots) - BUCKETS * SLOTS)
        for kick in range(KICKS if self.slots else 0):
            for b in (bucket, self.other(bucket, mark)):
                for at in range(table + b * SLOTS, table + (b + 1) * SLOTS):
                    if not self.slots[at]:
                        self.slots[at] = mark
                        return
            at = table + self.other(bucket, mark) * SLOTS + kick % SLOTS
            bucket = self.other(bucket, mark)
            self.slots[at], mark = mark, self.slots[at]
        fresh = len(self.slots)
        self.slots.frombytes(bytes(BUCKETS * SLOTS * self.slots.itemsize))
        self.slots[fresh + bucket * SLOTS] = mark

    def remove(self, key: bytes) -> None:
        """Take out a key that was added before."""
        if (at := self._find(key)) is not None:
            self.slots[at] = 0


def _shard(key: Column) -> Column:
    return F.conv(F.hex(F.substring(key, 15, 2)), 16, 10).cast("int") % SHARDS


def _updated(table: pa.Table) -> pa.Table:
    """One shard's filter, from the stored one and the keys that enter or leave."""
    stored = [x for x in table.column("slots").to_pylist() if x is not None]
    known = CuckooFilter(b"".join(stored))
    for key, enters in sorted((k, e) for k, e in zip(table.column("key").to_pylist(), table.column("enters").to_pylist()) if k is not None):
        (known.add if enters else known.remove)(key)
    return table.slice(0, 1).select(["shard"]).append_column("slots", pa.array([known.slots.tobytes()], pa.binary()))


class Probe:
    """All shards' filters at once, for many keys at a time."""

    def __init__(self, shards: dict[int, bytes]):
        self.tables = np.zeros(SHARDS, np.int64)
        for shard, data in shards.items():
            self.tables[shard] = len(data) // (2 * BUCKETS * SLOTS)
        self.first = np.cumsum(self.tables) - self.tables
        self.buckets = np.frombuffer(b"".join(shards[s] for s in sorted(shards)), np.uint16).reshape(-1, SLOTS)

    def __call__(self, keys: list[bytes]) -> np.ndarray:
        raw = np.frombuffer(b"".join(keys), np.uint8).reshape(-1, 16)
        mark = np.maximum(raw[:, :2].copy().view("<u2")[:, 0].astype(np.int64), 1)
        bucket = raw[:, 2:6].copy().view("<u4")[:, 0].astype(np.int64) % BUCKETS
        shard = (raw[:, 14].astype(np.int64) * 256 + raw[:, 15]) % SHARDS
        found = np.zeros(len(keys), bool)
        for k in range(int(self.tables.max(initial=0))):
            some = np.flatnonzero(self.tables[shard] > k)
            table = (self.first[shard[some]] + k) * BUCKETS
            for b in (bucket[some], bucket[some] ^ mark[some] * 0x9E37 % BUCKETS):
                found[some] |= (self.buckets[table + b] == mark[some, None]).any(axis=1)
        return found


def _keyed(probe: Probe | None = None):
    """The distinct line keys of each document, or only those that the filters may hold."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [list({k for line in text.split(b"\n") if (k := line_key(line))}) for text in _texts(batch.column("text"))]
            if probe:
                maybe = iter(probe([k for some in lists for k in some]).tolist())
                lists = [[k for k in some if next(maybe)] for some in lists]
            yield pa.record_batch([batch.column("id"), pa.array(lists, pa.list_(pa.binary()))], ["id", "keys"])

    return keys


def _rebuilt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, dropped, texts = [], [], []
        for text, gone in zip(_texts(batch.column("text")), batch.column("gone")):
            lines, gone = text.split(b"\n"), set(gone.as_py() or ())
            kept = [line for line in lines if line_key(line) not in gone] if gone else lines
            counts.append(len(lines))
            dropped.append(len(lines) - len(kept))
            texts.append(b"\n".join(kept))
        columns = [batch.column("id"), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())]
        yield pa.record_batch(columns, ["id", "n_lines", "n_dropped", "text"])


class LineIndex:
    """The lines of a corpus that grows and shrinks, kept in a folder that all machines share.

    Every change writes a new version of the counts and filters beside the old
    one.  A version counts only once it is complete, so after a failed change
    the index is as it was before, and the change can be repeated.
    """

    def __init__(self, spark: SparkSession, folder: str, min_documents: int = MIN_DOCUMENTS):
        self.spark, self.folder, self.min_documents = spark, folder, min_documents
        bound_batches(spark)

    def _versions(self, table: str) -> list[int]:
        found = (re.search(rf"/{table}-(\d+)/_SUCCESS$", p) for p in matching_paths(self.spark, f"{self.folder}/{table}-*/_SUCCESS"))
        return sorted(int(m[1]) for m in found if m)

    def _next(self) -> int:
        """A number that no change has used, not even one that failed."""
        used = (re.search(r"-(\d+)$", p) for p in matching_paths(self.spark, f"{self.folder}/*-*"))
        return max((int(m[1]) for m in used if m), default=0) + 1

    def _read(self, table: str, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}-{version}")

    def _write(self, df: DataFrame, table: str, version: int) -> DataFrame:
        df.write.parquet(f"{self.folder}/{table}-{version}")
        return self._read(table, version)

    @property
    def version(self) -> int:
        """Of the last complete change; 0 for an empty index."""
        return max(self._versions("filters"), default=0)

    def references(self) -> DataFrame | None:
        """``id`` and line ``keys`` of the indexed documents."""
        done = set(self._versions("filters"))
        base = max(done & set(self._versions("remaining")), default=0)
        parts = [self._read("remaining", base)] if base else []
        parts += [self._read("added", v) for v in self._versions("added") if v in done and v > base]
        return reduce(DataFrame.unionByName, parts) if parts else None

    def counts(self) -> DataFrame:
        """``key``, ``n_docs`` and ``last_id`` of every line."""
        return self._read("counts", self.version).where("n_docs > 0").select("key", "n_docs", "last_id")

    def _counted(self, references: DataFrame) -> DataFrame:
        places = references.select("id", F.explode("keys").alias("key")).distinct()
        return places.groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"), F.max("id").alias("last_id"))

    def _finish(self, counts: DataFrame, version: int) -> None:
        """Store new counts (with ``before``, the old number of documents) and the filters that follow from them."""
        repeated, was = F.col("n_docs") >= self.min_documents, F.col("before") >= self.min_documents
        changed = self._write(counts, "counts", version).where(repeated != was)
        rows = changed.select(_shard(F.col("key")).alias("shard"), "key", repeated.alias("enters"), F.lit(None).cast("binary").alias("slots"))
        if self.version:
            stored = self._read("filters", self.version).select("shard", F.lit(None).cast("binary").alias("key"), F.lit(None).cast("boolean").alias("enters"), "slots")
            rows = rows.unionByName(stored)
        self._write(rows.groupBy("shard").applyInArrow(_updated, "shard int, slots binary"), "filters", version)

    def insert(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Count the lines of ``docs``.

        Documents whose id the index has are passed over, so repeating an insert
        changes nothing.  Rows that repeat an id are one document; rows with a
        null id are none.
        """
        known, version = self.references(), self._next()
        plain = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
        if known is not None:
            plain = plain.join(known.select("id").distinct(), "id", "left_anti")
        counts = self._counted(self._write(plain.mapInArrow(_keyed(), "id long, keys array<binary>"), "added", version)).withColumn("before", F.lit(0).cast("long"))
        if self.version:
            both = counts.unionByName(self.counts().withColumn("before", F.col("n_docs")))
            counts = both.groupBy("key").agg(F.sum("n_docs").alias("n_docs"), F.max("last_id").alias("last_id"), F.sum("before").alias("before"))
        self._finish(counts, version)

    def delete(self, ids: DataFrame, id_col: str = "doc_id") -> None:
        """Forget documents; lines that are no longer repeated come back in all others."""
        known, version = self.references(), self._next()
        if known is None:
            return
        ids = ids.select(F.col(id_col).cast("long").alias("id")).distinct()
        stay = self._write(known.join(ids, "id", "left_anti"), "remaining", version)
        touched = known.join(ids, "id", "left_semi").select(F.explode("keys").alias("key")).distinct()
        left = self._counted(stay).join(touched, "key", "left_semi")
        old = self.counts()
        recounted = old.join(touched, "key", "left_semi").select("key", F.col("n_docs").alias("before")).join(left, "key", "left").withColumn("n_docs", F.coalesce("n_docs", F.lit(0)))
        others = old.join(touched, "key", "left_anti").withColumn("before", F.col("n_docs"))
        self._finish(others.unionByName(recounted), version)

    def _probe(self) -> Probe | None:
        filters = self._read("filters", self.version)
        size = filters.agg(F.sum(F.octet_length("slots"))).first()[0] or 0
        return Probe({r["shard"]: bytes(r["slots"]) for r in filters.toLocalIterator()}) if size <= BROADCAST_BYTES else None

    def clean(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Id, ``n_lines``, ``n_dropped`` and ``text`` of every row of ``docs``, without repeated lines.

        A line stays in the document with the largest id that holds it.  A null
        text is one empty line.  Rows with a null id keep all lines.
        """
        plain = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        if not self.version:
            gone = self.spark.createDataFrame([], "id long, gone array<binary>")
        else:
            shared = self.spark.sparkContext.broadcast(self._probe())
            maybe = plain.where("id is not null").mapInArrow(lambda batches: _keyed(shared.value)(batches), "id long, keys array<binary>")
            repeated = self.counts().where(F.col("n_docs") >= self.min_documents).select("key", "last_id")
            dropped = maybe.select("id", F.explode("keys").alias("key")).join(repeated, "key").where("id <> last_id")
            gone = dropped.groupBy("id").agg(F.collect_set("key").alias("gone"))
        out = plain.join(gone, "id", "left").mapInArrow(_rebuilt, "id long, n_lines long, n_dropped long, text string")
        return out.withColumnRenamed("id", id_col).withColumnRenamed("text", text_col)


def without_repeated_lines(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` cleaned by an index in ``folder``, to which they are added first."""
    index = LineIndex(docs.sparkSession, folder)
    index.insert(docs, id_col, text_col)
    return index.clean(docs, id_col, text_col)
