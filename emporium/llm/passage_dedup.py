"""Removal of word passages that an earlier document already has.

A passage is a window of 13 words.  Keeping every window of a corpus in a
shuffle would cost several times its size, so two passes are made.

1. Each task counts its windows in a count-min sketch, and the sketches are
   merged.  Windows are counted by the smallest of their five-word hashes,
   which neighbouring windows mostly share; equal windows have equal ones.
   Hence a count can be too high, but never too low.
2. Only windows with an estimated count over one are grouped exactly, to find
   the first document of each.

The sketch has a fixed size, and one bit per counter is broadcast, 32 MB in all.  On a
corpus with many more windows than counters it lets more windows pass, which
costs shuffle volume but changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.words import bound_batches, owners, windows, words

WINDOW = 13
KEY_WORDS = 5
#: The sketch has ROWS rows of 2 ** COUNTER_BITS counters, in slices of 2 ** 16; broadcast, each takes a bit.
ROWS, COUNTER_BITS = 2, 27
#: Counts that a task holds before it hands them on.
HELD = 8_000_000


def window_keys(hashes: np.ndarray) -> np.ndarray:
    """For the window at each word, the counter of each row that counts it."""
    grams = windows(hashes, KEY_WORDS)
    least = grams.copy()
    for k in range(1, WINDOW - KEY_WORDS + 1):
        np.minimum(least[:-k], grams[k:], out=least[:-k])
    low = np.uint64((1 << COUNTER_BITS) - 1)
    return np.array([(least >> np.uint64(row * COUNTER_BITS) & low) + np.uint64(row << COUNTER_BITS) for row in range(ROWS)]).astype(np.uint32)


def complete(first: np.ndarray) -> np.ndarray:
    """Whether a whole window starts at each word, by the words' bounds per text."""
    return np.arange(first[-1]) + WINDOW <= np.repeat(first[1:], np.diff(first))


def _at_most_two(sorted_values: np.ndarray) -> np.ndarray:
    keep = np.ones(len(sorted_values), bool)
    keep[2:] = sorted_values[2:] != sorted_values[:-2]
    return sorted_values[keep]


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counters of one task by slice: the low 16 bits of each counted one, twice if it counted more than one window."""
    task, held, size = TaskContext.get().partitionId(), [], 0

    def counted() -> pa.RecordBatch:
        values = _at_most_two(np.sort(np.concatenate(held)))
        parts, starts = np.unique(values >> np.uint32(16), return_index=True)
        low = (values & np.uint32(0xFFFF)).astype(np.uint16)
        edges = np.append(starts, len(low))
        data = [low[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])]
        return pa.record_batch([pa.array(parts.astype(np.int32)), pa.array([task // 64] * len(parts), pa.int32()), pa.array(data, pa.binary())], ["slice", "part", "counters"])

    for batch in batches:
        for some in words(batch.column("text")):
            keys = window_keys(some.hashes)
            fresh = np.ones(keys.shape[1], bool)
            text = owners(some.first)
            fresh[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0) | (text[1:] != text[:-1])  # neighbours count once
            held.append(keys[:, fresh & complete(some.first)].ravel())
            size += len(held[-1])
            if size >= HELD:
                yield counted()
                held, size = [], 0
    if size:
        yield counted()


def _merged(table: pa.Table) -> np.ndarray:
    return _at_most_two(np.sort(np.concatenate([np.frombuffer(b, np.uint16) for b in table.column("counters").to_pylist()])))


def _merge(table: pa.Table) -> pa.Table:
    return table.slice(0, 1).select(["slice", "part"]).append_column("counters", pa.array([_merged(table).tobytes()], pa.binary()))


def _repeated_bits(table: pa.Table) -> pa.Table:
    twice = np.bincount(_merged(table), minlength=1 << 16) > 1
    return table.slice(0, 1).select(["slice"]).append_column("bits", pa.array([np.packbits(twice, bitorder="little").tobytes()], pa.binary()))


def repeated_counters(docs: DataFrame) -> bytes:
    """A bit for each counter: whether it counted more than one window of ``docs`` (text)."""
    schema = "slice int, part int, counters binary"
    local = docs.select("text").mapInArrow(_sketched, schema).groupBy("slice", "part").applyInArrow(_merge, schema)
    bits = np.zeros((ROWS << COUNTER_BITS - 16, 1 << 13), np.uint8)
    for row in local.groupBy("slice").applyInArrow(_repeated_bits, "slice int, bits binary").toLocalIterator():
        bits[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.tobytes()


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``id``, ``mark`` and ``at``: the windows (by their first word) of ``docs`` (id, mark, text) that a document with a smaller id has too."""
    known = docs.sparkSession.sparkContext.broadcast(repeated_counters(docs))

    def maybe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(known.value, np.uint8)
        for batch in batches:
            ids, marks = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("id", "mark"))
            for some in words(batch.column("text")):
                if not len(some.hashes):
                    continue
                keys = window_keys(some.hashes)
                repeated = (bits[keys >> np.uint32(3)] >> (keys & np.uint32(7)).astype(np.uint8) & 1).all(axis=0)
                at = np.flatnonzero(repeated & complete(some.first))
                text = owners(some.first)[at]
                columns = [windows(some.hashes, WINDOW)[at].view(np.int64), ids[some.row + text], (marks[some.row + text] << 32) + at - some.first[text]]
                yield pa.record_batch([pa.array(c) for c in columns], ["window", "id", "place"])

    found = docs.where("id is not null").mapInArrow(maybe, "window long, id long, place long")
    first = found.groupBy("window").agg(F.min("id").alias("first_id"))
    return found.join(first, "window").where("id > first_id").selectExpr("id", "cast(shiftright(place, 32) as int) mark", "cast(place & 4294967295 as int) at")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("at")
        for some in words(batch.column("text")):
            n = len(some.first) - 1
            covered = np.zeros(len(some.hashes) + 1, np.int64)
            for i in range(n):
                if (windows_at := lists[some.row + i]).is_valid:
                    at = some.first[i] + windows_at.values.to_numpy()
                    np.add.at(covered, at, 1)
                    np.add.at(covered, np.minimum(at + WINDOW, some.first[i + 1]), -1)
            kept = np.cumsum(covered[:-1]) == 0
            yield _kept_text(batch.slice(some.row, n), some, kept)


def _kept_text(batch: pa.RecordBatch, some, kept: np.ndarray) -> pa.RecordBatch:
    """The kept words of each text, joined by one space."""
    inside = np.zeros(len(some.data) + 1, np.int8)
    inside[some.start[kept]] = 1
    inside[some.end[kept]] -= 1
    chosen = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    at = np.flatnonzero(kept)
    text = owners(some.first)[at]
    later = np.append(False, text[1:] == text[:-1])[: len(at)]  # a space stands before all but a text's first kept word
    data = some.data.copy()
    data[some.start[at[later]] - 1] = 0x20
    chosen[some.start[at[later]] - 1] = True
    counts = np.append(0, np.cumsum(kept))
    n_words, n_kept = np.diff(some.first), np.diff(counts[some.first])
    sizes = np.append(0, np.cumsum(chosen))
    bounds = np.append(some.start, len(data))[some.first]  # a text's kept bytes lie from its first word on
    texts = pa.LargeStringArray.from_buffers(len(n_words), pa.py_buffer(sizes[bounds].astype(np.int64)), pa.py_buffer(data[chosen]))
    return pa.record_batch([batch.column("id"), pa.array(n_words.astype(np.int64)), pa.array((n_words - n_kept).astype(np.int64)), texts.cast(pa.string())], ["id", "n_words", "n_removed", "text"])


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id, ``n_words``, ``n_removed`` and ``text`` of the words that stay, joined by one space.

    A word goes if a window that covers it also starts in a document with a
    smaller id.  Windows are judged on the input, not on what is left.  A null
    text has no words.  Rows with a null id keep all words and take none from
    others.  Rows that repeat an id are one document to others, but each
    loses only what its own text repeats.
    """
    bound_batches(docs.sparkSession)
    plain = docs.select(F.col(id_col).cast("long").alias("id"), F.hash(text_col).alias("mark"), F.col(text_col).alias("text"))
    places = repeated_windows(plain).groupBy("id", "mark").agg(F.collect_set("at").alias("at"))
    cut = plain.join(places, ["id", "mark"], "left").select("id", "text", "at").mapInArrow(_cut, "id long, n_words long, n_removed long, text string")
    return cut.withColumnRenamed("id", id_col).withColumnRenamed("text", text_col)
