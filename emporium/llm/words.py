"""Hashes of words and word windows, computed over whole Arrow columns.

Texts are cut at ASCII white space.  The hashing works on the column's byte
buffer with array operations, half a megabyte at a time, so the cost per text
is small and memory stays bounded however many rows a batch holds (one text
is never split, so a slice is at least as large as its longest text).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

SLICE_BYTES = 512 << 10
#: Text that Spark hands to Python at once.
BATCH_BYTES = 16 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_PUNCTUATION = _SPACE.copy()
_PUNCTUATION[[b for b in range(0x80) if not chr(b).isalnum()]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32
_random = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)


def bound_batches(spark: SparkSession) -> None:
    """Let Arrow batches end by size and not only by rows, for the rest of the session.

    Else the memory of a Python worker would grow with the length of the texts.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


class Words(NamedTuple):
    """The words of ``len(first) - 1`` texts: text i has words first[i] to first[i + 1]."""

    row: int  # the first text's place in the batch
    first: np.ndarray
    hashes: np.ndarray
    start: np.ndarray  # byte offsets into data
    end: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any bits of the result serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and n + 1 offsets into them; a null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` bytes."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = min(n, max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1))
        yield i, j
        i = j


def words(column: pa.Array, fold_case: bool = False, punctuation: bool = False) -> Iterator[Words]:
    """The words of every text; ``fold_case`` treats A-Z as a-z, ``punctuation`` all ASCII signs as white space."""
    data, offsets = text_bytes(column)
    up = down = np.zeros(0, np.uint64)
    for i, j in slices(offsets):
        raw, at = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        if len(up) < len(raw) + 1:
            up, down = powers(_BASE, len(raw) + 1), powers(_INVERSE, len(raw) + 1)
        word = ~(_PUNCTUATION if punctuation else _SPACE)[raw]
        breaks = np.zeros(len(raw) + 1, bool)  # a text starts here, or all end
        breaks[at] = True
        begins, ends = word.copy(), word.copy()
        begins[1:] &= ~word[:-1] | breaks[1:-1]
        ends[:-1] &= ~word[1:] | breaks[1:-1]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        total = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[_FOLD[raw] if fold_case else raw] * up[: len(raw)], out=total[1:])
        yield Words(i, np.searchsorted(start, at), mix((total[end] - total[start]) * down[start]), start, end, raw)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; position i holds that of words i to i + size - 1.

    The result is as long as the input; runs that go past the end count the
    missing words as nothing.
    """
    out = np.zeros(len(hashes), np.uint64)
    for k, power in enumerate(powers(_WORD_BASE, min(size, len(hashes)))):
        out[: len(out) - k] += hashes[k:] * power
    return mix(out)


def owners(first: np.ndarray) -> np.ndarray:
    """For each word, the text that it belongs to."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))
