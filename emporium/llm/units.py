"""Encoding each distinct piece of text once.

Corpora repeat their words, and a tokenizer never joins text across certain
places.  Cutting there and encoding each distinct unit once gives the same ids
as encoding whole texts, at a fraction of the cost.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from emporium.llm.words import slices, text_bytes

SLICE_BYTES = 8 << 20


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... for each range, one after another."""
    before = np.cumsum(length) - length
    return np.arange(int(length.sum())) + np.repeat(start - before, length)


class UnitEncoder:
    """Ids of texts by way of their units.

    ``cuts`` marks the bytes at which a unit starts; ``encode`` gives the ids
    of each of many units, and ``fold`` may make alike, in place, bytes that the
    ids don't depend on.  Units are remembered up to ``limit`` of them, then
    all are forgotten, so that memory stays bounded.  A process that outlives
    its task gives most of that back by ``keep_recurring``.
    """

    def __init__(self, cuts: Callable[[np.ndarray], np.ndarray], encode: Callable[[list[str]], Sequence[Sequence[int]]], fold: Callable[[np.ndarray], np.ndarray] = lambda raw: raw, limit: int = 1_000_000):
        self.cuts, self.encode, self.fold, self.limit = cuts, encode, fold, limit
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])
        self.recurs = bytearray()

    def keep_recurring(self) -> None:
        """Forget the units that were met in one slice only; in most corpora that is nearly all."""
        kept = [(unit, self.ids[self.ends[k] : self.ends[k + 1]]) for unit, k in self.known.items() if self.recurs[k]]
        self.forget()
        for unit, ids in kept:
            self.add(unit, ids)

    def add(self, unit: str, ids: Sequence[int]) -> None:
        self.known[unit] = len(self.known)
        self.ids.extend(ids)
        self.ends.append(len(self.ids))
        self.recurs.append(False)

    def codes(self, units: list[str]) -> np.ndarray:
        if len(self.known) > self.limit:
            self.forget()
        new, before = [u for u in units if u not in self.known], len(self.known)
        for unit, ids in zip(new, self.encode(new) if new else []):
            self.add(unit, ids)
        found = np.fromiter(map(self.known.__getitem__, units), np.int64, len(units))
        np.frombuffer(self.recurs, np.uint8)[found[found < before]] = True
        return found

    def __call__(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids (unsigned 32-bit) of each text; a null is an empty text."""
        data, offsets = text_bytes(column)
        for i, j in slices(offsets, SLICE_BYTES):
            raw, at = self.fold(data[offsets[i] : offsets[j]]), offsets[i : j + 1] - offsets[i]
            starts = self.cuts(raw)
            starts[at[:-1][np.diff(at) > 0]] = True
            begin = np.flatnonzero(starts)
            bounds = np.append(begin, len(raw)).astype(np.int64)
            units = pa.LargeStringArray.from_buffers(len(begin), pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(raw))).dictionary_encode()
            codes = self.codes(units.dictionary.to_pylist())[units.indices.to_numpy()]
            ends = np.array(self.ends)
            length = ends[codes + 1] - ends[codes]
            ids = np.array(self.ids, np.uint32)[ranges(ends[codes], length)]
            edges = np.append(0, np.cumsum(length))[np.searchsorted(begin, at)]
            for a, b in zip(edges[:-1], edges[1:]):
                yield ids[a:b]
