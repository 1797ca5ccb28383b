"""Packing tokenized documents into training sequences of one length.

A document's full windows become sequences of their own; what is left of it
is placed online by the sum-of-squares rule: of all fill levels that have
room, it goes on the one that minimises the sum of the squared counts of
partially filled windows per level.  That keeps windows of every level at
hand, so later documents find a place that they fill.  A window on the top
level is done; the few tokens that it lacks are cut from the emptiest open one.
Each task packs the documents that it reads, and at its end fills up its open
windows in the same way, so at most one sequence a task is not full.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from emporium.llm.units import UnitEncoder
from emporium.llm.words import bound_batches

LENGTH = 2048
END_ID = 1
#: Fill levels of a window.  More of them leave fewer tokens to top up, but more windows open.
LEVELS = 32
BATCH = 2000
SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

_BYTES = [chr(b) for b in range(0x80)]
LETTER, DIGIT, SIGN, SPACE = 1, 2, 3, 4
#: Kinds of bytes.  Apostrophes, which may begin a word, and the signs of special tokens have none, nor have non-ASCII letters.
_KIND = np.zeros(256, np.uint8)
_KIND[:0x80] = [0 if c in "'<|>" else LETTER if c.isalpha() else DIGIT if c.isdigit() else SPACE if c in " \t\n\v\f\r" else SIGN if c.isprintable() else 0 for c in _BYTES]


def _word_starts(raw: np.ndarray) -> np.ndarray:
    """The tokenizer drops white space, parts letters from signs, and takes digits singly."""
    kind, out = _KIND[raw], np.zeros(len(raw), bool)
    before, here = kind[:-1].copy(), kind[1:]
    before[1:][(raw[:-2] == 0xC3) & (raw[1:-1] | 0x20 != 0xB7)] = LETTER  # accented letters; not the signs for times and divided by
    out[1:] = (before > 0) & (here > 0) & (before != SPACE) & ((before != here) | (here == DIGIT))
    return out


def _lower_case(raw: np.ndarray) -> np.ndarray:
    """The tokenizer ignores case, but for special tokens, which need their own."""
    return raw if b"<|" in raw.tobytes() else np.where((raw >= ord("A")) & (raw <= ord("Z")), raw + np.uint8(32), raw)


@lru_cache(1)
def word_tokenizer(path: str) -> UnitEncoder:
    """Ids by a tokenizer file whose words are split at white space; kept by the Python process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    mark = special[-1]
    mark_id = tokenizer.token_to_id(mark)

    def encode(units: list[str]) -> list[np.ndarray]:
        """All units at once, parted by a special token; those that hold one themselves singly."""
        odd = {i for i, u in enumerate(units) if "<" in u and any(s in u for s in special)}
        out: list = []
        for i in range(0, len(units), 20_000):
            some = units[i : i + 20_000]
            joined = mark.join("" if i + k in odd else u for k, u in enumerate(some))
            ids = np.array(tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
            at = np.flatnonzero(ids == mark_id)
            out += [ids[a:b].tolist() for a, b in zip(np.append(0, at + 1), np.append(at, len(ids)))]
        for i in odd:
            out[i] = tokenizer.encode(units[i], add_special_tokens=False).ids
        return out

    return UnitEncoder(_word_starts, encode, _lower_case)


class Packer:
    """Open windows by fill level.

    A piece is (document, start, ids, document's tokens).  ``put`` and
    ``close`` give the windows that are done, as lists of pieces.
    """

    def __init__(self, length: int = LENGTH):
        self.length, self.grain = length, -(-length // LEVELS)
        self.top = -(-length // self.grain)
        self.counts = np.zeros(self.top + 1, np.int64)  # of open windows, by fill level
        self.windows: list[list[list]] = [[] for _ in self.counts]

    def level(self, tokens: int) -> int:
        """Rounded up, so that a window has the room that its level says."""
        return -(-tokens // self.grain)

    def put(self, piece: tuple) -> list | None:
        """Place ``piece``, which is shorter than a window; the window that it fills, if it fills one."""
        size = self.level(len(piece[2]))
        last = self.top - size
        cost = 2 * (self.counts[size:] - self.counts[: last + 1]) + 2
        cost[last] = 1 - 2 * self.counts[last]  # full windows don't count
        cost[self.counts[: last + 1] == 0] = np.iinfo(np.int64).max
        cost[0] = 2 * self.counts[size] + 1 if last else 0  # a new window
        at = int(np.argmin(cost))
        window = [piece] if at == 0 else [*self.take(at), piece]
        if at + size < self.top:
            self.add(window, at + size)
            return None
        room = self.length - fill(window)
        while room and (least := int(np.argmax(self.counts > 0))):  # top up from the emptiest
            giver = self.take(least)
            room -= move(giver, window, room)
            if giver:
                self.add(giver, self.level(fill(giver)))
        return window

    def take(self, level: int) -> list:
        self.counts[level] -= 1
        return self.windows[level].pop()

    def add(self, window: list, level: int) -> None:
        self.counts[level] += 1
        self.windows[level].append(window)

    def close(self) -> Iterator[list]:
        """All open windows, the fullest topped up from the emptiest."""
        left = [w for level in reversed(self.windows) for w in level]
        while left:
            window = left.pop(0)
            while left and (room := self.length - fill(window)):
                move(left[-1], window, room)
                if not left[-1]:
                    left.pop()
            yield window


def fill(window: list) -> int:
    return sum(len(piece[2]) for piece in window)


def move(giver: list, taker: list, room: int) -> int:
    """Move the end of the giver's last piece, up to ``room`` tokens; how many were moved."""
    doc, start, ids, total = giver.pop()
    keep = max(0, len(ids) - room)
    if keep:
        giver.append((doc, start, ids[:keep], total))
    taker.append((doc, start + keep, ids[keep:], total))
    return len(ids) - keep


def packed(batches: Iterator[pa.RecordBatch], path: str, length: int, end_id: int) -> Iterator[pa.RecordBatch]:
    tokenize, packer = word_tokenizer(path), Packer(length)
    number = TaskContext.get().partitionId() << 33
    rows: list[tuple] = []

    def done(window: list) -> None:
        nonlocal number
        offset = 0
        for doc, start, ids, total in window:
            rows.append((doc, start, len(ids), ids.tobytes(), total, number, offset))
            offset += len(ids)
        number += 1

    def table() -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
        rows.clear()
        return pa.record_batch(columns, ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    for batch in batches:
        for doc, ids in zip(batch.column("doc_id").to_pylist(), tokenize(batch.column("text"))):
            ids = np.append(ids, np.uint32(end_id)).astype("<u4")
            full = len(ids) - len(ids) % length
            for start in range(0, full, length):
                done([(doc, start, ids[start : start + length], len(ids))])
            if full < len(ids):
                rest = ids[full:].copy()
                if window := packer.put((doc, full, rest, len(ids))):
                    done(window)
            if len(rows) >= BATCH:
                yield table()
    tokenize.keep_recurring()  # the process may go on with tasks that need the memory
    for window in packer.close():
        done(window)
        if len(rows) >= BATCH:
            yield table()
    if rows:
        yield table()


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of all documents with their place in a sequence of up to ``length`` tokens.

    Columns: ``doc_id``, ``start`` (the document's tokens before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit values), ``doc_tokens``,
    ``sequence_id``, ``offset``.  ``tokenizer`` is a file that every executor
    has.  Each document ends with ``end_id``; a null or empty text is just
    that id.  Rows that repeat an id are packed as documents of their own, and
    null ids stay null.  An empty table gives no pieces.
    """
    bound_batches(docs.sparkSession)
    plain = docs.selectExpr(f"cast(`{id_col}` as long) as doc_id", f"`{text_col}` as text")
    return plain.mapInArrow(lambda batches: packed(batches, tokenizer, length, end_id), SCHEMA)
