"""SentencePiece encoding by backtracking, and decoding.

The ids equal those of merging pairs from the best score down, without doing
the merges: an Aho-Corasick automaton gives the longest piece at each place,
and a piece may follow another if merging the two pieces' text yields just
these two.  Where none fits, the place is marked in a bit field as failed and
the piece before it gives way to its next shorter prefix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from emporium.llm.units import UnitEncoder

SPACE = "▁"
#: Pairs of pieces whose compatibility is remembered.
PAIRS = 2_000_000


class PieceEncoder:
    def __init__(self, path: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self.library = lib = SentencePieceProcessor(model_file=path)
        self.pieces = {lib.id_to_piece(i): i for i in range(len(lib)) if not (lib.is_control(i) or lib.is_byte(i) or lib.is_unknown(i) or lib.is_unused(i))}
        self.scores = {p: lib.get_score(i) for p, i in self.pieces.items()}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.whole: dict[str, bool] = {}
        self.shorter: dict[str, str] = {}
        self.fits: dict[tuple[str, str], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in self.pieces:
            self.automaton.add_word(piece, (len(piece) - 1, piece))
        self.automaton.make_automaton()
        self.joined = _neighbours(self.pieces)
        self.units = UnitEncoder(self.unit_starts, lambda units: [self.unit(u.replace(" ", SPACE)) for u in units])

    def unit_starts(self, raw: np.ndarray) -> np.ndarray:
        """Characters before which no piece goes on from the one before."""
        out = np.zeros(len(raw), bool)
        out[1:] = ~self.joined[raw[:-1], raw[1:]] & (raw[1:] & 0xC0 != 0x80)
        return out

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging, best score first, leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            score, at = max((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == -np.inf:
                break
            parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def reachable(self, piece: str) -> bool:
        """Whether merging ever gives this piece."""
        if (known := self.whole.get(piece)) is None:
            known = self.whole[piece] = self.merged(piece) == [piece]
        return known

    def prefix(self, piece: str) -> str:
        """The longest reachable piece that ``piece`` starts with, itself excluded; or none."""
        if (known := self.shorter.get(piece)) is None:
            known = self.shorter[piece] = next((p for k in range(len(piece) - 1, 0, -1) if (p := piece[:k]) in self.pieces and self.reachable(p)), "")
        return known

    def compatible(self, a: str, b: str) -> bool:
        if (known := self.fits.get((a, b))) is None:
            if len(self.fits) >= PAIRS:
                self.fits.clear()
            known = self.fits[a, b] = self.merged(a + b) == [a, b]
        return known

    def unit(self, text: str) -> list[int]:
        """The ids of a text that merges don't cross."""
        longest = [""] * len(text)
        for end, (back, piece) in self.automaton.iter(text):  # by end, so the longest from a place comes last
            longest[end - back] = piece
        if "" not in longest:
            return [self.pieces[p] for p in self.known(longest, 0, len(text))]
        ids: list[int] = []
        at = 0
        while at < len(text):
            if not longest[at]:  # an unknown character takes no part in merges
                ids += [self.bytes[b] for b in text[at].encode()]
                at += 1
                continue
            end = at
            while end < len(text) and longest[end]:
                end += 1
            ids += [self.pieces[p] for p in self.known(longest, at, end)]
            at = end
        return ids

    def known(self, longest: list[str], first: int, end: int) -> list[str]:
        """The pieces from ``first`` to ``end``, where every character is a piece."""
        path: list[str] = []
        failed, at, piece = 0, first, longest[first]
        if not self.reachable(piece):
            piece = self.prefix(piece)
        while at < end:
            after = at + len(piece)
            if piece and not failed >> (after - first) & 1 and (not path or self.compatible(path[-1], piece)):
                path.append(piece)
                at = after
                if at < end:
                    piece = longest[at] if self.reachable(longest[at]) else self.prefix(longest[at])
            elif piece and (less := self.prefix(piece)):
                piece = less
            else:
                failed |= 1 << (at - first)
                piece = path.pop()
                at -= len(piece)
                piece = self.prefix(piece)
        return path

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text of a column; a null is an empty text."""
        column = column.cast(pa.large_string()).fill_null("")
        begun = pc.if_else(pc.equal(pc.binary_length(column), 0), column, pc.binary_join_element_wise(pa.scalar("", pa.large_string()), column, pa.scalar(" ", pa.large_string())))
        return self.units(begun)

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.library.decode(ids, num_threads=1)


def _neighbours(pieces: Iterable[str]) -> np.ndarray:
    """Which bytes stand next to each other in some piece, where a space may be written in either way."""
    out = np.zeros((256, 256), bool)
    for piece in pieces:
        for form in (piece, piece.replace(SPACE, " ")):
            raw = np.frombuffer(form.encode(), np.uint8)
            out[raw[:-1], raw[1:]] = True
    mark = SPACE.encode()
    out[0x20, mark[0]] = out[mark[-1], 0x20] = True
    return out


@lru_cache(1)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder for each Python process."""
    return PieceEncoder(path)


def _encoded(batches: Iterator[pa.RecordBatch], path: str, end: bool) -> Iterator[pa.RecordBatch]:
    encoder = piece_encoder(path)
    tail = np.array([encoder.library.eos_id()] if end else [], np.uint32)
    for batch in batches:
        for i in range(0, len(batch), 500):
            some = batch.slice(i, 500)
            ids = [np.append(x, tail) for x in encoder.encode(some.column("text"))]
            flat = pa.array(np.concatenate(ids).astype(np.int32))
            edges = pa.array(np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int32))
            texts = encoder.decode([x.tolist() for x in ids])
            yield pa.record_batch([some.column("doc_id"), pa.ListArray.from_arrays(edges, flat), pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])


def encode_pieces(docs: DataFrame, model: str, end: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` (the text that the ids stand for) of every row.

    ``model`` is a SentencePiece BPE model file that every executor has;
    ``end`` adds its end id.  A null text is encoded as the empty one.  Ids
    may be null or repeated: each row is encoded on its own.
    """
    plain = docs.selectExpr(f"cast(`{id_col}` as long) as doc_id", f"`{text_col}` as text")
    return plain.mapInArrow(lambda batches: _encoded(batches, model, end), "doc_id long, ids array<int>, decoded string")
