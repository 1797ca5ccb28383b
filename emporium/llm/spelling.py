"""Groups of spelling variants: each word is led to the common word that it is one letter from.

The vocabulary is an acceptor, a network of letters in which every path spells a
word, made as small as possible by merging places from which the same endings
follow.  Composed with a transducer that makes one edit, and with the acceptor
again, it accepts just the pairs of words that differ by one letter.  The product
is never built: pairs are enumerated while both sides are walked in step.

The work is cut by initial states.  Words are cut into a few segments, at least
two.  An edit lies in one of them, so both words agree in what stands before and
after it.  Words that agree there share a state, from which only the segment is
left to be walked.  Such parts are small whatever the size of the vocabulary, and
every pair is found in exactly one of them.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.session import scratch_path

LETTERS = "[A-Za-zÀ-ÿ]+"
#: Words that are shorter or rarer are left out.
MIN_LENGTH, MIN_COUNT = 5, 3
#: A word is a variant of another that occurs at least so many times as often.
RATIO = 2
#: A segment has about so many letters, unless a word would have too many segments.
SEGMENT, MOST_SEGMENTS = 8, 64
#: Segments that a task compares in one go.
TASK_SEGMENTS = 40_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Acceptor:
    """The smallest network that spells given strings; states are numbers, and each accepts other endings."""

    def __init__(self):
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        self.known: dict[tuple, int] = {}
        self.shared: dict[tuple[int, int], list[str]] = {}

    def add(self, strings: list[str]) -> int:
        """The state from which exactly ``strings`` (sorted, distinct) are spelled."""
        final = bool(strings) and not strings[0]
        arcs, start = {}, int(final)
        while start < len(strings):
            letter, end = strings[start][0], start + 1
            while end < len(strings) and strings[end][0] == letter:
                end += 1
            arcs[letter] = self.add([s[1:] for s in strings[start:end]])
            start = end
        key = (final, *arcs.items())
        if key not in self.known:
            self.known[key] = len(self.arcs)
            self.arcs.append(arcs)
            self.final.append(final)
        return self.known[key]

    def common(self, a: int, b: int) -> list[str]:
        """The strings that both states accept."""
        if a > b:
            a, b = b, a
        if (a, b) not in self.shared:
            ours, theirs = self.arcs[a], self.arcs[b]
            out = [""] if self.final[a] and self.final[b] else []
            for letter in ours.keys() & theirs.keys():
                out += [letter + rest for rest in self.common(ours[letter], theirs[letter])]
            self.shared[a, b] = out
        return self.shared[a, b]

    def replaced(self, state: int, before: str = "") -> Iterator[tuple[str, str]]:
        """Pairs of strings from ``state`` that differ by one replaced letter."""
        arcs = list(self.arcs[state].items())
        for k, (letter, after) in enumerate(arcs):
            yield from self.replaced(after, before + letter)
            for other, instead in arcs[:k]:
                for rest in self.common(after, instead):
                    yield before + letter + rest, before + other + rest

    def deleted(self, long: int, short: int, before: str = "") -> Iterator[tuple[str, str]]:
        """Pairs of a string from ``long`` and one from ``short`` that lacks one letter; of equal letters, the first is left out."""
        for letter, after in self.arcs[long].items():
            if before[-1:] != letter:
                for rest in self.common(after, short):
                    yield before + letter + rest, before + rest
            if letter in self.arcs[short]:
                yield from self.deleted(after, self.arcs[short][letter], before + letter)


def near_pairs(parts: dict[tuple[int, str, str], tuple[list[str], list[str]]]) -> Iterator[tuple[str, str]]:
    """Pairs of words that differ by one letter.

    ``parts`` has the segments of words by the longer word's length and what
    stands before and after: first those of words of that length, then those of
    words one letter shorter.
    """
    acceptor = Acceptor()
    for (_, before, after), (long, short) in parts.items():
        if len(long) + len(short) < 2 or not long:
            continue
        state = acceptor.add(sorted(long))
        for a, b in acceptor.replaced(state):
            yield before + a + after, before + b + after
        if short:
            # The letter before the segment tells whether the same pair turns up one segment earlier.
            for a, b in acceptor.deleted(state, acceptor.add(sorted(short)), before[-1:]):
                yield before[:-1] + a + after, before[:-1] + b + after


def _nearest(table: pa.Table) -> pa.Table:
    """For the words of one task, how many near words these parts hold, and the best of them."""
    counts, parts = {}, defaultdict(lambda: ([], []))
    columns = [table.column(c).to_pylist() for c in ("word", "n", "length", "start", "stop")]
    for word, n, length, start, stop in zip(*columns):
        counts[word] = n
        parts[length, word[:start], word[stop:]][len(word) < length].append(word[start:stop])
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 2 * max(map(len, counts)) + 1000))
    near: dict[str, int] = defaultdict(int)
    best: dict[str, tuple[int, str]] = {}
    for pair in near_pairs(parts):
        for word, other in (pair, pair[::-1]):
            near[word] += 1
            best[word] = min(best.get(word, (0, "")), (-counts[other], other))
    forms = [best[word] for word in near]
    return pa.table({"word": pa.array(near, pa.string()), "n_near": pa.array(near.values(), pa.int64()), "form": pa.array([f for _, f in forms], pa.string()), "form_n": pa.array([-n for n, _ in forms], pa.int64())})


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def vocabulary(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and its number of occurrences ``n``, for words long and frequent enough; case of A-Z plays no part."""
    runs = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(LETTERS), F.lit(0))).alias("word"))
    words = runs.where(F.length("word") >= MIN_LENGTH).select(F.translate("word", UPPER, LOWER).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_COUNT)


def near_words(words: DataFrame) -> DataFrame:
    """``n_near`` and the most frequent near word (``form``, ``form_n``) of each of ``words`` (word, n) that has any."""
    own = F.length("word")
    placed = words.withColumn("length", F.explode(F.array(own, own + 1)))
    segments = F.least(F.lit(MOST_SEGMENTS), F.greatest(F.lit(2), F.ceil(F.col("length") / SEGMENT))).cast("int")
    placed = placed.withColumn("segments", segments).withColumn("k", F.explode(F.sequence(F.lit(0), F.col("segments") - 1)))
    start, end = F.floor(F.col("k") * F.col("length") / F.col("segments")).cast("int"), F.floor((F.col("k") + 1) * F.col("length") / F.col("segments")).cast("int")
    placed = placed.select("word", "n", "length", start.alias("start"), (end - F.col("length") + own).alias("stop"))
    tasks = 1 + 4 * words.count() // TASK_SEGMENTS
    state = F.xxhash64("length", F.substring("word", F.lit(1), F.col("start")), F.lit(0), F.substring("word", F.col("stop") + 1, own))
    found = placed.groupBy(F.pmod(state, F.lit(tasks)).alias("task")).applyInArrow(_nearest, "word string, n_near long, form string, form_n long")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best"))
    return best.select("word", "n_near", "best.form", (-F.col("best.n")).alias("form_n"))


def roots(links: DataFrame) -> DataFrame:
    """The end of the way from each ``word`` by ``form``; no way may be a circle.

    Each round doubles the steps that all words have gone.
    """
    links = _stored(links.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while links.where("moved").limit(1).count():
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = _stored(links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
    return links.select("word", "root")


def spelling_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per word: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``form`` is the word's most frequent near word (of equal ones the first in
    code-point order) if that occurs at least twice as often, else null.
    ``root`` is where the forms lead in the end, or the word itself.  Null texts
    have no words; repeated rows count each time; ids play no part.
    """
    words = _stored(vocabulary(docs, text_col), "vocabulary")
    near = words.join(near_words(words), "word", "left")
    has_form = F.col("form_n") >= RATIO * F.col("n")
    near = _stored(near.select("word", F.when(has_form, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("form_n")).alias("form_n")), "variants")
    found = near.join(roots(near.where("form is not null")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
