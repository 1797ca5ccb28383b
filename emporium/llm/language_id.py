"""Language identification by sparse multinomial logistic regression.

The features are TF-IDF values of character n-grams, hashed to a fixed number
of buckets.  Their document frequencies are counted over all labelled texts;
the weights are learned on a bounded sample of the distinct ones, in which every
language has a share, by follow-the-regularised-leader with elastic-net penalties, which leaves most weights at zero.  A
temperature, fitted on part of the sample that the weights have not seen,
turns scores into probabilities that can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.llm.words import bound_batches, slices, text_bytes

ORDERS = (1, 2, 3)
BUCKETS = 1 << 16
#: About so many distinct labelled texts are learned from, and so many of each language
#: (or all that it has) at least; a fifth of them set the temperature.
SAMPLE, OF_EACH = 2000, 50
PASSES = 4
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.05, 0.01
SCALE = 10.0
UNKNOWN = "und"


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # bucket, language; with inverse document frequency and temperature multiplied in
    bias: np.ndarray


def ngrams(column: pa.Array) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """For some texts at a time: the first one's place, the texts' bounds in characters, and for
    each order the bucket of the n-gram at each character (BUCKETS where it would leave the text)."""
    data, offsets = text_bytes(column)
    for i, j in slices(offsets):
        raw, at = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        first = np.append(0, np.cumsum((raw & 0xC0) != 0x80))[at]
        chars = np.frombuffer(raw.tobytes().decode().lower().encode("utf-32-le"), np.uint32)
        if len(chars) != first[-1]:  # a few letters are longer in lower case
            chars = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), np.uint32)
        out, value = [], np.zeros(len(chars), np.uint32)
        for order in range(1, max(ORDERS) + 1):
            value = value * np.uint32(0x9E3779B1)
            value[: len(value) - order + 1] += chars[order - 1 :]
            if order in ORDERS:
                mixed = (value + np.uint32(order)) * np.uint32(0x85EBCA6B)
                bucket = ((mixed ^ mixed >> np.uint32(15)) * np.uint32(0xC2B2AE35) >> np.uint32(16)).astype(np.int32)
                for k in range(1, order):
                    inside = first[1:] - k
                    bucket[inside[inside >= first[:-1]]] = BUCKETS
                out.append(bucket)
        yield i, first, out


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, texts = np.zeros(BUCKETS + 1, np.int64), 0
    for batch in batches:
        for _, first, orders in ngrams(batch.column("text")):
            for a, b in zip(first[:-1], first[1:]):
                has = np.zeros(BUCKETS + 1, bool)
                for order in orders:
                    has[order[a:b]] = True
                total += has
            texts += len(first) - 1
    total[BUCKETS] = texts
    found = np.flatnonzero(total)
    yield pa.record_batch([pa.array(found.astype(np.int32)), pa.array(total[found])], ["bucket", "texts"])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets, shares = [], []
        for _, first, orders in ngrams(batch.column("text")):
            for a, b in zip(first[:-1], first[1:]):
                counts = np.bincount(np.concatenate([order[a:b] for order in orders]), minlength=BUCKETS)[:BUCKETS]
                found = np.flatnonzero(counts)
                buckets.append(found.astype(np.int32))
                shares.append((counts[found] / max(1, counts.sum())).astype(np.float32))
        yield pa.record_batch([batch.column("lang"), pa.array(buckets, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))], ["lang", "buckets", "shares"])


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def learn(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias; the last bucket stands for the bias and is not penalised."""
    z, n = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(PASSES):
        for (buckets, values), label in zip(rows, labels):
            at, x = np.append(buckets, BUCKETS), np.append(values, 1.0)
            w = weights(at)
            error = _softmax(x @ w)
            error[label] -= 1
            gradient = x[:, None] * error
            step = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / ALPHA
            z[at] += gradient - step * w
            n[at] += gradient**2
    w = weights(slice(None))
    return w[:-1], w[-1]


def temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores that makes the labels most likely."""
    if not len(labels):
        return 1.0
    grid = np.geomspace(0.05, 20, 120)
    loss = [-np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def sampled(labelled: DataFrame) -> DataFrame:
    """Distinct texts of every language in ``labelled`` (text, lang), chosen by their hash."""
    key = F.xxhash64("text")
    counts = labelled.groupBy("lang").agg(F.approx_count_distinct(key).alias("texts")).collect()
    total = sum(r["texts"] for r in counts)
    # Counts are estimates, so a language with few texts gives them all.
    shares = [(r["lang"], 1.0 if r["texts"] <= 2 * OF_EACH else max(SAMPLE / total, OF_EACH / r["texts"])) for r in counts]
    known = labelled.sparkSession.createDataFrame(shares, "lang string, share double")
    chosen = labelled.withColumn("key", key).join(F.broadcast(known), "lang").where(F.shiftrightunsigned("key", 11) / F.lit(2.0**53) < F.col("share"))
    return chosen.dropDuplicates(["key", "lang"]).select("text", "lang")


def train(labelled: DataFrame) -> Model:
    """A model from ``labelled`` (text, lang).  Without any labels it knows no language."""
    bound_batches(labelled.sparkSession)
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    counted = labelled.mapInArrow(_document_frequencies, "bucket int, texts long").groupBy("bucket").agg(F.sum("texts").alias("texts")).toPandas()
    frequency = np.zeros(BUCKETS + 1)
    frequency[counted["bucket"]] = counted["texts"]
    inverse = np.log((1 + frequency[BUCKETS]) / (1 + frequency[:BUCKETS])) + 1
    sample = sampled(labelled).repartition(16)
    # Arrow keeps the features as plain numbers, which matters for the driver's memory.
    found = sample.mapInArrow(_features, "lang string, buckets array<int>, shares array<float>").toArrow().sort_by("lang").combine_chunks()
    languages = sorted(found["lang"].unique().to_pylist())
    if not languages:
        return Model([], np.zeros((BUCKETS + 1, 0), np.float32), np.zeros(0))
    buckets, shares = (found[c].combine_chunks() for c in ("buckets", "shares"))
    edges, at, share = buckets.offsets.to_numpy(), buckets.values.to_numpy(), shares.values.to_numpy()
    values = (SCALE * share * inverse[at]).astype(np.float32)
    rows = [(at[i:j], values[i:j]) for i, j in zip(edges[:-1], edges[1:])]
    labels = np.searchsorted(languages, found["lang"].to_numpy())
    order = np.random.default_rng(11).permutation(len(rows))
    # A fifth of each language is held back, so that even one with a single text is learned.
    held = np.concatenate([order[labels[order] == k][4::5] for k in range(len(languages))])
    fitted = order[~np.isin(order, held)]
    weights, bias = learn([rows[i] for i in fitted], labels[fitted], len(languages))
    scores = np.array([x @ weights[b] + bias for b, x in (rows[i] for i in held)]).reshape(-1, len(languages))
    divisor = temperature(scores, labels[held])
    return Model(languages, np.vstack([weights * inverse[:, None] * SCALE, np.zeros((1, len(languages)))]) / divisor, bias / divisor)


def predict(docs: DataFrame, model: Model, text_col: str = "text", lang_col: str = "lang_pred", score_col: str | None = "score") -> DataFrame:
    """``docs`` with the language of each row and how sure it is, in place of columns of these names if it has any."""
    bound_batches(docs.sparkSession)
    names_in = docs.columns
    place = names_in.index(text_col)
    kept = [k for k, c in enumerate(names_in) if c not in (lang_col, score_col)]
    added = [lang_col, score_col] if score_col else [lang_col]

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        columns = [np.ascontiguousarray(c) for c in model.weights.T]
        for batch in batches:
            text = batch.column(place)
            best, score = np.full(len(batch), len(names) - 1), np.zeros(len(batch))
            lettered = pc.match_substring_regex(text.cast(pa.large_string()).fill_null(""), r"\pL").to_numpy(zero_copy_only=False)
            for row, first, orders in ngrams(text) if columns else ():
                full = np.flatnonzero(np.diff(first))
                if not len(full):
                    continue
                total = sum(np.add.reduceat(order < BUCKETS, first[full], dtype=np.int64) for order in orders)
                sums = [sum(np.add.reduceat(c[order], first[full]) for order in orders) / np.maximum(total, 1) for c in columns]
                chance = _softmax(np.array(sums).T + model.bias)
                best[row + full], score[row + full] = chance.argmax(axis=1), chance.max(axis=1)
            best[~lettered], score[~lettered] = len(names) - 1, 0.0
            found = [pa.array(names[best], pa.string()), pa.array(score)][: len(added)]
            yield pa.record_batch([*(batch.column(k) for k in kept), *found], [*(names_in[k] for k in kept), *added])

    schema = T.StructType([docs.schema[k] for k in kept]).add(lang_col, "string")
    return docs.mapInArrow(predicted, schema.add(score_col, "double") if score_col else schema)


def identify(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Id, ``held_out``, ``lang_pred`` and ``score`` (0 to 1) of every row.

    The model learns from the labelled rows that are not ``held_out``.  Texts
    that are null or hold no letter get ``und`` with score 0, as do all texts
    if nothing is labelled.  Ids and repeated rows play no part.
    """
    held_out = F.coalesce(held_out, F.lit(False))
    model = train(docs.where(~held_out).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")))
    found = predict(docs.select(F.col(id_col).alias("id"), held_out.alias("held_out"), F.col(text_col).alias("text")), model)
    return found.select(F.col("id").alias(id_col), "held_out", "lang_pred", "score")
