"""Exact duplicate removal that keeps frequent texts out of the shuffle.

Texts are compared by the SHA-256 digest of their normalised form.  A
Misra-Gries summary names the digests that may be frequent, an exact count
confirms them, and the confirmed ones (a bounded number) are broadcast: rows
with such a digest learn their group without being shuffled, so a text that
makes up a third of the corpus does not land in one task.  All other digests
are grouped by an ordinary shuffle, in which no group can be large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.session import scratch_path

#: Digests in more than this share of the rows count as frequent; so there are at most 1 / SHARE of them.
SHARE = 1 / 1000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """The compared form: A-Z in lower case, all else unchanged; null is the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def text_digest(text: Column) -> Column:
    return F.sha2(F.encode(normalised(text), "UTF-8"), 256)


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", share: float = SHARE) -> DataFrame:
    """One row per row of ``docs``: id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Rows are equal when their normalised texts are; of equal rows the one
    with the largest id is kept.  A null text equals the empty text.  When
    rows repeat an id, each is counted, and all that carry the kept id are
    marked as kept; null ids are kept only if the whole group has none.
    Empty tables give an empty result.  Other columns are ignored.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "digests")
    docs.select(
        F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest")
    ).write.parquet(path)
    digests = spark.read.parquet(path)

    # The summary may name digests that are not frequent, but misses none that is.
    maybe = digests.stat.freqItems(["digest"], share).select(F.explode("digest_freqItems").alias("digest"))
    rows = F.count(F.lit(1))
    largest = F.max("id")
    heavy = (
        digests.join(F.broadcast(maybe), "digest", "left_semi")
        .groupBy("digest")
        .agg(largest.alias("heavy_id"), rows.alias("heavy_size"))
    )
    marked = digests.join(F.broadcast(heavy), "digest", "left")
    light = marked.where(F.col("heavy_size").isNull()).select("id", "digest")
    sizes = light.groupBy("digest").agg(largest.alias("keep_id"), rows.alias("group_size"))
    found = marked.where(F.col("heavy_size").isNotNull()).select(
        "id", "digest", F.col("heavy_id").alias("keep_id"), F.col("heavy_size").alias("group_size")
    )
    every = found.unionByName(light.join(sizes, "digest").select("id", "digest", "keep_id", "group_size"))
    return every.select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Of rows that repeat both id and text, all stay: they cannot be told apart.
    """
    groups = exact_groups(docs, id_col, text_col)
    gone = groups.where(~F.col("kept")).select(F.col(id_col).alias("_gone_id"), F.col("text_sha256").alias("_gone_text")).distinct()
    return docs.join(gone, docs[id_col].eqNullSafe(gone["_gone_id"]) & (text_digest(docs[text_col]) == gone["_gone_text"]), "left_anti")
