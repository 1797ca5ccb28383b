"""The operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import exact_dedup, html_text, language_id, license_scan, line_dedup, ngram_join, packing, passage_dedup, pii, piece_encoding, ranked_search, vector_search
from emporium.llm.words import bound_batches
from emporium.session import scratch_path


def documents(spark: SparkSession, folder: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder of tokenizers, which every machine has under the same path."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return ngram_join.near_duplicates(documents(spark, folder))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, and which row of it stays."""
    return exact_dedup.exact_groups(documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every tokenized document lies in sequences of 2048 tokens."""
    pieces = packing.pack(documents(spark, folder), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document an earlier one already has, and a digest of what stays."""
    kept = passage_dedup.without_repeated_passages(documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = pii.find_personal_data(documents(spark, folder))
    spans = F.col("pii_spans")
    counts = [_count(spans, kind) for kind in pii.PATTERNS]
    base = F.sha2(F.encode(_listed(F.filter(spans, lambda s: s["kind"] != pii.TERM)), "UTF-8"), 256)
    return found.select("doc_id", *counts, base.alias("base_sha256"), _listed(spans).alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    return language_id.identify(documents(spark, folder), F.crc32(F.col("doc_id").cast("string")) % 4 == 2)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page."""
    pages = html_text.extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's subword ids and of the text that they decode to."""
    encoded = piece_encoding.encode_pieces(documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.encode(ids, "UTF-8"), 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents name or contain."""
    return license_scan.find_licenses(documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return vector_search.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of every document many others have too, and a digest of what stays."""
    kept = line_dedup.without_repeated_lines(documents(spark, folder), scratch_path(spark, "line-index"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def item_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
