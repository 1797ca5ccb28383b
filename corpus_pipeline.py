"""From raw documents to packed training sequences.

Each stage takes what the one before has kept.  Its result is written as
Parquet to the shared folder and read again, so a lost executor costs at most
the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import exact_dedup, language_id, ngram_join, packing, pii
from emporium.llm.queries import documents, tokenizer_file
from emporium.session import scratch_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Label documents with their language; those without any letter go.

    If no document is labelled, all others stay, as of unknown language.
    """
    model = language_id.train(docs)
    return language_id.predict(docs.where(F.col("text").rlike(r"\p{L}")), model, lang_col="lang", score_col=None).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_dedup.without_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of near duplicates."""
    return ngram_join.one_of_each_group(docs)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data, and terms that disclose it, by their kind."""
    text = pii.redacted(F.col("text"), F.col("pii_spans"))
    found = pii.find_personal_data(docs).withColumn("text", text)
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 2048 tokens."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_copies),
    ("near-duplicate removal", drop_near_duplicates),
    ("personal data removal", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in a folder of tables."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
