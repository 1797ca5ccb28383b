"""Continuous loading of landed weather snapshots.

Snapshot files are read as a file stream: Spark lists the landing folder,
hands each micro-batch the files it has not seen (oldest modification time
first) and records its progress in the checkpoint, so a restarted query
resumes where it stopped.  Each batch is written with an idempotent
operation, so a batch replayed after a failure changes nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emporium.plans import weather as w
from emporium.session import path_exists
from emporium.sources.lineage import source_file_name
from emporium.sources.source_table import SourceTable

DAY_COLUMN = "observed_day"


def snapshot_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed snapshot documents as a stream, one row per file with ``file_name``."""
    reader = (
        spark.readStream.schema(w.SNAPSHOT_SCHEMA)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .option("pathGlobFilter", "*.json")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(landing_dir).withColumn("file_name", source_file_name())


def _start(stream: DataFrame, handler, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_snapshots(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Flatten every newly landed snapshot into the readings table.

    Late files are loaded like any other.  Each batch is stamped with one
    ``_loaded_at`` and replaces the rows of its own files only, so
    reprocessing a file never duplicates it.  Read the table with ``SourceTable``.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        stamp = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        SourceTable(spark, table_path).replace(w.flatten_snapshots(w.distinct_files(batch), loaded_at=stamp))

    return _start(snapshot_stream(spark, landing_dir, max_files_per_trigger), load, checkpoint_dir, available_now)


def merge_latest(spark: SparkSession, incoming: DataFrame, table_path: str, first: bool) -> None:
    """Merge readings into the latest-reading table keyed by site and hour.

    A stored reading is replaced only by one from a file with a greater
    name, so an older snapshot landing late changes nothing and a repeated
    file is a no-op.  Only the day partitions the batch touches are read and
    rewritten; the merged rows are checkpointed before those partitions are
    overwritten, so the write never reads its own target.
    """
    latest = w.latest_readings(incoming)
    if not first:
        days = latest.select(F.to_date("observed_at").alias(DAY_COLUMN)).distinct()
        # The declared columns also fit a folder that a broken-off first write left empty.
        table = spark.read.schema(latest.withColumn(DAY_COLUMN, F.to_date("observed_at")).schema).parquet(table_path)
        stored = table.join(days, DAY_COLUMN, "left_semi").drop(DAY_COLUMN)
        latest = w.latest_readings(latest.unionByName(stored))
    merged = latest.withColumn(DAY_COLUMN, F.to_date("observed_at")).checkpoint(eager=True)
    (
        merged.repartitionByRange(DAY_COLUMN, *w.SITE_KEY, "observed_at")  # a busy day is split over tasks
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DAY_COLUMN)
        .parquet(table_path)
    )


def upsert_latest(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep a table of the latest reading per site and hour as snapshots land."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        readings = w.flatten_snapshots(w.distinct_files(batch)).drop("_loaded_at")
        merge_latest(spark, readings, table_path, first=not path_exists(spark, table_path))

    return _start(snapshot_stream(spark, landing_dir, max_files_per_trigger), merge, checkpoint_dir, available_now)
