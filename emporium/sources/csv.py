"""Raw CSV exports read as text, and staging of a folder of exports."""

from __future__ import annotations

import os
import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions import null_csv_tokens
from emporium.session import matching_paths
from emporium.sources.lineage import source_file_name

_BOM = "﻿"


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of UTF-8 CSV files as written: ``file``, ``is_header`` and ``record``.

    A newline ends a record unless it stands inside quotes, so where a record
    starts depends on all quotes before it in the file.  The files are still
    read in blocks by many tasks: each block finds out how its lines stand to
    its own start, the number of quotes of all earlier blocks (one row for
    each block) tells whether it starts inside quotes, and only the lines of
    records that span several lines are brought together.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        "value",
        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"),
    )
    # In a block whose lines all have their quotes in pairs, the order of lines tells nothing, so they are not sorted.
    key = ["file", "block"]
    blocks = lines.groupBy(*key).agg(
        (F.max(F.col("quotes") % 2) == 1).alias("mixed"), F.max("line").alias("last"), F.min(F.when(~_blank("value"), F.col("line"))).alias("first")
    )
    in_block = Window.partitionBy(*key).orderBy("line").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sorted_lines = lines.join(F.broadcast(blocks.where("mixed").select(*key)), key).withColumn("quoted", (F.sum("quotes").over(in_block) - F.col("quotes")) % 2)
    ends = sorted_lines.groupBy(*key).agg(
        (F.sum("quotes") % 2).alias("odd"),
        F.max(F.when(F.col("quoted") == 0, F.col("line"))).alias("last_if_outside"),
        F.max(F.when(F.col("quoted") == 1, F.col("line"))).alias("last_if_inside"),
    )

    place = F.struct("block", "line")
    by_file = Window.partitionBy("file").orderBy("block")
    earlier = by_file.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.join(ends, key, "left").withColumn("inside", F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2)
    last_start = F.when(F.col("inside") == 1, F.col("last_if_inside")).when(F.col("mixed"), F.col("last_if_outside")).otherwise(F.col("last"))
    blocks = blocks.withColumn("last_start", _placed(last_start)).select(
        *key, "mixed", "inside",
        F.last("last_start", ignorenulls=True).over(earlier).alias("open_record"),
        F.min(_placed(F.col("first"))).over(Window.partitionBy("file")).alias("header"),
    )

    starts = F.col("quoted") == F.col("inside")
    start = F.coalesce(F.last(F.when(starts, place), ignorenulls=True).over(in_block), F.col("open_record"))
    plain = lines.withColumn("quoted", F.lit(0).cast("long")).join(F.broadcast(blocks.where("not mixed")), key).withColumn("start", F.col("open_record"))
    placed = plain.unionByName(sorted_lines.join(F.broadcast(blocks.where("mixed")), key).withColumn("start", start))
    single = starts & (F.col("quotes") % 2 == 0)
    whole = placed.where(single & ~_blank("value")).select("file", (place == F.col("header")).alias("is_header"), F.col("value").alias("record"))
    parts = placed.where(~single).groupBy("file", "start", "header").agg(F.array_sort(F.collect_list(F.struct("block", "line", "value"))).alias("parts"))
    joined = parts.select("file", (F.col("start") == F.col("header")).alias("is_header"), F.array_join("parts.value", "\n").alias("record"))
    return whole.unionByName(joined).withColumn("record", F.regexp_replace("record", r"\r\z", ""))


def _placed(line: Column) -> Column:
    return F.when(line.isNotNull(), F.struct("block", line.alias("line")))


def _blank(line: str) -> Column:
    return F.col(line).isin("", "\r")


def csv_raw_scan(spark: SparkSession, path: str, file_col: str | None = None) -> DataFrame:
    """Read UTF-8 CSV with a header, keeping every column as text.

    Quoted fields may hold commas, doubled quotes and newlines; large files
    are split over tasks all the same.  Leading zeros and spaces are kept; an
    empty field or a standard CSV null token becomes NULL.  A byte-order mark
    before the header is dropped, and so are empty lines between records.  A
    record with more or fewer fields than the header fails the read.
    ``file_col`` names a column for the base name of each record's file.
    """
    options = {"quote": '"', "escape": '"', "multiLine": "true", "mode": "FAILFAST", "maxCharsPerColumn": "-1"}
    header = spark.read.options(**options, header=True, inferSchema=False, encoding="UTF-8").csv(path).columns
    names = [c.lstrip(_BOM) for c in header]
    if not names:
        return spark.createDataFrame([], f"`{file_col}` string" if file_col else "")
    fields = ", ".join(f"c{i} string" for i in range(len(names)))
    parsed = csv_records(spark, path).where(~F.col("is_header")).select("file", F.from_csv("record", fields, options).alias("r"))
    columns = [null_csv_tokens(F.col(f"r.c{i}")).alias(name) for i, name in enumerate(names)]
    return parsed.select(*columns, *([source_file_name("file").alias(file_col)] if file_col else []))


def staging_table_name(file_name: str, prefix: str = "") -> str:
    """File stem without ``.csv`` and a final ``_dataset``, prefixed when needed."""
    stem = re.sub(r"\.csv$", "", file_name)
    stem = re.sub(r"_dataset$", "", stem)
    return stem if stem.startswith(prefix) else f"{prefix}{stem}"


def stage_directory(
    spark: SparkSession, src: str, dest: str, prefix: str = "", max_parallel: int = 8
) -> DataFrame:
    """Stage every CSV file of ``src`` as an all-text Parquet table under ``dest``.

    Each table is replaced in full and carries ``_source_file``; its row
    count is observed while it is written.  The files are independent, so
    their jobs are submitted together and run side by side, and a large file
    is split over many tasks.  Returns one row per file: ``table_name``
    and ``rows``, which is 0 for an empty file.  A folder without CSV files
    is an error, and so are two files that would make the same table.
    """
    paths = matching_paths(spark, os.path.join(src, "*.csv"))
    if not paths:
        raise FileNotFoundError(f"no CSV file in {src}")
    owners: dict[str, str] = {}
    for path in paths:
        first = owners.setdefault(staging_table_name(os.path.basename(path), prefix), path)
        if first != path:
            raise ValueError(f"{first} and {path} would make the same table")

    def stage(i: int, path: str) -> tuple[str, int]:
        name = staging_table_name(os.path.basename(path), prefix)
        counted = Observation(f"rows_{i}")
        table = csv_raw_scan(spark, path, "_source_file").observe(counted, F.count(F.lit(1)).alias("rows"))
        table.write.mode("overwrite").parquet(os.path.join(dest, name))
        return name, int(counted.get["rows"])

    with ThreadPoolExecutor(max_workers=min(len(paths), max_parallel)) as pool:
        results = list(pool.map(stage, range(len(paths)), paths))
    return spark.createDataFrame(results, "table_name string, rows bigint")
