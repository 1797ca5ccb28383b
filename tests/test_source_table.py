"""Loads that replace the rows of their own source files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from emporium.session import matching_paths
from emporium.sources.source_table import SourceTable


def test_a_source_replaces_its_own_rows_and_files_stay_few(spark, scratch):
    table = SourceTable(spark, os.path.join(scratch, "readings"))
    many = spark.range(3000).select(F.format_string("f%04d", F.col("id") % 1000).alias("_source_file"), F.col("id").alias("v"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(many)
    table.replace(many)
    assert table.read().exceptAll(many).count() == 0 and table.read().count() == 3000
    assert len(matching_paths(spark, os.path.join(scratch, "readings", "rows", "*", "*.parquet"))) <= 16

    newer = spark.createDataFrame([("f0007", -1), ("new", -2)], many.schema)
    table.replace(newer)
    want = many.where("_source_file <> 'f0007'").unionByName(newer)
    got = table.read()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

    # rows of a load that broke off before its sources were listed are not seen
    newer.withColumn("v", F.lit(9).cast("long")).write.parquet(os.path.join(scratch, "readings", "rows", "load=run-broken"))
    assert table.read().where("v = 9").count() == 1
