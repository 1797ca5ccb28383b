"""Landed JSON snapshot documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from emporium.sources.lineage import source_file_name


def json_document_scan(spark: SparkSession, path: str, schema: StructType, glob: str = "*.json") -> DataFrame:
    """One row per pretty-printed JSON document file, with ``file_name``.

    Malformed input fails the read rather than yielding partial rows.
    """
    df = (
        spark.read.schema(schema)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .option("pathGlobFilter", glob)
        .json(path)
    )
    return df.withColumn("file_name", source_file_name())


def landed_names(spark: SparkSession, path: str) -> DataFrame:
    """``file_name`` and ``landed_on`` of landed documents; their contents are not read.

    Documents lie in folders ``landed_on=<day>/file_name=<name>``, so both are known from the path.
    """
    return spark.read.format("binaryFile").load(path).select(F.col("file_name").cast("string").alias("file_name"), F.col("landed_on").cast("date").alias("landed_on")).distinct()


def landed_documents(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The landed documents themselves, with ``file_name`` and ``landed_on``, which prune what is read.

    Malformed input fails the read.
    """
    named = StructType([*schema.fields, StructField("landed_on", DateType()), StructField("file_name", StringType())])
    return spark.read.schema(named).option("multiLine", True).option("mode", "FAILFAST").json(path)


def latest_snapshot(df: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Rows of the newest snapshot: the greatest file name.  No rows is an error."""
    newest = df.agg(F.max(file_col).alias(file_col))
    if newest.first()[file_col] is None:
        raise FileNotFoundError("no snapshot has landed")
    return df.join(F.broadcast(newest), file_col, "left_semi")
