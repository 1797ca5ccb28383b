"""Hourly weather readings from landed JSON snapshots.

A snapshot holds one site's hours as parallel arrays; consecutive snapshots
overlap and later ones revise earlier hours.  Readings keep every version;
the latest view keeps, per site and hour, the reading of the snapshot with
the greatest file name (names of one site sort by their UTC stamp).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from emporium.functions import local_timestamp, unzip_arrays

# Fields of a snapshot document that the readings use.
SNAPSHOT_SCHEMA = StructType(
    [
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("timezone", StringType()),
        StructField(
            "hourly",
            StructType(
                [
                    StructField("time", ArrayType(StringType())),
                    StructField("temperature_2m", ArrayType(DoubleType())),
                    StructField("relative_humidity_2m", ArrayType(DoubleType())),
                    StructField("precipitation", ArrayType(DoubleType())),
                ]
            ),
        ),
    ]
)

MEASURES = (
    ("temperature_c", "temperature_2m"),
    ("humidity_pct", "relative_humidity_2m"),
    ("precipitation_mm", "precipitation"),
)
READING_COLUMNS = ("observed_at", "temperature_c", "humidity_pct", "precipitation_mm", "latitude", "longitude", "_source_file")
SITE_KEY = ("latitude", "longitude")


def distinct_files(snapshots: DataFrame, file_col: str = "file_name") -> DataFrame:
    """One row per landed file; a file that landed twice holds identical rows."""
    return snapshots.dropDuplicates([file_col])


def flatten_snapshots(snapshots: DataFrame, file_col: str = "file_name", loaded_at: _dt.datetime | None = None) -> DataFrame:
    """One row per snapshot file and array position of its hourly arrays.

    Times are zone-less local text read as ``timestamp_ntz``; measures are
    doubles (a NULL element stays NULL).  Arrays of unequal length fail the
    query.  ``_loaded_at`` is one UTC time for the whole load: the given one,
    or the query's current time.
    """
    fields = ["time", *[src for _, src in MEASURES]]
    rows = unzip_arrays(
        snapshots.select(F.col(file_col).alias("_source_file"), "latitude", "longitude", "hourly"),
        "hourly",
        fields,
        ["_source_file", "latitude", "longitude"],
    )
    stamp = F.lit(loaded_at).cast("timestamp") if loaded_at is not None else F.current_timestamp()
    return rows.select(
        local_timestamp("time").alias("observed_at"),
        *[F.col(src).cast("double").alias(name) for name, src in MEASURES],
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        "_source_file",
        stamp.alias("_loaded_at"),
    )


def hourly_readings(snapshots: DataFrame, loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Readings of every distinct landed snapshot."""
    return flatten_snapshots(distinct_files(snapshots), loaded_at=loaded_at)


def latest_readings(readings: DataFrame) -> DataFrame:
    """Per site and hour, the reading from the file with the greatest name.

    Chosen with ``max`` over a struct led by the file name, an aggregate that
    combines partial results before the shuffle; NULL measures of the winner
    stay NULL.
    """
    best = F.max(F.struct("_source_file", *[name for name, _ in MEASURES])).alias("_best")
    return readings.groupBy(*SITE_KEY, "observed_at").agg(best).select(
        *SITE_KEY,
        "observed_at",
        *[F.col(f"_best.{name}").alias(name) for name, _ in MEASURES],
        F.col("_best._source_file").alias("_source_file"),
    )


def daily_summary(latest: DataFrame) -> DataFrame:
    """Per site and local day: hours, temperature range and mean, total precipitation."""
    return latest.groupBy(*SITE_KEY, F.to_date("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.min("temperature_c").alias("min_temperature_c"),
        F.max("temperature_c").alias("max_temperature_c"),
        F.avg("temperature_c").alias("avg_temperature_c"),
        F.sum("precipitation_mm").alias("total_precipitation_mm"),
    )


def revisions(readings: DataFrame) -> DataFrame:
    """Hours reported by several files: versions, temperature spread, first and last file."""
    agg = readings.groupBy(*SITE_KEY, "observed_at").agg(
        F.count_distinct("_source_file").alias("versions"),
        (F.max("temperature_c") - F.min("temperature_c")).alias("temperature_spread"),
        F.min("_source_file").alias("first_file"),
        F.max("_source_file").alias("last_file"),
    )
    return agg.where(F.col("versions") >= 2)


def forecast_errors(readings: DataFrame) -> DataFrame:
    """How far forecasts miss what was later reported, by the days they look ahead.

    A file's readings from its issue day on are forecasts, earlier ones are
    reports.  Of several reports of an hour, the latest file's counts.
    """
    issued = F.regexp_replace("_source_file", r"^.*_(\d{4})(\d{2})(\d{2})[^_]*$", "$1-$2-$3").try_cast("date")
    dated = readings.withColumn("lead_days", F.datediff(F.to_date("observed_at"), issued))
    reported = latest_readings(dated.where(~F.coalesce(F.col("lead_days") >= 0, F.lit(False)))).select(
        *SITE_KEY, "observed_at", F.col("temperature_c").alias("_temperature"), F.col("precipitation_mm").alias("_precipitation")
    )
    compared = dated.where("lead_days >= 0").join(reported, [*SITE_KEY, "observed_at"])
    warmer = F.col("temperature_c") - F.col("_temperature")
    return compared.groupBy("lead_days").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.avg(warmer).alias("temperature_bias"),
        F.avg(F.abs(warmer)).alias("temperature_error"),
        F.avg(F.abs(F.col("precipitation_mm") - F.col("_precipitation"))).alias("precipitation_error"),
    )


def site_of(file_col: str = "file_name"):
    """The site part of a snapshot file name: text between ``weather_`` and the last ``_``."""
    return F.regexp_extract(F.col(file_col), r"^weather_(.*)_[^_]*$", 1)


def newest_per_site(snapshots: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Each site's newest snapshot (greatest file name), one row per file."""
    newest = snapshots.groupBy(site_of(file_col).alias("_site")).agg(F.max(file_col).alias(file_col))
    return distinct_files(snapshots).join(newest.select(file_col), file_col, "left_semi")
