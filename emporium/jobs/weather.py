"""Jobs over landed weather snapshots."""

from __future__ import annotations

import datetime as _dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.plans import quality as q
from emporium.plans import weather as w
from emporium.session import shared_root
from emporium.sources.exports import read_export
from emporium.sources.source_table import SourceTable
from emporium.sources.snapshots import json_document_scan, landed_documents, landed_names

log = logging.getLogger(__name__)


def _snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_export(spark, source_dir, "weather_snapshots")


def hourly_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct snapshot flattened to one row per file and hour."""
    return w.hourly_readings(_snapshots(spark, source_dir))


def hourly_readings_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest version of every hourly reading per site."""
    return w.latest_readings(w.hourly_readings(_snapshots(spark, source_dir)))


def weather_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count and missing values (NULL or NaN) of every reading column."""
    readings = w.hourly_readings(_snapshots(spark, source_dir))
    return q.null_profile(readings, list(w.READING_COLUMNS))


def weather_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily temperature range, mean and precipitation per site from the latest readings."""
    return w.daily_summary(w.latest_readings(w.hourly_readings(_snapshots(spark, source_dir))))


def weather_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours reported by several snapshots and how far their temperatures disagree."""
    return w.revisions(w.hourly_readings(_snapshots(spark, source_dir)))


def forecast_error_by_lead_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean errors of forecasts against later reports, by days ahead."""
    return w.forecast_errors(w.hourly_readings(_snapshots(spark, source_dir)))


def load_latest_snapshots(spark: SparkSession, snapshots: DataFrame, table_path: str) -> DataFrame:
    """Load each site's newest snapshot into the readings table, idempotently.

    Loading a file again replaces only that file's rows.  ``_loaded_at`` is stamped once for the
    load.  No snapshot at all is an error.  Null counts per column are
    logged.  Returns the loaded files' readings as stored.
    """
    newest = w.newest_per_site(snapshots).checkpoint(eager=True)
    if newest.isEmpty():
        raise FileNotFoundError("no weather snapshot has landed")
    loaded_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    readings = w.flatten_snapshots(newest, loaded_at=loaded_at)
    table = SourceTable(spark, table_path)
    table.replace(readings)
    stored = table.read().join(newest.select(F.col("file_name").alias("_source_file")), "_source_file", "left_semi")
    for r in q.null_profile(stored, list(w.READING_COLUMNS)).collect():
        log.info("readings %s: %d of %d missing", r["column_name"], r["missing"], r["rows"])
    return stored.select(*w.READING_COLUMNS)


def load_latest_weather_snapshot(spark: SparkSession, source_dir: str, table_path: str | None = None) -> DataFrame:
    """Daily batch: each site's newest landed snapshot, flattened and loaded."""
    path = table_path or os.path.join(shared_root(spark), "emporium", "hourly_readings")
    return load_latest_snapshots(spark, _snapshots(spark, source_dir), path)


# Reference statements of the results above, in DuckDB SQL over the staged
# tables registered as views under their own names.
_READINGS = """
  WITH f AS (SELECT DISTINCT ON (file_name) * FROM weather_snapshots ORDER BY file_name),
  r AS (SELECT file_name, latitude, longitude, unnest(hourly.time) AS t, unnest(hourly.temperature_2m) AS temp,
               unnest(hourly.relative_humidity_2m) AS hum, unnest(hourly.precipitation) AS pr FROM f),
  readings AS (SELECT CAST(t AS TIMESTAMP) observed_at, CAST(temp AS DOUBLE) temperature_c, CAST(hum AS DOUBLE) humidity_pct,
                      CAST(pr AS DOUBLE) precipitation_mm, latitude, longitude, file_name AS _source_file FROM r),
  latest AS (SELECT latitude, longitude, observed_at, temperature_c, humidity_pct, precipitation_mm, _source_file FROM (
               SELECT *, row_number() OVER (PARTITION BY latitude, longitude, observed_at ORDER BY _source_file DESC) rn FROM readings)
             WHERE rn = 1)
"""

# The readings without their load time, which differs from load to load.
HOURLY_READINGS_WITHOUT_LOAD_TIME_SQL = _READINGS + "SELECT * FROM readings"

HOURLY_READINGS_LATEST_SQL = _READINGS + "SELECT * FROM latest"

WEATHER_DAILY_SUMMARY_SQL = _READINGS + """
SELECT latitude, longitude, CAST(observed_at AS DATE), count(*), min(temperature_c), max(temperature_c), avg(temperature_c),
       sum(precipitation_mm) FROM latest GROUP BY 1, 2, 3
"""

WEATHER_REVISIONS_SQL = _READINGS + """
SELECT latitude, longitude, observed_at, count(DISTINCT _source_file), max(temperature_c) - min(temperature_c),
       min(_source_file), max(_source_file) FROM readings GROUP BY 1, 2, 3 HAVING count(DISTINCT _source_file) >= 2
"""

FORECAST_ERROR_BY_LEAD_DAY_SQL = _READINGS + """,
  dated AS (SELECT *, date_diff('day', strptime(regexp_extract(_source_file, '_([0-9]{8})[^_]*$', 1), '%Y%m%d')::DATE, observed_at::DATE) AS lead_days FROM readings),
  reported AS (SELECT latitude, longitude, observed_at, last(temperature_c ORDER BY _source_file) AS t, last(precipitation_mm ORDER BY _source_file) AS p
               FROM dated WHERE lead_days < 0 GROUP BY ALL)
SELECT lead_days, count(*), avg(temperature_c - t), avg(abs(temperature_c - t)), avg(abs(precipitation_mm - p))
FROM dated JOIN reported USING (latitude, longitude, observed_at) WHERE lead_days >= 0 GROUP BY lead_days
"""

WEATHER_NULL_PROFILE_SQL = _READINGS + """
SELECT c, n, m FROM (SELECT count(*) n,
  count(*) FILTER (WHERE observed_at IS NULL) a, count(*) FILTER (WHERE temperature_c IS NULL OR isnan(temperature_c)) b,
  count(*) FILTER (WHERE humidity_pct IS NULL OR isnan(humidity_pct)) c2, count(*) FILTER (WHERE precipitation_mm IS NULL OR isnan(precipitation_mm)) d,
  count(*) FILTER (WHERE latitude IS NULL OR isnan(latitude)) e, count(*) FILTER (WHERE longitude IS NULL OR isnan(longitude)) f2,
  count(*) FILTER (WHERE _source_file IS NULL) g FROM readings) s,
LATERAL (VALUES ('observed_at', a), ('temperature_c', b), ('humidity_pct', c2), ('precipitation_mm', d),
                ('latitude', e), ('longitude', f2), ('_source_file', g)) v(c, m)
"""


def load_landed_documents(spark: SparkSession, landing_dir: str, table_path: str) -> DataFrame:
    """Replay the daily load over all landed JSON documents, and return the readings table.

    The load at the end of a day takes each site's newest document of those that
    had landed by then, so one that a newer document overtook on the day it
    landed is never loaded.  Where nothing landed for a site on a day, the load
    would only replace its rows by the same ones, so that site is passed over.
    Only the chosen documents are read.
    """
    names = landed_names(spark, landing_dir).checkpoint()
    days = sorted(r["landed_on"] for r in names.select("landed_on").distinct().collect())
    if not days:
        raise FileNotFoundError(f"no weather document in {landing_dir}")
    table = SourceTable(spark, table_path)
    documents = landed_documents(spark, landing_dir, w.SNAPSHOT_SCHEMA)
    for day in days:
        known = names.where(F.col("landed_on") <= F.lit(day)).groupBy(w.site_of().alias("site"))
        newest = known.agg(F.max("file_name").alias("file_name"), F.max("landed_on").alias("last_landed")).where(F.col("last_landed") == F.lit(day))
        chosen = documents.join(newest.select("file_name"), "file_name", "left_semi")
        loaded_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        table.replace(w.flatten_snapshots(w.distinct_files(chosen), loaded_at=loaded_at))
    return table.read().select(*w.READING_COLUMNS)


def load_latest_landed_documents(spark: SparkSession, landing_dir: str, table_path: str) -> DataFrame:
    """Daily batch over landed JSON snapshot files: each site's newest file,
    flattened and loaded into the readings table as ``load_latest_snapshots`` does."""
    return load_latest_snapshots(spark, json_document_scan(spark, landing_dir, w.SNAPSHOT_SCHEMA), table_path)
