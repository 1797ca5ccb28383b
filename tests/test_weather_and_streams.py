"""Weather flattening and the streaming jobs, with restarts and replays.

Snapshot documents and items here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from emporium.plans import weather as w
from emporium.plans.incremental import customer_candidates, upsert_customers
from emporium.plans import dimensions as dims
from emporium.sources.source_table import SourceTable
from emporium.streaming import daily_sales_stream, ingest_snapshots, upsert_latest
from emporium.streaming.sales import daily_totals, write_totals
from tests.staged import order, staged


def _snap(spark, rows):
    schema = "file_name string, latitude double, longitude double, hourly struct<time: array<string>, temperature_2m: array<double>, relative_humidity_2m: array<double>, precipitation: array<double>>"
    return spark.createDataFrame(rows, schema)


def _hourly(times, temps):
    return (times, temps, [50.0] * len(times), [0.0] * len(times))


def test_flatten_keeps_null_elements_and_rejects_ragged_arrays(spark):
    ok = _snap(spark, [("f1", 1.0, 2.0, _hourly(["2018-01-01T00:00", "2018-01-01T01:00"], [3.0, None]))])
    rows = w.hourly_readings(ok, loaded_at=dt.datetime(2020, 1, 1)).orderBy("observed_at").collect()
    assert [(r["observed_at"], r["temperature_c"]) for r in rows] == [
        (dt.datetime(2018, 1, 1, 0, 0), 3.0), (dt.datetime(2018, 1, 1, 1, 0), None)]
    bad = _snap(spark, [("f2", 1.0, 2.0, (["2018-01-01T00:00", "2018-01-01T01:00"], [1.0], [1.0, 1.0], [0.0, 0.0]))])
    with pytest.raises(Exception):
        w.hourly_readings(bad).collect()


def test_latest_version_wins_and_null_is_not_filled(spark):
    snaps = _snap(spark, [
        ("weather_a_2.json", 1.0, 2.0, _hourly(["2018-01-01T00:00"], [None])),
        ("weather_a_1.json", 1.0, 2.0, _hourly(["2018-01-01T00:00", "2018-01-01T01:00"], [5.0, 6.0])),
        ("weather_a_1.json", 1.0, 2.0, _hourly(["2018-01-01T00:00", "2018-01-01T01:00"], [5.0, 6.0])),
    ])
    readings = w.hourly_readings(snaps)
    latest = {r["observed_at"].hour: (r["temperature_c"], r["_source_file"]) for r in w.latest_readings(readings).collect()}
    assert latest == {0: (None, "weather_a_2.json"), 1: (6.0, "weather_a_1.json")}
    rev = w.revisions(readings).collect()
    assert [(r["versions"], r["temperature_spread"], r["first_file"], r["last_file"]) for r in rev] == [
        (2, 0.0, "weather_a_1.json", "weather_a_2.json")]


def _land(folder, name, doc, stamp):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        json.dump(doc, f, indent=2)
    os.utime(path, (stamp, stamp))


def _doc(times, temps):
    return {"latitude": 1.0, "longitude": 2.0, "timezone": "Local", "hourly": {
        "time": times, "temperature_2m": temps, "relative_humidity_2m": [50.0] * len(times), "precipitation": [0.0] * len(times)}}


def test_streams_resume_and_late_older_files_do_not_overwrite(spark, scratch):
    landing, ckpt_a, ckpt_b = (os.path.join(scratch, n) for n in ("landing", "ck-a", "ck-b"))
    table_all, table_latest = os.path.join(scratch, "all"), os.path.join(scratch, "latest")
    hours = ["2018-01-01T00:00", "2018-01-01T01:00"]
    _land(landing, "weather_s_20180103T000000Z.json", _doc(hours, [30.0, 31.0]), 1_000_000)
    for _ in range(2):  # a second run with nothing new changes nothing
        ingest_snapshots(spark, landing, table_all, ckpt_a).awaitTermination()
        upsert_latest(spark, landing, table_latest, ckpt_b).awaitTermination()
    # an older snapshot lands late
    _land(landing, "weather_s_20180101T000000Z.json", _doc(hours + ["2018-01-01T02:00"], [10.0, 11.0, 12.0]), 2_000_000)
    ingest_snapshots(spark, landing, table_all, ckpt_a, max_files_per_trigger=1).awaitTermination()
    upsert_latest(spark, landing, table_latest, ckpt_b, max_files_per_trigger=1).awaitTermination()
    stored = SourceTable(spark, table_all).read()
    assert stored.count() == 5
    assert stored.select("_source_file").distinct().count() == 2
    latest = {r["observed_at"].hour: (r["temperature_c"], r["_source_file"]) for r in spark.read.parquet(table_latest).collect()}
    assert latest == {0: (30.0, "weather_s_20180103T000000Z.json"), 1: (31.0, "weather_s_20180103T000000Z.json"),
                      2: (12.0, "weather_s_20180101T000000Z.json")}


def test_daily_sales_stream_equals_batch_after_restart(spark, scratch):
    t = staged(
        spark,
        orders=[order("o1", "c", purchase="2017-01-01 10:00:00"), order("o2", "c", purchase="2017-01-02 10:00:00"),
                order("o3", "c", status="canceled"), order("o4", "c", purchase="")],
        items=[(o, str(i), "p", "s", "x", price, "1") for i, (o, price) in enumerate(
            [("o1", "1.10"), ("o1", "2.20"), ("o2", "3.30"), ("o3", "9.99"), ("o4", "9.99"), ("o9", "9.99"), ("o2", "")])],
    )
    landing = os.path.join(scratch, "items")
    items = t["order_items"]
    table, ckpt = os.path.join(scratch, "daily"), os.path.join(scratch, "ck")
    for part in range(2):
        items.where(F.col("order_item_id").cast("int") % 2 == part).write.mode("append").parquet(landing)
        daily_sales_stream(spark, landing, items.schema, t["shop_orders"], table, ckpt, max_files_per_trigger=1).awaitTermination()
    got = sorted((r["day"], r["items"], r["sales"]) for r in spark.read.parquet(table).collect())
    want = sorted(map(tuple, daily_totals(items, t["shop_orders"]).collect()))
    assert got == want == [(dt.date(2017, 1, 1), 2, Decimal("3.30")), (dt.date(2017, 1, 2), 2, Decimal("3.30"))]


def test_totals_are_computed_by_many_tasks_and_written_by_one(spark, scratch):
    def task(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([TaskContext.get().partitionId()] * batch.num_rows)], ["task"])

    table = os.path.join(scratch, "totals")
    write_totals(spark.range(0, 40, 1, 4).mapInArrow(task, "task long"), table)
    assert {r["task"] for r in spark.read.parquet(table).collect()} == {0, 1, 2, 3}
    assert len([f for f in os.listdir(table) if f.endswith(".parquet")]) == 1


def test_incremental_customers_keep_keys_and_match_full_build(spark):
    t = staged(
        spark,
        orders=[order("o1", "c1", purchase="2017-02-01 10:00:00"), order("o2", "c2", purchase="2017-01-01 10:00:00"),
                order("o3", "c3", purchase="2017-03-01 10:00:00"), order("o4", "c4", purchase=None)],
        buyers=[("c1", "zed", "1", "first", "A"), ("c2", "amy", "1", "amy-1", "B"), ("c3", "amy", "1", "amy-2", "C"),
                ("c4", "bob", "1", "bob-1", "D")],
    )
    cand = customer_candidates(t["shop_orders"], t["buyers"])
    month = F.trunc(F.to_date("_purchased_at"), "month")
    dim = None
    for m in ["2017-01-01", "2017-02-01", "2017-03-01"]:
        dim = upsert_customers(dim, cand.where(month == F.lit(m).cast("date")))
        dim = spark.createDataFrame(dim.collect(), dim.schema)
    again = upsert_customers(dim, cand.where(month == F.lit("2017-03-01").cast("date")))
    dim = upsert_customers(dim, cand.where(F.col("_purchased_at").isNull()))
    keys = {r["customer_unique_id"]: (r["customer_key"], r["customer_city"]) for r in dim.collect()}
    assert keys == {"amy": (1, "amy-2"), "zed": (2, "first"), "bob": (3, "bob-1")}
    assert sorted(map(tuple, again.collect())) == sorted(
        map(tuple, upsert_customers(spark.createDataFrame(again.collect(), again.schema), cand.where(month == F.lit("2017-03-01").cast("date"))).collect()))
    full = {r["customer_unique_id"]: r["customer_city"] for r in dims.customer_locations(t["shop_orders"], t["buyers"]).collect()}
    assert {k: v[1] for k, v in keys.items()} == full


def test_daily_load_is_idempotent_and_keeps_other_files(spark, scratch):
    from emporium.jobs.weather import load_latest_snapshots

    table = os.path.join(scratch, "readings")
    first = _snap(spark, [
        ("weather_a_20180101T000000Z.json", 1.0, 2.0, _hourly(["2018-01-01T00:00", "2018-01-01T01:00"], [1.0, 2.0])),
        ("weather_b_20180101T000000Z.json", 5.0, 6.0, _hourly(["2018-01-01T00:00"], [9.0])),
    ])
    got = load_latest_snapshots(spark, first, table).count()
    again = load_latest_snapshots(spark, first.unionByName(first), table).count()
    assert got == again == 3
    assert SourceTable(spark, table).read().count() == 3
    newer = first.unionByName(_snap(spark, [
        ("weather_a_20180102T000000Z.json", 1.0, 2.0, _hourly(["2018-01-01T01:00", "2018-01-01T02:00"], [2.5, 3.0])),
    ]))
    loaded = {r["_source_file"] for r in load_latest_snapshots(spark, newer, table).collect()}
    assert loaded == {"weather_a_20180102T000000Z.json", "weather_b_20180101T000000Z.json"}
    stored = SourceTable(spark, table).read()
    assert stored.count() == 5
    assert stored.select("_loaded_at").distinct().count() >= 2
    with pytest.raises(FileNotFoundError):
        load_latest_snapshots(spark, first.limit(0), os.path.join(scratch, "empty"))


def test_daily_load_from_landed_documents(spark, scratch):
    from emporium.jobs.weather import load_latest_landed_documents

    landing = os.path.join(scratch, "landing")
    _land(landing, "weather_s_20180101T000000Z.json", _doc(["2018-01-01T00:00"], [1.0]), 1_000_000)
    _land(landing, "weather_s_20180102T000000Z.json", _doc(["2018-01-01T00:00", "2018-01-01T01:00"], [2.0, 3.0]), 2_000_000)
    rows = load_latest_landed_documents(spark, landing, os.path.join(scratch, "readings")).collect()
    assert {r["_source_file"] for r in rows} == {"weather_s_20180102T000000Z.json"}
    assert sorted(r["temperature_c"] for r in rows) == [2.0, 3.0]


def test_documents_overtaken_on_the_day_they_landed_are_never_loaded(spark, scratch):
    from emporium.jobs.weather import load_landed_documents

    # Sites, names and readings are made up for the test.
    hourly = '{"time": ["2018-01-01T00:00", "2018-01-01T01:00"], "temperature_2m": [1.5, null], "relative_humidity_2m": [50, 51], "precipitation": [0, 0]}'
    landed = [("2018-01-01", "weather_a_20180101T00Z.json"), ("2018-01-01", "weather_a_20180101T06Z.json"), ("2018-01-03", "weather_a_20180103T00Z.json"),
              ("2018-01-04", "weather_a_20180102T00Z.json"), ("2018-01-04", "weather_b_1_20180101T00Z.json")]
    folder = os.path.join(scratch, "landed")
    rows = [(f'{{"latitude": 1.0, "longitude": 2.0,\n "timezone": "UTC", "hourly": {hourly}}}', *x) for x in landed]
    spark.createDataFrame(rows, "value string, landed_on string, file_name string").write.partitionBy("landed_on", "file_name").text(folder)
    for _ in range(2):
        found = load_landed_documents(spark, folder, os.path.join(scratch, "readings")).collect()
        assert sorted((r["_source_file"], r["temperature_c"] is None) for r in found) == [(landed[k][1], x) for k in (1, 2, 4) for x in (False, True)]
    spark.createDataFrame([('{"latitude": "north"', "2018-01-05", "weather_c_1.json")], "value string, landed_on string, file_name string").write.mode("append").partitionBy("landed_on", "file_name").text(folder)
    with pytest.raises(Exception, match="(?i)malformed"):
        load_landed_documents(spark, folder, os.path.join(scratch, "readings"))


def test_a_site_is_loaded_only_on_days_on_which_something_landed_for_it(spark, scratch):
    from emporium.jobs.weather import load_landed_documents

    # Sites and readings are made up for the test.
    document = '{"latitude": 1.0, "longitude": 2.0, "timezone": "UTC", "hourly": {"time": ["2018-01-01T00:00"], "temperature_2m": [1.5], "relative_humidity_2m": [50], "precipitation": [0]}}'
    landed = [("2018-01-01", "weather_a_20180101.json"), ("2018-01-01", "weather_b_20180101.json"), ("2018-01-02", "weather_a_20180102.json"), ("2018-01-03", "weather_a_20180103.json")]
    folder, table = os.path.join(scratch, "landed"), os.path.join(scratch, "readings")
    spark.createDataFrame([(document, *x) for x in landed], "value string, landed_on string, file_name string").write.partitionBy("landed_on", "file_name").text(folder)
    assert sorted(r["_source_file"] for r in load_landed_documents(spark, folder, table).collect()) == sorted(name for _, name in landed)
    assert spark.read.parquet(os.path.join(table, "rows")).count() == 4
