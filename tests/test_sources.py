"""Raw CSV reading and staging, snapshot documents and the landing audit."""

from __future__ import annotations

import json
import os

import pytest

from emporium.functions import CSV_NULL_TOKENS
from emporium.sources.csv import csv_raw_scan, stage_directory, staging_table_name
from emporium.sources.landing import landing_audit
from emporium.sources.snapshots import json_document_scan, latest_snapshot
from emporium.plans.weather import SNAPSHOT_SCHEMA


def test_csv_keeps_text_and_survives_quotes_newlines_and_bom(spark, scratch):
    path = os.path.join(scratch, "t.csv")
    with open(path, "w", encoding="utf-8-sig", newline="") as f:
        f.write('id,zip,note\n')
        f.write('1,01001,"two\nlines, with ""quotes"""\n')
        f.write('2, 7 ,""\n')
        f.write('3,,NA\n')
    rows = csv_raw_scan(spark, path).orderBy("id").collect()
    assert csv_raw_scan(spark, path).columns == ["id", "zip", "note"]
    assert [tuple(r) for r in rows] == [("1", "01001", 'two\nlines, with "quotes"'), ("2", " 7 ", None), ("3", None, None)]


def test_every_csv_null_token_becomes_null_quoted_or_not(spark, scratch):
    path = os.path.join(scratch, "tokens.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("v,w\n")
        for tok in CSV_NULL_TOKENS:
            f.write(f'{tok},"{tok}"\n')
        f.write(' ," "\n')
    rows = csv_raw_scan(spark, path).collect()
    assert sum(1 for r in rows if r["v"] is None and r["w"] is None) == len(CSV_NULL_TOKENS)
    assert [tuple(r) for r in rows if r["v"] is not None] == [(" ", " ")]


def test_stage_directory_names_counts_and_reruns(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    for name, body in {"shop_orders_dataset.csv": "a,b\n1,2\n3,4\n", "sellers.csv": "s\nx\n"}.items():
        with open(os.path.join(src, name), "w") as f:
            f.write(body)
    dest = os.path.join(scratch, "staging")
    first = sorted(map(tuple, stage_directory(spark, src, dest, prefix="shop_").collect()))
    assert first == [("shop_orders", 2), ("shop_sellers", 1)]
    assert sorted(map(tuple, stage_directory(spark, src, dest, prefix="shop_").collect())) == first
    staged = spark.read.parquet(os.path.join(dest, "shop_orders"))
    assert {r["_source_file"] for r in staged.collect()} == {"shop_orders_dataset.csv"}
    assert staging_table_name("x_dataset.csv") == "x" and staging_table_name("x_dataset_dataset.csv") == "x_dataset"


def test_stage_directory_without_csv_fails(spark, scratch):
    empty = os.path.join(scratch, "empty")
    os.makedirs(empty)
    with pytest.raises(FileNotFoundError):
        stage_directory(spark, empty, os.path.join(scratch, "out"))


def _doc(times, temps):
    return {"latitude": -1.5, "longitude": 2.5, "timezone": "Local", "hourly": {
        "time": times, "temperature_2m": temps, "relative_humidity_2m": [50.0] * len(times), "precipitation": [0.0] * len(times)}}


def test_snapshot_documents_and_newest_file(spark, scratch):
    for name, doc in {
        "weather_s_20180101T000000Z.json": _doc(["2018-01-01T00:00"], [1.0]),
        "weather_s_20180102T000000Z.json": _doc(["2018-01-01T00:00", "2018-01-01T01:00"], [2.0, None]),
    }.items():
        with open(os.path.join(scratch, name), "w") as f:
            json.dump(doc, f, indent=2)
    docs = json_document_scan(spark, scratch, SNAPSHOT_SCHEMA)
    assert docs.count() == 2
    assert [r["file_name"] for r in latest_snapshot(docs).collect()] == ["weather_s_20180102T000000Z.json"]
    with pytest.raises(FileNotFoundError):
        latest_snapshot(docs.limit(0))


def test_landing_audit_reports_missing_and_truncated(spark):
    rows = [
        ("exports/b1/orders_dataset.csv", "source", 10),
        ("raw/marketplace/orders/orders_dataset.csv", "landed", 10),
        ("exports/b1/items_dataset.csv", "source", 20),
        ("raw/marketplace/items/items_dataset.csv", "landed", 19),
        ("exports/b1/pay (1).csv", "source", 0),
        ("exports/b1/pay (1).csv", "source", 0),
        ("exports/b2/empty.csv", "source", 0),
        ("raw/marketplace/empty/empty.csv", "landed", 0),
    ]
    listing = spark.createDataFrame(rows, "path string, listing string, size_bytes long")
    got = sorted((r["source_path"], r["expected_path"], r["landed_bytes"], r["problem"]) for r in landing_audit(listing).collect())
    assert got == [
        ("exports/b1/items_dataset.csv", "raw/marketplace/items/items_dataset.csv", 19, "size_mismatch"),
        ("exports/b1/pay (1).csv", "raw/marketplace/pay (1)/pay (1).csv", None, "missing"),
    ]


def test_insert_if_absent_adds_only_new_keys_once(spark):
    from emporium.sources.sinks import insert_if_absent

    target = spark.createDataFrame([(1, "a")], "k int, v string")
    rows = spark.createDataFrame([(1, "changed"), (2, "b"), (2, "b"), (None, "n")], "k int, v string")
    got = {tuple(r) for r in insert_if_absent(target, rows, ["k"]).collect()}
    assert got == {(None, "n"), (2, "b")}


def test_lineage_keeps_the_exact_file_name(spark, scratch):
    src = os.path.join(scratch, "odd names")
    os.makedirs(src)
    name = "pedidos (cópia) 1_dataset.csv"
    with open(os.path.join(src, name), "w", encoding="utf-8") as f:
        f.write("a\n1\n")
    dest = os.path.join(scratch, "staged")
    got = stage_directory(spark, src, dest).collect()
    assert [(r["table_name"], r["rows"]) for r in got] == [("pedidos (cópia) 1", 1)]
    stored = spark.read.parquet(os.path.join(dest, "pedidos (cópia) 1")).first()
    assert stored["_source_file"] == name


def test_fact_layout_splits_a_hot_month_and_prunes_by_month(spark, scratch):
    from pyspark.sql import functions as F

    from emporium.sources.sinks import write_fact_layout

    hot = spark.range(4000).select((F.lit(20170300) + F.col("id") % 28 + 1).cast("int").alias("purchase_date_key"), F.col("id").alias("product_key"))
    cold = spark.createDataFrame([(20170405, 1), (20170510, 2)], "purchase_date_key int, product_key long")
    path = os.path.join(scratch, "fact")
    write_fact_layout(hot.unionByName(cold), path, "purchase_date_key", ["purchase_date_key", "product_key"], num_ranges=4)
    march = [f for f in os.listdir(os.path.join(path, "purchase_month=2017-03-01")) if f.endswith(".parquet")]
    assert len(march) > 1
    stored = spark.read.parquet(path)
    assert stored.count() == 4002
    pruned = stored.where("purchase_month = DATE'2017-04-01'")
    assert "PartitionFilters: [isnotnull(purchase_month" in pruned._jdf.queryExecution().executedPlan().toString()
    assert pruned.count() == 1


def test_staging_counts_empty_files_and_refuses_clashing_names(spark, scratch):
    src = os.path.join(scratch, "exports")
    os.makedirs(src)
    for name, body in {"a.csv": "x\n1\n", "nothing.csv": ""}.items():
        with open(os.path.join(src, name), "w") as f:
            f.write(body)
    assert sorted(map(tuple, stage_directory(spark, src, os.path.join(scratch, "staged")).collect())) == [("a", 1), ("nothing", 0)]
    with open(os.path.join(src, "a_dataset.csv"), "w") as f:
        f.write("x\n2\n")
    with pytest.raises(ValueError, match="a.csv and .*a_dataset.csv"):
        stage_directory(spark, src, os.path.join(scratch, "again"))


def test_one_quoted_file_is_split_over_many_tasks(spark, scratch):
    import csv
    import random

    from emporium.sources.csv import csv_records

    rng = random.Random(7)
    words = ["plain", 'say "hi"', "two\nlines", "\n", '"', "a,b", "cr\r\nlf", " 007 ", "\n\n\nx", "é" * 50]
    want = [(str(i), "".join(rng.choices(words, k=rng.randint(1, 6)))) for i in range(800)]
    path = os.path.join(scratch, "big.csv")
    with open(path, "w", encoding="utf-8-sig", newline="") as f:
        out = csv.writer(f, lineterminator="\r\n")
        out.writerow(["id", "two\nline name"])
        out.writerows(want)
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    try:
        for size in ("97", "1000", before):
            spark.conf.set(key, size)
            got = csv_raw_scan(spark, path, "source")
            assert got.columns == ["id", "two\nline name", "source"]
            assert sorted((int(r[0]), r[1]) for r in got.collect()) == sorted((int(i), v) for i, v in want)
        spark.conf.set(key, "1000")
        assert spark.read.text(path).rdd.getNumPartitions() > 20
        assert csv_records(spark, path).where("is_header").count() == 1
    finally:
        spark.conf.set(key, before)


def test_only_blocks_with_open_quotes_are_sorted(spark, scratch):
    from emporium.sources.csv import csv_records

    path = os.path.join(scratch, "t.csv")
    with open(path, "w") as f:
        f.write('a,b\n1,"x"\n')
    plan = csv_records(spark, path)._jdf.queryExecution().optimizedPlan().toString().split("\n")
    windows = [i for i, step in enumerate(plan) if "Window [sum(quotes" in step]
    assert windows
    for i in windows:  # the next step that isn't a projection picks the blocks
        assert "Join" in next(step for step in plan[i + 1 :] if "Project" not in step)


def test_a_record_with_too_few_fields_fails_the_read(spark, scratch):
    path = os.path.join(scratch, "short.csv")
    with open(path, "w") as f:
        f.write("a,b\n1,2\n3\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        csv_raw_scan(spark, path).collect()
