"""Keys, ranking, gap filling and diffs on small hand-made frames."""

from __future__ import annotations

from pyspark.sql import functions as F

from emporium.operators import group_numbers, latest_per_key, surrogate_key, table_diff, top_n_with_ties


def test_surrogate_keys_dense_and_partition_independent(spark):
    ids = [f"{i:05x}" for i in range(0, 3000, 7)] + ["", "Z", "a", "é"]
    one = surrogate_key(spark.createDataFrame([(i,) for i in ids], "id string").coalesce(1), ["id"], "k", num_ranges=1)
    many = surrogate_key(spark.createDataFrame([(i,) for i in ids], "id string").repartition(7), ["id"], "k", num_ranges=5)
    a = {r["id"]: r["k"] for r in one.collect()}
    b = {r["id"]: r["k"] for r in many.collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, len(ids) + 1))
    # keys follow binary string order
    assert [i for i, _ in sorted(a.items(), key=lambda kv: kv[1])] == sorted(ids, key=lambda s: s.encode())


def test_surrogate_key_on_empty_input(spark):
    df = spark.createDataFrame([], "id string")
    assert surrogate_key(df, ["id"], "k").count() == 0


def test_latest_per_key_prefers_first_in_order(spark):
    rows = [("p", 3, "b", "late"), ("p", 3, "a", "tie-small-id"), ("p", 1, "c", "early"), ("q", None, "x", "only")]
    df = spark.createDataFrame(rows, "k string, t int, id string, v string")
    out = latest_per_key(df, ["k"], [F.coalesce(-F.col("t"), F.lit(1 << 30)), F.col("id")], ["v"])
    assert {r["k"]: r["v"] for r in out.collect()} == {"p": "tie-small-id", "q": "only"}


def test_top_n_keeps_ties_and_null_ranks_first(spark):
    rows = [(1, c, s) for c, s in [("a", 70), ("b", 60), ("c", 50), ("d", 40), ("e", 30), ("f", 30), ("g", 10)]]
    rows.append((2, "n", None))
    rows.append((2, "m", 5))
    df = spark.createDataFrame(rows, "y int, c string, s int")
    got = top_n_with_ties(df, ["y"], "s", 5).collect()
    assert sorted(r["c"] for r in got if r["y"] == 1) == ["a", "b", "c", "d", "e", "f"]
    assert {r["c"]: r["position"] for r in got if r["y"] == 2} == {"n": 1, "m": 2}


def test_table_diff_ignores_surrogate_keys(spark):
    a = spark.createDataFrame([(1, "x", "rio"), (2, "y", "sao")], "k int, id string, city string")
    b = spark.createDataFrame([(9, "x", "rio"), (8, "y", "salvador")], "k int, id string, city string")
    d = table_diff(a, b, ignore=["k"]).collect()
    assert sorted((r["id"], r["city"], r["side"]) for r in d) == [("y", "salvador", "right_only"), ("y", "sao", "left_only")]
    assert table_diff(a, a, ignore=["k"]).count() == 0


def test_consecutive_pairs_match_a_window_even_with_one_huge_group(spark):
    from pyspark.sql import Window

    from emporium.operators import consecutive_pairs

    rows = [("hot", i % 97, f"o{i:04d}") for i in range(600)] + [(f"p{i}", i, f"x{i}") for i in range(50)]
    rows += [("two", 5, "b"), ("two", 5, "a")]
    df = spark.createDataFrame(rows, "g string, t int, id string").repartition(5)
    got = sorted(tuple(r) for r in consecutive_pairs(df, ["g"], ["t", "id"], []).select("g", "t", "id", "prev_t", "prev_id").collect())
    w = Window.partitionBy("g").orderBy("t", "id")
    want = sorted(
        tuple(r)
        for r in df.select("g", "t", "id", F.lag("t").over(w).alias("pt"), F.lag("id").over(w).alias("pi"))
        .where(F.col("pi").isNotNull())
        .collect()
    )
    assert got == want


def test_resolve_keys_and_star_join(spark):
    from emporium.operators import resolve_keys, star_join
    from emporium.plans.dimensions import dim_date

    fact = spark.createDataFrame([("o1", "p1", 20170102), ("o2", "ghost", 20170103)], "order_id string, product_id string, purchase_date_key int")
    products = spark.createDataFrame([(10, "p1", "toys")], "product_key long, product_id string, category string")
    keyed = resolve_keys(fact, [(products, "product_id", "product_key")])
    assert [tuple(r) for r in keyed.select("order_id", "product_key").collect()] == [("o1", 10)]
    joined = star_join(keyed, [(products, "product_key", ["category"])], dim_date(spark, "2017-01-01", "2017-01-31"), calendar_columns=["day_name"])
    assert [tuple(r) for r in joined.select("order_id", "category", "day_name").collect()] == [("o1", "toys", "Monday")]


def test_table_diff_finds_planted_differences_and_multiplicities(spark):
    from emporium.operators.diff import differing_buckets

    a = spark.range(5000).selectExpr("id", "if(id % 7 = 0, null, cast(id as string)) AS v", "id / 3 AS x")
    b = a.where("id <> 17").repartition(5).unionByName(a.where("id = 20")).unionByName(a.where("id = 21").withColumn("v", F.lit("new")))
    assert differing_buckets(a, a.repartition(3)) == []
    assert table_diff(a, a.repartition(3), keep_duplicates=True).count() == 0
    assert sorted((r["id"], r["v"], r["side"]) for r in table_diff(a, b, keep_duplicates=True).collect()) == [(17, "17", "left_only"), (20, "20", "right_only"), (21, "new", "right_only")]
    assert sorted((r["id"], r["side"]) for r in table_diff(a, b).collect()) == [(17, "left_only"), (21, "right_only")]
    assert table_diff(a, a.limit(0)).count() == 5000


def test_group_numbers_are_dense_over_ranges_and_mark_the_first_row(spark):
    rows = [(f"k{i % 7}" if i % 8 else None, i) for i in range(60)]
    df = spark.createDataFrame(rows, "k string, n int").repartition(5)
    found = group_numbers(df, "k", F.col("k"), [F.col("n").desc()], ["n"], "number", "first").collect()
    keys = sorted({k for k, _ in rows}, key=lambda k: k or "")
    assert sorted((r["n"], r["k"], r["number"]) for r in found) == [(n, k, keys.index(k) + 1) for k, n in sorted(rows, key=lambda r: r[1])]
    assert {r["k"]: r["n"] for r in found if r["first"]} == {k: max(n for x, n in rows if x == k) for k in keys}
    assert sum(r["first"] for r in found) == len(keys)
