"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.session import scratch_path


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest member) for every node of ``edges`` (a, b).

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its smallest one, then each node keeps only its smallest
    neighbour and links the others to that.  Both are a grouped minimum and a
    join, so a node with very many neighbours is pre-aggregated and its join
    can be split.  Each round is written to the shared folder, which cuts the
    lineage.  The number of rounds grows with the logarithm of a component's size.
    """
    spark = edges.sparkSession
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        handed = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = handed.groupBy("a").agg(F.min("b").alias("m"))
        others = handed.join(smallest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        path = scratch_path(spark, "components")
        others.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct().write.parquet(path)
        edges = spark.read.parquet(path)
        now = tuple(edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before or not now[0]:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
