"""A table to which files are loaded, where a file that comes again replaces its own rows.

Every load writes its rows to one folder in a few files, however many source
files they come from, and then lists these sources.  The list of live loads
decides what readers see: of each source, the rows of its newest load.  So
nothing that is stored is rewritten, a load that broke off leaves nothing
behind in the results, and repeating a load changes nothing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.session import matching_paths


class SourceTable:
    """The table in the folder ``path``; one load at a time may run."""

    def __init__(self, spark: SparkSession, path: str, source_col: str = "_source_file"):
        self.spark, self.path, self.source_col = spark, path, source_col

    def _lists(self) -> list[str]:
        # Spark writes this mark last, so a list without it is not complete.
        return [os.path.dirname(mark) for mark in matching_paths(self.spark, os.path.join(self.path, "sources", "*", "_SUCCESS"))]

    def replace(self, df: DataFrame) -> None:
        """Load ``df``: its rows replace earlier rows of the same sources, and rows of other sources stay."""
        run = f"run-{uuid.uuid4().hex}"
        rows = os.path.join(self.path, "rows", f"load={run}")
        df.hint("rebalance").write.parquet(rows)
        lists = self._lists()
        number = 1 + int(os.path.basename(lists[-1])) if lists else 1
        loaded = self.spark.read.schema(df.schema).parquet(rows).select(self.source_col).distinct()
        loaded.select("*", F.lit(number).alias("number"), F.lit(run).alias("load")).write.parquet(os.path.join(self.path, "sources", f"{number:012d}"))

    def read(self) -> DataFrame:
        """The live rows.  Before the first load there is nothing to read, which is an error."""
        lists = self._lists()
        if not lists:
            raise FileNotFoundError(f"nothing is loaded to {self.path}")
        key = [self.source_col, "load"]
        sources = self.spark.read.parquet(*lists)
        live = sources.groupBy(self.source_col).agg(F.max_by("load", "number").alias("load"))
        rows = self.spark.read.parquet(os.path.join(self.path, "rows"))
        return rows.join(live, key, "left_semi").drop("load")
