"""Publishing whole builds of the star in one switch.

A build lies in folders of its own.  Publishing it writes one small list that
names the folder of each table, under the next number.  Readers follow the
newest complete list, so all six tables change at once: a reader finds the last
good star or the new one, never a mix of both and never none.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from emporium.plans import quality as q
from emporium.plans import warehouse as wh
from emporium.session import matching_paths


class PublishedStar:
    """The star that readers of the folder ``root`` find."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.lists = spark, os.path.join(root, "published")

    def _newest(self) -> str | None:
        # Spark writes this mark last, so a list without it is not complete.
        marks = matching_paths(self.spark, os.path.join(self.lists, "*", "_SUCCESS"))
        return os.path.dirname(marks[-1]) if marks else None

    def read(self, with_layout: bool = False) -> dict[str, DataFrame] | None:
        """The tables of the newest published build, or None before the first."""
        newest = self._newest()
        if newest is None:
            return None
        paths = {r["table_name"]: r["path"] for r in self.spark.read.parquet(newest).collect()}
        return {name: wh.read_table(self.spark, name, paths[name], with_layout) for name in wh.STAR_TABLES}

    def publish(self, staged: dict[str, DataFrame], paths: dict[str, str]) -> None:
        """Gate the build whose tables lie at ``paths``, then switch readers to it.

        A failed gate raises and changes nothing.  Of two builds published at
        the same time, one fails, as both would take the same number.
        """
        newest = self._newest()
        q.quality_gate(wh.gate_summary(staged, {name: wh.read_table(self.spark, name, paths[name]) for name in wh.STAR_TABLES}))
        number = int(os.path.basename(newest)) + 1 if newest else 1
        rows = self.spark.createDataFrame([(name, paths[name]) for name in wh.STAR_TABLES], "table_name string, path string")
        rows.coalesce(1).write.parquet(os.path.join(self.lists, f"{number:012d}"))


def table_paths(root: str) -> dict[str, str]:
    """Where a build under ``root`` keeps each table."""
    return {name: os.path.join(root, name) for name in wh.STAR_TABLES}
