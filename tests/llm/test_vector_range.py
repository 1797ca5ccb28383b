"""Vectors with components near the ends of the range of doubles."""

from __future__ import annotations

import pytest

from emporium.llm import vector_search


def test_very_large_and_very_small_components(spark):
    rows = [(0, [1e200, 1e200]), (1, [3e-200, 4e-200]), (2, [1.0, 0.0]), (3, [-1e300, 1e-300]), (4, [0.0, 0.0]), (5, [float("inf"), 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest(vectors, vectors.where("vec_id = 0")).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == [1, 2, 3]
    assert [r["score"] for r in found] == pytest.approx([7 / 50**0.5, 0.5**0.5, -(0.5**0.5)])
