"""Approximate analyses and the regression against brute-force answers on the tables."""

from __future__ import annotations

import os

import numpy as np
import pytest

from emporium.jobs import analytics
from tests.oracle import duck


def test_top_products_are_the_most_sold(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    got = analytics.approx_top_products(spark, src).collect()
    counts = dict(duck(src).execute("SELECT product_id, count(*) FROM order_items GROUP BY 1").fetchall())
    total = sum(counts.values())
    c20 = sorted(counts.values(), reverse=True)[19]
    assert len(got) == 20
    assert all(abs(r["approx_items"] - counts[r["product_id"]]) <= 0.001 * total for r in got)
    chosen = {r["product_id"] for r in got}
    assert all(p in chosen for p, c in counts.items() if c > c20 + 0.002 * total)
