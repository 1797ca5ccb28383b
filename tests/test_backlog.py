"""The order backlog against a count of every order on every day."""

from __future__ import annotations

import os

import pytest

from emporium.jobs.backlog import ORDER_BACKLOG_BY_DAY_SQL, order_backlog_by_day
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_backlog_matches_sql(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    assert_same(order_backlog_by_day(spark, src), duck(src), ORDER_BACKLOG_BY_DAY_SQL)
