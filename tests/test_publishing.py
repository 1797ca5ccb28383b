"""Publishing the star: one switch for all tables, and only after the gate."""

from __future__ import annotations

import os

import pytest

from emporium.plans import warehouse as wh
from emporium.plans.publishing import PublishedStar, table_paths
from emporium.plans.quality import QualityGateError
from tests.staged import order, staged


def _sizes(star):
    return {r["table_name"]: r["rows"] for r in wh.table_sizes(star).collect()}


def test_readers_keep_the_last_good_star(spark, scratch):
    def shop(n, spoilt=False):
        ids = range(1, n + 1)
        return staged(
            spark,
            orders=[order(f"o{i}", f"c{i}") for i in ids],
            buyers=[(f"c{i}", f"p{i}", "1", "x", "Y") for i in ids],
            items=[(f"o{i}", "1", "gone" if spoilt and i == 1 else "p", "s", "2017-01-01 00:00:00", "1.00", "0.10") for i in ids],
            payments=[(f"o{i}", "1", "card", "1", "1.10") for i in ids],
            products=[("p", "a", "1")], translation=[("a", "b")], sellers=[("s", "1", "x", "Y")],
        )

    published = PublishedStar(spark, scratch)
    assert published.read() is None
    for build, tables in (("first", shop(2)), ("bad", shop(3, spoilt=True)), ("second", shop(4))):
        root = os.path.join(scratch, "builds", build)
        wh.build_star(spark, tables, root)
        before = published.read()
        if build == "bad":
            with pytest.raises(QualityGateError, match="item_count_and_price"):
                published.publish(tables, table_paths(root))
            assert _sizes(published.read())["fact_payments"] == 2
        else:
            published.publish(tables, table_paths(root))
        if build == "second":
            assert _sizes(before)["fact_order_items"] == 2  # a reader that began earlier still has its whole star
    sizes = _sizes(published.read())
    assert (sizes["fact_order_items"], sizes["fact_payments"], sizes["dim_customer"]) == (4, 4, 4)

    # a list that is not complete, as after a broken-off publication, is passed over
    os.makedirs(os.path.join(scratch, "published", "000000000003"))
    assert _sizes(published.read()) == sizes
