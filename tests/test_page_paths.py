"""Frequent page paths against a count of every part of every session."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest
from shop_data import data_dir

from basketry import schemas
from basketry.functions.timeparse import parse_iso
from basketry.operators.page_paths import frequent_page_paths
from basketry.sources.tables import ShopTables


def every_path(sessions, min_share):
    rows = {r["session_id"]: r for r in sessions.collect()}
    valid = {r[0] for r in sessions.selectExpr("explode(page_views.timestamp) AS t").distinct().where(parse_iso("t").isNotNull()).collect()}
    seen, bought = Counter(), Counter()
    for r in rows.values():
        order = sorted(enumerate(r["page_views"] or []), key=lambda x: (x[1]["timestamp"] not in valid, x[1]["timestamp"] if x[1]["timestamp"] in valid else "", x[0]))
        pages = [v["page_type"] for _, v in order]
        parts = {tuple(pages[i:j]) for i in range(len(pages)) for j in range(i + 1, len(pages) + 1)}
        parts = {p for p in parts if None not in p}
        seen.update(parts)
        if r["conversion_status"] == "converted":
            bought.update(parts)
    return {p: (len(p), n, bought[p], bought[p] / n) for p, n in seen.items() if n >= Decimal(str(min_share)) * len(rows)}


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_shop_sessions(spark, name):
    sessions = ShopTables(spark, data_dir(name)).sessions
    found = {tuple(r["path"]): tuple(r)[1:] for r in frequent_page_paths(sessions).collect()}
    assert found == every_path(sessions, 0.01) and len(found) > 50


def test_missing_pages_and_times(spark):
    # Sessions made up for this test.
    view = lambda at, page: (at, page, None, None, 1)
    views = [
        [view("2024-01-01T00:00:02", "b"), view("soon", "c"), view("2024-01-01T00:00:01", "a")],
        [view("2024-01-01T00:00:01", "a"), view("2024-01-01T00:00:01", None), view("2024-01-01T00:00:01", "b")],
        [], None,
    ]
    rows = [(f"s{i}", "u", "x", "x", 1, None, None, [], v, {}, "converted" if i == 0 else "browsed", None) for i, v in enumerate(views)]
    sessions = spark.createDataFrame(rows + rows[:1], schemas.SESSIONS)
    found = {tuple(r["path"]): (r["sessions"], r["converted"]) for r in frequent_page_paths(sessions, 0.25).collect()}
    assert found == {("a",): (2, 1), ("b",): (2, 1), ("c",): (1, 1), ("a", "b"): (1, 1), ("b", "c"): (1, 1), ("a", "b", "c"): (1, 1)}
    assert frequent_page_paths(sessions.limit(0)).count() == 0
