"""Session tables against values written out by hand."""

from __future__ import annotations

from datetime import datetime

import pytest

from basketry import schemas
from basketry.operators import clickstream

START = "2024-01-01T10:00:00"
KEY = f"u1#{START}#s1"
VIEW = (START, "product_detail", "p1", None, 60)
# A made-up session that bought two products, and one that left nothing behind.
BOUGHT = ("s1", "u1", START, "2024-01-01T10:01:30", 90, None, ("mobile", "iOS", None), ["p1"], [VIEW], {"p1": (2, 1.25), "p2": (1, 3.0)}, "converted", "direct")
EMPTY = ("s2", None, None, None, None, None, None, None, None, None, None, None)

CELLS = {
    ("info", "user_id"): "u1",
    ("info", "session_id"): "s1",
    ("info", "start_time"): START,
    ("info", "end_time"): "2024-01-01T10:01:30",
    ("info", "duration_seconds"): "90",
    ("device", "type"): "mobile",
    ("device", "os"): "iOS",
    ("device", "browser"): "",
    ("activity", "viewed_products"): '["p1"]',
    ("activity", "page_views"): (
        '[{"timestamp":"2024-01-01T10:00:00","page_type":"product_detail",'
        '"product_id":"p1","category_id":null,"view_duration":60}]'
    ),
    ("activity", "conversion_status"): "converted",
    ("cart", "contents"): '{"p1":{"quantity":2,"price":1.25},"p2":{"quantity":1,"price":3.0}}',
}
EMPTY_CELLS = dict.fromkeys(CELLS, "") | {
    ("info", "session_id"): "s2",
    ("activity", "viewed_products"): "[]",
    ("activity", "page_views"): "[]",
    ("cart", "contents"): "{}",
}


@pytest.fixture(scope="module")
def sessions(spark):
    return spark.createDataFrame([BOUGHT, EMPTY, BOUGHT], schemas.SESSIONS)


def test_combined_orders(spark, sessions):
    item = ("p1", 1, 4.0, 4.0)
    orders = spark.createDataFrame(
        [
            ("t1", None, "u2", "2024-02-01T00:00:00", [item, item], 8.0, 0.5, 7.5, "card", "shipped"),
            ("t1", None, "u2", "2024-02-01T00:00:00", [item, item], 8.0, 0.5, 7.5, "card", "shipped"),
            ("t2", None, None, "soon", None, None, None, None, None, None),
            ("t3", "s1", "u1", START, [item], 4.0, 0.0, 4.0, "card", "shipped"),
        ],
        schemas.TRANSACTIONS,
    )
    direct = ("t1", "direct", None, "u2", datetime(2024, 2, 1), 7.5, 2)
    rebuilt = ("chk_s1", "session", "s1", "u1", datetime(2024, 1, 1, 10, 1, 30), 5.5, 2)
    found = clickstream.combined_orders(sessions, orders).collect()
    assert sorted(map(tuple, found), key=str) == [rebuilt, direct, direct, ("t2", "direct", None, None, None, None, 0)]
