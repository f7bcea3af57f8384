"""Shop rules, generic lookups and SQL over views."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from basketry import schemas
from basketry.functions.timeparse import parse_iso
from basketry.operators import commerce, lookups
from basketry.sources.tables import ShopTables
from shop_data import data_dir


def test_assemble_sessions_round_trip(spark):
    sessions = ShopTables(spark, data_dir("odd")).sessions
    rebuilt = commerce.assemble_sessions(
        commerce.session_page_events(sessions), commerce.session_headers(sessions)
    )
    stored = sessions.dropDuplicates(["session_id"]).where(
        parse_iso("start_time").isNotNull() & F.col("end_time").isNotNull()
    )
    pairs = rebuilt.alias("r").join(stored.alias("s"), "session_id")
    rows = pairs.select(
        F.col("r.end_time").alias("r_end"),
        F.col("s.end_time").alias("s_end"),
        F.col("r.page_views").alias("r_views"),
        F.col("s.page_views").alias("s_views"),
        F.col("r.viewed_products").alias("r_seen"),
        F.array_sort(F.array_distinct("s.viewed_products")).alias("s_seen"),
    ).collect()
    assert rows
    for r in rows:
        assert r.r_end == r.s_end
        assert [v.asDict() for v in r.r_views] == [v.asDict() for v in r.s_views]
        assert r.r_seen == r.s_seen


def test_session_carts_cap_per_addition_and_stock(spark):
    products = spark.createDataFrame(
        [("a", "n", "c", 2.5, 10, True, [], "x"), ("b", "n", "c", 4.0, 4, True, [], "x"),
         ("z", "n", "c", 1.0, 0, True, [], "x")],
        schemas.PRODUCTS,
    )
    adds = spark.createDataFrame(
        [("s1", "a", 5), ("s1", "a", 3), ("s2", "b", 5), ("s2", "b", 3), ("s3", "z", 1)],
        "session_id string, product_id string, quantity long",
    )
    carts = {r.session_id: r.cart_contents for r in commerce.session_carts(adds, products).collect()}
    assert carts["s1"]["a"].quantity == 6 and carts["s1"]["a"].price == 2.5
    assert carts["s2"]["b"].quantity == 4
    assert carts["s3"] == {}


def test_conversion_status_from_evidence(spark):
    """Made-up feed: one session per case of evidence."""
    headers = spark.createDataFrame(
        [(s, "u", "2024-01-01T10:00:00", 60, paid) for s, paid in
         [("s1", True), ("s2", False), ("s3", True), ("s4", True), ("s5", None), ("s6", True)]],
        schemas.SESSION_HEADERS,
    )
    views = spark.createDataFrame(
        [(s, 1, "2024-01-01T10:00:00", page, None) for s, page in
         [("s1", "checkout"), ("s2", "confirmation"), ("s3", "home"), ("s4", "cart"), ("s5", "checkout"), ("s6", "checkout")]],
        schemas.PAGE_VIEW_EVENTS,
    )
    adds = spark.createDataFrame(
        [("s1", 1, "a", 1, ""), ("s2", 1, "a", None, ""), ("s5", 1, "a", 1, ""), ("s6", 1, "a", 0, "")], schemas.CART_ADDS
    )
    products = spark.createDataFrame([("a", "n", "c", 2.5, 10, True, [], "x")], schemas.PRODUCTS)
    built = commerce.build_sessions(headers, views, adds, products)
    got = {r.session_id: (r.conversion_status, r.cart_units, r.cart_value) for r in built.collect()}
    assert got == {
        "s1": ("converted", 1, 2.5), "s2": ("abandoned", 0, 0.0), "s3": ("browsed", 0, 0.0),
        "s4": ("browsed", 0, 0.0), "s5": ("abandoned", 1, 2.5), "s6": ("converted", 0, 0.0),
    }
    [order] = commerce.session_orders(built).collect()
    assert (order.transaction_id, order.timestamp, order.subtotal) == ("chk_s1", "2024-01-01T10:01:00", 2.5)
    assert [tuple(x) for x in order["items"]] == [("a", 1, 2.5, 2.5)]


def test_order_totals_rounding(spark):
    orders = spark.createDataFrame(
        [("t1", [{"product_id": "a", "quantity": 1, "unit_price": 20.0, "subtotal": 20.0},
                 {"product_id": "b", "quantity": 1, "unit_price": 13.3, "subtotal": 13.3}], 0.15)],
        "transaction_id string, items array<struct<product_id:string,quantity:bigint,unit_price:double,subtotal:double>>, rate double",
    )
    r = commerce.order_totals(orders, F.col("rate")).first()
    assert (r.subtotal, r.discount, r.total) == (33.3, 5.0, 28.3)


def test_lookup_embed_gives_empty_arrays(spark):
    left = spark.createDataFrame([("c1",), ("c2",)], "category_id string")
    right = spark.createDataFrame([("p1", "c1"), ("p2", "c1")], "product_id string, category_id string")
    got = {r.category_id: sorted(x.product_id for x in r.products) for r in
           lookups.lookup_embed(left, right, "category_id", "category_id", "products").collect()}
    assert got == {"c1": ["p1", "p2"], "c2": []}


def test_lookup_helpers_and_sql_over_views(spark):
    root = data_dir("odd")
    tx = ShopTables(spark, root).transactions
    raw = pd.read_parquet(f"{root}/shop_transactions.parquet")
    assert lookups.lookup_by_key(tx, "user_id", "user_00000001").count() == int((raw.user_id == "user_00000001").sum())
    expected = sum(
        1 for items in raw["items"] if items is not None and any(i["product_id"] == "prod_00000002" for i in items)
    )
    assert lookups.rows_with_array_member(tx, "items.product_id", "prod_00000002").count() == expected
    n = lookups.sql_over_views(spark, {"orders": tx}, "SELECT COUNT(*) AS n FROM {orders}").first().n
    assert n == len(raw)
