"""Hand-made cases whose answers are worked out by hand.

The shop below is made up for these tests: one category whose name holds a
comma, products with an unknown category or never sold, an unknown user and
product, a repeated order row, an unparsable time and an empty basket.
"""

from __future__ import annotations

import pytest

from basketry import schemas
from basketry.operators import (
    baskets,
    catalog,
    clickstream,
    quality,
    reports,
    stock,
)


def _item(p, qty, sub):
    return {"product_id": p, "quantity": qty, "unit_price": sub / qty, "subtotal": sub}


@pytest.fixture(scope="module")
def shop(spark):
    categories = spark.createDataFrame([("c1", "Pots, Pans", [])], schemas.CATEGORIES)
    products = spark.createDataFrame(
        [
            ("p1", "Pan", "c1", 10.0, 5, True, [], "2024-01-01T00:00:00"),
            ("p2", "Pot", "c1", 5.0, 5, True, [], "2024-01-01T00:00:00"),
            ("p3", "Lid", "c9", 7.0, 5, True, [], "2024-01-01T00:00:00"),
            ("p4", "Whisk", "c1", 3.0, 5, False, [], "2024-01-01T00:00:00"),
        ],
        schemas.PRODUCTS,
    )
    users = spark.createDataFrame(
        [
            ("u1", None, "2024-01-05T00:00:00", None),
            ("u2", None, "2024-02-05T00:00:00", None),
            ("u3", None, "2024-02-06T00:00:00", None),
        ],
        schemas.USERS,
    )
    t3 = ("t3", None, "u2", "2024-04-02T10:00:00", [_item("p3", 1, 7.0)], 7.0, 0.0, 7.0, "paypal", "completed")
    transactions = spark.createDataFrame(
        [
            ("t1", None, "u1", "2024-03-31T23:59:59",
             [_item("p1", 2, 20.0), _item("p2", 1, 5.0), _item("p1", 1, 10.0)], 35.0, 3.5, 31.5, "paypal", "completed"),
            ("t2", None, "u1", "2024-04-01T00:00:00",
             [_item("p2", 1, 5.0), _item("p1", 1, 10.0)], 15.0, 0.75, 14.25, "paypal", "completed"),
            t3,
            t3,
            ("t4", None, "u9", "2024-04-03T10:00:00", [_item("p9", 1, 3.0)], 3.0, 0.0, 3.0, "paypal", "completed"),
            ("t5", None, "u2", "not-a-date", [], 1.0, 0.0, 1.0, "paypal", "processing"),
        ],
        schemas.TRANSACTIONS,
    )
    return {"categories": categories, "products": products, "users": users, "transactions": transactions}


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_top_products(shop):
    df = reports.top_products(shop["transactions"], shop["products"])
    assert rows(df, "product_id", "category_id", "total_quantity_sold", "total_item_revenue", "transaction_count") == [
        ("p1", "c1", 4, 40.0, 2),
        ("p2", "c1", 2, 10.0, 2),
        ("p3", "c9", 2, 14.0, 1),
        ("p9", None, 1, 3.0, 1),
    ]


def test_category_revenue_keeps_unknowns(shop):
    df = reports.category_revenue(shop["transactions"], shop["products"], shop["categories"])
    assert rows(df, "category_id", "category_name", "total_revenue", "total_quantity_sold", "transaction_count") == [
        ("c1", "Pots, Pans", 50.0, 6, 2),
        ("c9", None, 14.0, 2, 1),
        (None, None, 3.0, 1, 1),
    ]


def test_doc_category_revenue_drops_unknowns(shop):
    df = reports.doc_category_revenue(shop["transactions"], shop["products"], shop["categories"])
    assert rows(df, "category_id", "total_revenue", "total_quantity_sold") == [("c1", 50.0, 6)]


def test_user_segments_half_cent_mean_rounds_up(shop):
    df = reports.user_segments(shop["transactions"])
    assert rows(df, "user_id", "transaction_count", "total_spent", "average_order_value", "segment") == [
        ("u1", 2, 45.75, 22.88, "Low Value"),
        ("u2", 2, 15.0, 5.0, "Low Value"),
        ("u9", 1, 3.0, 3.0, "Low Value"),
    ]


def test_doc_user_segments_counts_rows(shop):
    df = reports.doc_user_segments(shop["transactions"])
    assert rows(df, "user_id", "transaction_count", "total_spent") == [
        ("u1", 2, 45.75),
        ("u2", 3, 15.0),
        ("u9", 1, 3.0),
    ]


def test_product_affinity(shop):
    df = baskets.product_affinity(shop["transactions"], shop["products"])
    assert rows(df, "product_a", "product_b", "times_bought_together") == [("p1", "p2", 2)]


def test_cohort_analysis(shop):
    df = reports.cohort_analysis(shop["transactions"], shop["users"])
    assert rows(df, "registration_month", "transaction_month", "active_users", "transaction_count", "revenue") == [
        (None, "2024-04", 1, 1, 3.0),
        ("2024-01", "2024-03", 1, 1, 31.5),
        ("2024-01", "2024-04", 1, 1, 14.25),
        ("2024-02", None, 1, 1, 1.0),
        ("2024-02", "2024-04", 1, 1, 14.0),
    ]


def test_monthly_revenue(shop):
    df = reports.monthly_revenue_sql(shop["transactions"])
    assert rows(df, "revenue_month", "transaction_count", "total_revenue", "average_transaction_value") == [
        (None, 1, 1.0, 1.0),
        ("2024-03", 1, 31.5, 31.5),
        ("2024-04", 3, 31.25, 7.81),
    ]


@pytest.mark.parametrize("orders,segment", [(4, "Low Value"), (5, "Medium Value"), (15, "Medium Value"), (16, "High Value")])
def test_segment_boundaries(spark, orders, segment):
    tx = spark.createDataFrame(
        [(f"t{i}", None, "u", "2024-01-01T00:00:00", [], 1.0, 0.0, 1.0, "paypal", "completed") for i in range(orders)],
        schemas.TRANSACTIONS,
    )
    assert reports.user_segments(tx).first()["segment"] == segment


def test_top_k_ties_keep_smaller_key(spark):
    tx = spark.createDataFrame(
        [(f"t{i}", None, "u", "2024-01-01T00:00:00", [_item(p, 1, 1.0)], 1.0, 0.0, 1.0, "paypal", "completed")
         for i, p in enumerate(["b", "a", "c"])],
        schemas.TRANSACTIONS,
    )
    assert [r.product_id for r in reports.doc_product_popularity(tx, k=2).collect()] == ["a", "b"]


def test_validation_reasons_and_repeats(shop):
    df = quality.transaction_validation(shop["transactions"], shop["users"], shop["products"])
    # p3 exists (only its category is unknown), so the second copy of t3 is a repeat.
    assert sorted(rows(df, "transaction_id", "reason")) == [
        ("t3", "repeated_row"),
        ("t4", "unknown_user"),
        ("t5", "bad_timestamp"),
    ]


def test_dedupe_keeps_most_advanced_status(spark):
    base = ("t1", None, "u", "2024-01-01T00:00:00", [], 1.0, 0.0, 1.0, "paypal")
    tx = spark.createDataFrame(
        [(*base, "processing"), (*base, "shipped"), (*base, "shipped")], schemas.TRANSACTIONS
    )
    out = quality.dedupe_transactions(tx).first()
    assert (out.status, out.copies) == ("shipped", 3)


def test_order_totals_check(spark):
    tx = spark.createDataFrame(
        [("t1", None, "u", "2024-01-01T00:00:00", [_item("a", 1, 20.0), _item("b", 1, 13.3)],
          33.3, 5.0, 28.3, "paypal", "completed")],
        schemas.TRANSACTIONS,
    )
    r = quality.order_totals_check(tx).first()
    assert (r.items_subtotal, r.subtotal_ok, r.total_ok, r.discount_rate) == (33.3, True, True, 0.15)


def _session(sid, user, start, duration, views, cart=None, status="browsed", device=None, viewed=None):
    return (sid, user, start, None, duration, None, device, viewed, views, cart, status, "direct")


def test_page_dwell_shared_times(spark):
    views = [
        {"timestamp": t, "page_type": "home", "product_id": None, "category_id": None, "view_duration": 0}
        for t in ["2024-01-01T00:00:00", "2024-01-01T00:00:10", "2024-01-01T00:00:10", "2024-01-01T00:00:25"]
    ]
    s = spark.createDataFrame([_session("s1", "u", "2024-01-01T00:00:00", 60, views)], schemas.SESSIONS)
    got = sorted(rows(clickstream.page_dwell(s), "seq", "dwell_seconds"))
    assert got == [(1, 10), (2, 0), (3, 15), (4, 35)]


def test_current_price_same_date_later_entry_wins(spark):
    p = spark.createDataFrame(
        [("p1", "n", "c", 12.0, 1, True,
          [{"price": 11.0, "date": "2024-01-02T00:00:00"}, {"price": 12.0, "date": "2024-01-02T00:00:00"},
           {"price": 9.0, "date": "2024-01-01T00:00:00"}], "2024-01-01T00:00:00")],
        schemas.PRODUCTS,
    )
    r = catalog.current_prices(p).first()
    assert (r.current_price, r.first_date, r.price_count, r.matches_base) == (12.0, "2024-01-01T00:00:00", 3, True)


def test_allocate_rejected_request_consumes_nothing(spark):
    products = spark.createDataFrame([("p", "n", "c", 1.0, 5, True, [], "x")], schemas.PRODUCTS)
    tx = spark.createDataFrame(
        [(f"t{i}", None, "u", f"2024-01-01T00:00:0{i}", [_item("p", q, float(q))], 1.0, 0.0, 1.0, "paypal", "completed")
         for i, q in enumerate([3, 3, 2, 1])],
        schemas.TRANSACTIONS,
    )
    out = stock.allocate_stock(stock.order_requests(tx), products).orderBy("transaction_id")
    assert rows(out, "accepted", "stock_after") == [(True, 2), (False, 2), (True, 0), (False, 0)]


def _basket_orders(spark):
    # Made-up orders: repeated rows, a re-sent order with another status and
    # an extra line, null and empty item lists, a null product id and a
    # product bought twice in one order.
    def order(tid, status, *products):
        items = None if products == (None,) else [_item(p, 1, 1.0) for p in products]
        return (tid, None, "u1", "2024-01-01T00:00:00", items, 1.0, 0.0, 1.0, "card", status)

    raw = [
        order("a", "completed", "x", "y", "z"),
        order("a", "completed", "x", "y", "z"),
        order("b", "pending", "x", "y"),
        order("b", "completed", "x", "y", "w"),
        order("c", "completed", "y", "z", "z"),
        order("d", "completed", "x", None, "z"),
        order("e", "completed", None),
        order("f", "completed"),
        order("g", "completed", "x", "y", "z", "w"),
    ]
    return spark.createDataFrame(raw, schemas.TRANSACTIONS), raw


def _brute_force_baskets(raw):
    from itertools import combinations

    per_order = {}
    for row in raw:
        transaction_id, items = row[0], row[4]
        per_order.setdefault(transaction_id, set()).update(
            i["product_id"] for i in (items or []) if i["product_id"]
        )
    full = [b for b in per_order.values() if b]
    counts = {}
    for b in full:
        for size in range(1, len(b) + 1):
            for subset in combinations(sorted(b), size):
                counts[subset] = counts.get(subset, 0) + 1
    return full, counts


@pytest.mark.parametrize("min_share", [0.0001, 0.3, 0.5, 0.9])
def test_frequent_itemsets_equal_brute_force(spark, min_share):
    import math

    df, raw = _basket_orders(spark)
    full, counts = _brute_force_baskets(raw)
    m = math.ceil(min_share * len(full))
    expected = {k: v for k, v in counts.items() if v >= m}
    got = baskets.frequent_itemsets(df, min_share=min_share).collect()
    assert {tuple(r.itemset): r.support for r in got} == expected
    assert all(r.size == len(r.itemset) for r in got)


def test_association_rules_equal_brute_force(spark):
    df, raw = _basket_orders(spark)
    full, counts = _brute_force_baskets(raw)
    n = len(full)
    expected = {}
    for (a, b), together in ((k, v) for k, v in counts.items() if len(k) == 2):
        if together >= 2:
            for x, y in ((a, b), (b, a)):
                expected[(x, y)] = (together, together / counts[(x,)], together * n / (counts[(x,)] * counts[(y,)]))
    got = {
        (r.antecedent, r.consequent): (r.together, r.confidence, r.lift)
        for r in baskets.association_rules(df, min_together=2).collect()
    }
    assert got.keys() == expected.keys()
    for k, (t, c, lift) in expected.items():
        assert got[k][0] == t and got[k][1] == pytest.approx(c) and got[k][2] == pytest.approx(lift)


def test_only_exact_iso_text_parses(spark):
    from datetime import datetime

    from basketry.functions.timeparse import parse_iso

    cases = {
        "2024-02-29T10:00:00": datetime(2024, 2, 29, 10, 0, 0),
        "2023-02-29T10:00:00": None,
        "2024-01-05T24:00:00": None,
        "2024-01-05 10:00:00": None,
        "2024-01-05T10:00:00Z": None,
        "2024-01-05T10:00:00.5": None,
        " 2024-01-05T10:00:00": None,
        "2024-01-05T10:00:00 ": None,
        "2024-01-05T10:00:00\n": None,
        "2024-01-05T10:00:00\r\n": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.ts for r in df.select("s", parse_iso("s").alias("ts")).collect()}
    assert got == cases
