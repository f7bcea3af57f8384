"""Orders replayed by rounds end as if they had run one after the other."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from shop_data import data_dir

from basketry import schemas
from basketry.functions.timeparse import parse_iso
from basketry.operators import fulfilment
from basketry.sources.tables import ShopTables


def one_after_the_other(transactions, products):
    """Outcome of each order and the stock left, order by order."""
    known = {p["product_id"]: p for p in products.collect()}
    stock = {i: p["current_stock"] or 0 for i, p in known.items()}
    orders = {}
    for r in transactions.withColumn("at", parse_iso("timestamp")).collect():
        if r["transaction_id"] not in orders or (r["status"] or "") < (orders[r["transaction_id"]]["status"] or ""):
            orders[r["transaction_id"]] = r
    found = {}
    for r in sorted(orders.values(), key=lambda r: (r["at"] is None, str(r["at"]), r["transaction_id"])):
        served, rejected = [], False
        for item in r["items"] or []:
            if not item["quantity"] or item["quantity"] < 0:
                continue
            product = known.get(item["product_id"])
            if product and not r["session_id"] and not product["is_active"]:
                continue
            if product and stock[item["product_id"]] >= item["quantity"]:
                stock[item["product_id"]] -= item["quantity"]
                served.append(item)
            elif r["session_id"]:
                rejected = True
                break
        served = [] if rejected else served
        subtotal = sum((Decimal(repr(i["subtotal"])) for i in served if i["subtotal"] is not None), Decimal(0))
        money = float(subtotal.quantize(Decimal("0.01"), ROUND_HALF_UP))
        found[r["transaction_id"]] = (bool(served), len(served), sum(i["quantity"] for i in served), money)
    return found, stock


def check(transactions, products):
    expected, stock = one_after_the_other(transactions, products)
    lines = fulfilment.served_lines(transactions, products)
    outcomes = fulfilment.order_outcomes(transactions, lines)
    assert {r[0]: tuple(r)[1:] for r in outcomes.collect()} == expected
    left = {r["product_id"]: r["stock_left"] or 0 for r in fulfilment.stock_left(lines, products).collect()}
    assert left == stock and min(left.values()) >= 0
    stored = {r["transaction_id"]: len(r["items"]) for r in fulfilment.accepted_orders(lines, outcomes).collect()}
    assert stored == {i: n for i, (accepted, n, *_) in expected.items() if accepted}


def test_scarce_stock_links_orders_across_products(spark):
    """Made-up orders over few products, so that most outcomes hang on earlier ones."""
    pick = random.Random(11)
    names = "abcdef"
    products = spark.createDataFrame(
        [(p, p, "c", 1.0, pick.randint(5, 60), pick.random() < 0.8, [], "x") for p in names], schemas.PRODUCTS
    )
    orders = []
    for i in range(150):
        items = [(pick.choice([*names, *names, "?"]), pick.choice([None, 0, 1, 1, 2, 3, 9]), 1.5, 1.005) for _ in range(pick.randint(0, 5))]
        at = f"2024-01-{pick.randint(1, 9):02d}T00:00:00" if pick.random() < 0.95 else "soon"
        orders.append((f"t{i:03d}", pick.choice([None, "s"]), "u", at, items, 1.0, 0.0, 1.0, "paypal", "shipped"))
    orders += [(*o[:-1], "delivered") for o in orders[:9]] + orders[:5]
    check(spark.createDataFrame(orders, schemas.TRANSACTIONS), products)


@pytest.mark.parametrize("name", ["odd"])
def test_shop_orders(spark, name):
    t = ShopTables(spark, data_dir(name))
    check(t.transactions, t.products)
