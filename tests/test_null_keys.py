"""Orders without a status or a user are counted once and linked with nobody."""

from __future__ import annotations

import pytest

from basketry import schemas
from basketry.operators import attribution, baskets, quality

AT = "2024-01-05T10:00:00"


def order(i, user, status, *products, session=None):
    items = [(p, 1, 2.0, 2.0) for p in products]
    return (i, session, user, AT, items, 2.0, 0.0, 2.0, "paypal", status)


@pytest.fixture
def products(spark):
    return spark.createDataFrame([(p, p, "c", 2.0, 9, True, [], AT) for p in "abc"], schemas.PRODUCTS)


def test_orders_without_a_status_are_valid_or_rejected(spark, products):
    users = spark.createDataFrame([("u", None, AT, AT)], schemas.USERS)
    orders = spark.createDataFrame(
        [order("t1", "u", None, "a"), order("t1", "u", None, "a"), order("t2", "u", None, "x"), order(None, "u", None, "b")], schemas.TRANSACTIONS
    )
    reasons = quality.validation_reasons(orders, users, products)
    assert sorted(map(tuple, quality.rejected_rows(reasons).collect())) == [("t1", None, "repeated_row"), ("t2", None, "unknown_product")]
    assert {r["transaction_id"] for r in quality.valid_rows(orders, reasons).collect()} == {"t1", None}


def test_orders_without_a_user_are_credited_to_no_session(spark):
    session = ("s1", None, "2024-01-05T09:59:00", AT, 60, None, None, [], [], {}, "browsed", "email")
    sessions = spark.createDataFrame([session], schemas.SESSIONS)
    orders = spark.createDataFrame([order("t1", None, "shipped", "a")], schemas.TRANSACTIONS)
    assert [r["link"] for r in attribution.revenue_by_channel(orders, sessions).collect()] == ["none"]


def test_buyers_without_an_id_get_no_recommendations(spark, products):
    orders = [order("t1", None, "shipped", "a"), order("t2", "u", "shipped", "a", "b"), order("t3", "v", "shipped", "b")]
    found = baskets.user_recommendations(spark.createDataFrame(orders, schemas.TRANSACTIONS), products)
    assert [(r["user_id"], r["product_id"]) for r in found.collect()] == [("v", "a")]
