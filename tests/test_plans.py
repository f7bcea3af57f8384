"""Plan-shape checks: no all-pairs joins, filters reach the scan, no sort-based de-duplication."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from basketry.plans import jobs
from basketry.plans import queries as q
from shop_data import data_dir

# Queries that run actions while they are built (scalar counts, model fitting,
# checkpoints) are left out; their plans are covered by their own tests.
EAGER = {"association_rules", "frequent_itemsets", "allocate_stock", "approx_top_products", "conversion_propensity"}

PLAIN = sorted(
    name
    for name, fn in inspect.getmembers(q, inspect.isfunction)
    if fn.__module__ == q.__name__ and not name.startswith("_") and name not in EAGER
)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("extended")
    return out.getvalue()


@pytest.mark.parametrize("name", PLAIN)
def test_no_cartesian_or_nested_loop_join(spark, name):
    text = plan_text(getattr(q, name)(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize(
    "name", ["page_dwell", "page_transitions", "session_consistency", "checkout_orders"]
)
def test_session_dedupe_is_hash_based(spark, name):
    text = plan_text(getattr(q, name)(spark, data_dir("sf0.001")))
    assert "SortAggregate" not in text


def test_lookup_filters_reach_the_scan(spark):
    root = data_dir("sf0.001")
    for df, needle in (
        (jobs.user_transactions_lookup(spark, root), "EqualTo(user_id,user_00000001)"),
        (jobs.category_products_lookup(spark, root), "EqualTo(category_id,cat_001)"),
        (jobs.session_store_user_scan(spark, root), "StringStartsWith(row_key,user_00000001#)"),
    ):
        assert needle in plan_text(df)


def test_reports_read_only_needed_columns(spark):
    text = plan_text(q.category_revenue(spark, data_dir("sf0.001"))).split("== Physical Plan ==")[1]
    assert "ReadSchema: struct<transaction_id:string,items:" in text
    assert "payment_method" not in text


def test_repeated_rows_collapse_before_the_shuffle(spark):
    """A row delivered many times is reduced in each map task, not in the one task owning its key."""
    from basketry.operators.normalize import distinct_copies

    df = spark.createDataFrame([("s1", "a")] * 50 + [("s2", "b")], "session_id string, value string")
    physical = plan_text(distinct_copies(df)).split("== Physical Plan ==")[1]
    exchange = physical.index("Exchange")
    assert "HashAggregate" in physical[exchange:], physical
    assert sorted(distinct_copies(df).collect()) == [("s1", "a"), ("s2", "b")]


def test_product_dimension_reads_only_joined_columns(spark):
    text = plan_text(q.top_products(spark, data_dir("sf0.001"))).split("== Physical Plan ==")[1]
    product_scans = [line for line in text.splitlines() if "ReadSchema: struct<product_id:string" in line]
    assert product_scans
    for line in product_scans:
        assert "base_price" not in line and "current_stock" not in line and "is_active" not in line
