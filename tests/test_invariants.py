"""Laws that tie queries to each other, checked on generated and odd tables.

Each report rounds its own sums to cents, so sums of rounded rows may differ
by half a cent per row; counts and units must agree exactly.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketry.functions.timeparse import parse_iso
from basketry.plans import queries as q
from basketry.sources.tables import ShopTables
from shop_data import data_dir

FOLDERS = ["odd", "sf0.01"]


def _sum(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def _close(a, b, rows):
    return abs(a - b) <= 0.005 * rows + 1e-6


@pytest.mark.parametrize("folder", FOLDERS)
def test_product_and_category_reports_agree(spark, folder):
    root = data_dir(folder)
    products, categories = q.top_products(spark, root), q.category_revenue(spark, root)
    monthly = q.category_monthly_revenue(spark, root)
    assert _sum(products, "total_quantity_sold") == _sum(categories, "total_quantity_sold") == _sum(monthly, "units")
    rows = products.count() + categories.count() + monthly.count()
    assert _close(_sum(products, "total_item_revenue"), _sum(categories, "total_revenue"), rows)
    assert _close(_sum(monthly, "revenue"), _sum(categories, "total_revenue"), rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_user_cohort_and_monthly_revenue_agree(spark, folder):
    root = data_dir(folder)
    users, cohorts, months = (
        q.user_segments(spark, root),
        q.cohort_analysis(spark, root),
        q.monthly_revenue_sql(spark, root),
    )
    rows = users.count() + cohorts.count() + months.count()
    assert _close(_sum(users, "total_spent"), _sum(cohorts, "revenue"), rows)
    assert _close(_sum(months, "total_revenue"), _sum(cohorts, "revenue"), rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_dwell_times_add_up_to_session_end(spark, folder):
    """Per session with valid times, dwell sums to end time minus the first view."""
    root = data_dir(folder)
    sessions = ShopTables(spark, root).sessions.dropDuplicates(["session_id"])
    bounds = sessions.select(
        "session_id",
        F.timestamp_add("SECOND", F.col("duration_seconds"), parse_iso("start_time")).alias("end_ts"),
        F.array_min(F.transform("page_views", lambda v: parse_iso(v["timestamp"]))).alias("first_ts"),
        F.forall("page_views", lambda v: parse_iso(v["timestamp"]).isNotNull()).alias("all_valid"),
    ).where(F.col("all_valid") & F.col("end_ts").isNotNull() & F.col("first_ts").isNotNull())
    dwell = q.page_dwell(spark, root).groupBy("session_id").agg(F.sum("dwell_seconds").alias("total"))
    broken = bounds.join(dwell, "session_id").where(
        F.col("total") != F.timestamp_diff("SECOND", F.col("first_ts"), F.col("end_ts"))
    )
    assert bounds.count() > 0
    assert broken.count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_stock_never_negative_and_reconciles(spark, folder):
    root = data_dir(folder)
    replay = q.allocate_stock(spark, root)
    assert replay.where(F.col("stock_after") < 0).count() == 0
    used = replay.where("accepted").groupBy("product_id").agg(F.sum("quantity").alias("used"))
    last = replay.where(F.col("stock_after").isNotNull()).groupBy("product_id").agg(F.min("stock_after").alias("left"))
    start = q.product_dim(spark, root).select("product_id", "current_stock")
    off = (
        start.join(used, "product_id", "left")
        .join(last, "product_id")
        .where(F.col("current_stock") - F.coalesce("used", F.lit(0)) != F.col("left"))
    )
    assert off.count() == 0
