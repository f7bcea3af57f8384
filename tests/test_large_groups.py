"""Orders that are far larger or far more often repeated than others."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from basketry import schemas
from basketry.operators import quality, stock
from basketry.plans import jobs


def test_single_orders_after_a_rejected_bulk_order(spark):
    # Made-up orders: one for more than there is, then 100,010 for one unit each.
    products = spark.createDataFrame([("p", "n", "c", 1.0, 100_000, True, [], "x")], schemas.PRODUCTS)
    order = F.format_string("t%07d", "id")
    requests = spark.range(100_011).select(
        order.alias("transaction_id"),
        F.lit(None).cast("timestamp_ntz").alias("ts"),
        F.lit(1).alias("line"),
        F.lit("p").alias("product_id"),
        F.when(F.col("id") == 0, 100_001).otherwise(1).cast("long").alias("quantity"),
    )
    n = F.substring("transaction_id", 2, 7).cast("long")
    found = stock.allocate_stock(requests, products)
    expected_accepted = (n > 0) & (n <= 100_000)
    expected_stock = F.greatest(F.lit(100_000) - n, F.lit(0))
    assert found.count() == 100_011
    assert found.where((F.col("accepted") != expected_accepted) | (F.col("stock_after") != expected_stock)).count() == 0


def test_copies_of_one_order_come_from_several_rows(spark):
    reasons = spark.createDataFrame(
        [("often", "shipped", 25_001, None), ("bad", "shipped", 2, "no_items"), ("once", "shipped", 1, None)],
        "transaction_id string, status string, copies long, reason string",
    )
    parts = quality.rejected_copies(reasons)
    assert sorted(r.copies for r in parts.where("transaction_id = 'often'").collect()) == [5_000, 10_000, 10_000]
    rows = quality.rejected_rows(reasons).groupBy("transaction_id", "reason").count().collect()
    assert sorted(map(tuple, rows)) == [("bad", "no_items", 2), ("often", "repeated_row", 25_000)]


def test_reports_from_json(spark, small_dir, tmp_path):
    names = ["users", "categories", "products", "transactions"]
    for fmt in ("json", "json-array"):
        (tmp_path / fmt).mkdir()
        for name in names:
            lines = spark.read.parquet(f"{small_dir}/shop_{name}.parquet").toJSON().collect()
            text = "\n".join(lines) if fmt == "json" else json.dumps([json.loads(x) for x in lines])
            (tmp_path / fmt / f"{name}.json").write_text(text, encoding="utf-8")
    expected = jobs.analytics_report_job(spark, small_dir, str(tmp_path / "a"))
    jobs.analytics_report_job(spark, str(tmp_path / "json"), str(tmp_path / "b"), "json")
    jobs.analytics_report_job(spark, str(tmp_path / "json-array"), str(tmp_path / "c"), "json-array")
    for report in [r.report for r in expected.collect()]:
        a, b, c = (jobs.read_report(spark, str(tmp_path / x), report).collect() for x in "abc")
        assert sorted(map(str, a)) == sorted(map(str, b)) == sorted(map(str, c))
