"""Results do not depend on shuffle partition count, input order or session time zone."""

from __future__ import annotations

import pytest

from basketry.plans import queries as q
from compare import spark_rows
from shop_data import data_dir

QUERIES = ["top_products", "cohort_analysis", "page_dwell", "monthly_revenue_sql", "allocate_stock", "basket_pairs"]


@pytest.mark.parametrize("name", QUERIES)
def test_same_result_under_other_settings(spark, name):
    root = data_dir("odd")
    fn = getattr(q, name)
    baseline = sorted(spark_rows(fn(spark, root)), key=str)
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        other = sorted(spark_rows(fn(spark, root)), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", old_zone)
    assert baseline == other


def test_same_result_for_shuffled_input(spark, tmp_path):
    from basketry.operators import reports, stock
    from basketry.sources.tables import ShopTables

    t = ShopTables(spark, data_dir("odd"))
    shuffled = tmp_path / "tx"
    t.transactions.repartition(5).write.parquet(str(shuffled))
    tx2 = spark.read.schema(t.transactions.schema).parquet(str(shuffled))
    a = spark_rows(reports.user_segments(t.transactions))
    b = spark_rows(reports.user_segments(tx2))
    assert a == b
    s1 = sorted(spark_rows(stock.allocate_stock(stock.order_requests(t.transactions), t.products)), key=str)
    s2 = sorted(spark_rows(stock.allocate_stock(stock.order_requests(tx2), t.products)), key=str)
    assert s1 == s2
