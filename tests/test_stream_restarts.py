"""Streams that stop and go on later count every row once, whichever run it arrived in."""

from __future__ import annotations

import pytest
from compare import assert_same
from shop_data import data_dir, duck_views

from basketry.operators import commerce
from basketry.plans.jobs import SESSION_SUMMARY, session_store_put_job
from basketry.sources.tables import read_dataset
from basketry.streaming import jobs, queries

STREAMS = {
    "shop_transactions": (jobs.stream_product_sales, queries.STREAM_PRODUCT_SALES_SQL),
    "shop_sessions": (jobs.stream_session_conversion, queries.STREAM_SESSION_CONVERSION_SQL),
}


@pytest.mark.parametrize("table", STREAMS)
def test_a_stopped_stream_goes_on_with_later_rows(spark, table, tmp_path):
    run, sql = STREAMS[table]
    source, result = tmp_path / "shop", str(tmp_path / "result")
    # Repeated rows fall on both sides of the stop.
    for part in read_dataset(spark, data_dir("odd"), table).repartition(4).randomSplit([0.5, 0.5], seed=3):
        part.write.mode("append").parquet(f"{source}/{table}.parquet")
        run(jobs.table_stream(spark, str(source), table), result, str(tmp_path / "progress"))
    assert_same(spark.read.parquet(result), duck_views(data_dir("odd")), sql)


def test_sessions_grow_while_their_feeds_arrive_in_any_order(spark, tmp_path):
    root, source, out = data_dir("odd"), tmp_path / "feed", str(tmp_path / "out")
    names = ["session_headers", "page_view_events", "cart_adds"]
    parts = {name: read_dataset(spark, root, name).randomSplit([0.4, 0.3, 0.3], seed=i) for i, name in enumerate(names)}
    products = read_dataset(spark, root, "shop_products")
    seen = []
    for step in range(3):
        for name in names:
            parts[name][step].coalesce(2).write.mode("append").parquet(f"{source}/{name}.parquet")
        feeds = [jobs.table_stream(spark, str(source), name, files_per_batch=1) for name in names]
        jobs.stream_session_build(*feeds, products, out, str(tmp_path / "progress"))
        seen.append(jobs.latest_by_session(spark, f"{out}/sessions").count())
    assert 0 < seen[0] < seen[1] < seen[2]
    found = jobs.latest_by_session(spark, f"{out}/sessions")
    assert_same(found.select(SESSION_SUMMARY), duck_views(root), commerce.BUILD_SESSIONS_SQL)
    orders = jobs.latest_by_session(spark, f"{out}/orders")
    assert orders.exceptAll(commerce.session_orders(found)).isEmpty() and orders.count() == commerce.session_orders(found).count()
