"""Tables stored as folders of part files, and text that reports must keep as it is."""

from __future__ import annotations

import pytest

from basketry.operators import reports
from basketry.plans import jobs, queries
from basketry.streaming import queries as streams

TABLES = ["shop_users", "shop_products", "shop_transactions", "shop_sessions", "session_puts"]


@pytest.fixture(scope="module")
def folders(spark, small_dir, tmp_path_factory):
    """The small tables as folders of three part files each, under a path with a space."""
    root = str(tmp_path_factory.mktemp("part files"))
    for table in TABLES:
        spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(3).write.parquet(f"{root}/{table}.parquet")
    return root


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize(
    "stream, batch",
    [
        (streams.stream_monthly_revenue, queries.monthly_revenue_sql),
        (streams.stream_order_validation, jobs.transaction_validation_job),
        (streams.stream_session_store_puts, jobs.session_store_put_job),
    ],
)
def test_streams_read_all_part_files(spark, folders, stream, batch):
    found, expected = stream(spark, folders), batch(spark, folders)
    assert rows(found.select(expected.columns)) == rows(expected)


def test_lookup_on_a_path_with_a_space(spark, folders):
    assert jobs.user_transactions_lookup(spark, folders).count() > 0


def test_monthly_revenue_rejects_a_time_with_a_line_break(spark):
    orders = spark.createDataFrame(
        [("a", "2024-01-05T10:00:00\n", 5.0), ("b", "2024-01-05T10:00:00", 7.0)],
        "transaction_id string, timestamp string, total double",
    )
    found = {r["revenue_month"]: r["total_revenue"] for r in reports.monthly_revenue_sql(orders).collect()}
    assert found == {None: 5.0, "2024-01": 7.0}
