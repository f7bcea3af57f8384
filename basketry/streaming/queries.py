"""Streaming jobs as named queries over a data folder.

Each function streams one table of ``root`` through its job until it has
caught up, then returns the job's result table.  Output and checkpoint
folders are fixed per job and input (see :func:`basketry.plans.jobs.job_dir`),
so calling again resumes from the checkpoint: rows already processed are
neither lost nor counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.config import checkpoint_root
from basketry.plans.jobs import SESSION_SUMMARY, job_dir, stored_session_rows
from basketry.sources.tables import ShopTables
from basketry.streaming import jobs as s


def _dirs(spark: SparkSession, job: str, root: str) -> tuple[str, str]:
    checkpoint_root(spark)
    base = job_dir(spark, job, root)
    return f"{base}/result", f"{base}/_checkpoint"


def stream_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    result, ckpt = _dirs(spark, "stream_monthly_revenue", root)
    s.stream_monthly_revenue(s.table_stream(spark, root, "shop_transactions"), result, ckpt)
    return spark.read.parquet(result).orderBy(F.asc_nulls_first("revenue_month"))


def stream_product_sales(spark: SparkSession, root: str) -> DataFrame:
    result, ckpt = _dirs(spark, "stream_product_sales", root)
    s.stream_product_sales(s.table_stream(spark, root, "shop_transactions"), result, ckpt)
    return spark.read.parquet(result)


def stream_session_conversion(spark: SparkSession, root: str) -> DataFrame:
    result, ckpt = _dirs(spark, "stream_session_conversion", root)
    s.stream_session_conversion(s.table_stream(spark, root, "shop_sessions"), result, ckpt)
    return spark.read.parquet(result)


def stream_order_validation(spark: SparkSession, root: str) -> DataFrame:
    # The folder names the plan: a checkpoint only resumes the plan that wrote it,
    # so this state-keyed version of the job keeps its own checkpoint and output.
    out, ckpt = _dirs(spark, "stream_order_validation_keyed", root)
    t = ShopTables(spark, root)
    s.stream_order_validation(
        s.table_stream(spark, root, "shop_transactions"), t.users, t.products, out, ckpt
    )
    return spark.read.parquet(f"{out}/quarantine").select("transaction_id", "status", "reason")


def stream_session_build_job(spark: SparkSession, root: str) -> DataFrame:
    """A summary of each session built from the app's three feeds."""
    out, ckpt = _dirs(spark, "stream_session_build", root)
    feeds = [s.table_stream(spark, root, name) for name in ("session_headers", "page_view_events", "cart_adds")]
    s.stream_session_build(*feeds, ShopTables(spark, root).products, out, ckpt)
    return s.latest_by_session(spark, f"{out}/sessions").select(SESSION_SUMMARY)


def stream_session_store_puts(spark: SparkSession, root: str) -> DataFrame:
    deltas, ckpt = _dirs(spark, "stream_session_store_puts", root)
    rows = stored_session_rows(spark, root)
    s.stream_session_store_puts(s.table_stream(spark, root, "session_puts"), deltas, ckpt)
    return s.rows_with_deltas(spark, rows, deltas).select("row_key", "family", "qualifier", "value")


# --- reference SQL (DuckDB) for tests ------------------------------------------

STREAM_PRODUCT_SALES_SQL = """
WITH l AS (SELECT transaction_id, unnest(items) AS it FROM shop_transactions)
SELECT it.product_id AS product_id, CAST(SUM(it.quantity) AS BIGINT) AS total_quantity_sold,
       CAST(ROUND(SUM(CAST(it.subtotal AS DECIMAL(28,8))), 2) AS DOUBLE) AS total_item_revenue,
       COUNT(DISTINCT transaction_id) AS transaction_count
FROM l GROUP BY ALL
"""

STREAM_SESSION_CONVERSION_SQL = """
WITH s AS (SELECT session_id, any_value(start_time) AS start_time, any_value(conversion_status) AS conversion_status
           FROM shop_sessions GROUP BY session_id)
SELECT CAST(CASE WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(start_time, '%Y-%m-%dT%H:%M:%S') END AS DATE) AS session_date,
       conversion_status, COUNT(*) AS sessions
FROM s GROUP BY ALL
"""
