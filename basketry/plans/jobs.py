"""Batch jobs that write tables, and the lookups served from stored tables.

Every job takes ``(spark, root, out=None)``: ``root`` is the folder of raw
tables and ``out`` the folder to write under.  Without ``out`` a fixed folder
per job and input is used under :func:`basketry.config.output_root`, so a
rerun replaces the earlier output instead of adding to it.  Writes use
Spark's commit protocol (files appear only when the write succeeds) and
``overwrite`` mode, so a rerun after a failure leaves one complete copy.
Each job returns a DataFrame read back from what it wrote.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.config import checkpoint_root, fresh_path, stable_path
from basketry.functions.money import money
from basketry.operators import baskets, commerce, fulfilment, quality, reports, session_store
from basketry.operators.normalize import distinct_copies, placed_copies
from basketry.schemas import DATASETS, SESSIONS, TRANSACTIONS
from basketry.sources.files import (
    count_files,
    path_exists,
    read_csv_report,
    source_signature,
    write_clustered,
    write_csv_report,
    write_json_chunks,
    write_key_sorted,
    write_placed,
)
from basketry.sources.tables import ShopTables


def job_dir(spark: SparkSession, job: str, root: str, out: str | None = None) -> str:
    """Output folder of ``job`` over the data folder ``root``."""
    if out:
        return out.rstrip("/")
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return stable_path(spark, f"{job}/{digest}")


# --- the six standard reports --------------------------------------------------

REPORT_SCHEMAS = {
    "top_products": "product_id string, product_name string, category_id string, "
    "total_quantity_sold bigint, total_item_revenue double, transaction_count bigint",
    "category_revenue": "category_id string, category_name string, total_revenue double, "
    "total_quantity_sold bigint, transaction_count bigint",
    "user_segments": "user_id string, transaction_count bigint, total_spent double, "
    "average_order_value double, segment string",
    "product_affinity": "product_a string, product_a_name string, product_b string, "
    "product_b_name string, times_bought_together bigint",
    "cohort_analysis": "registration_month string, transaction_month string, active_users bigint, "
    "transaction_count bigint, revenue double",
    "monthly_revenue_sql": "revenue_month string, transaction_count bigint, total_revenue double, "
    "average_transaction_value double",
}

# Reports that grow with the data (one row per buying user, per product sold,
# per pair of products bought together) are written as several ordered part
# files instead of being funnelled through one task; the category, cohort
# and monthly reports are bounded by the catalogue and calendar and stay
# single files.
MULTI_FILE_REPORTS = {"top_products", "user_segments", "product_affinity"}


def standard_reports(t: ShopTables) -> dict[str, DataFrame]:
    """The six standard reports, each already in its published order."""
    tx, products, categories, users = t.transactions, t.products, t.categories, t.users
    return {
        "top_products": reports.top_products(tx, products),
        "category_revenue": reports.category_revenue(tx, products, categories),
        "user_segments": reports.user_segments(tx),
        "product_affinity": baskets.product_affinity(tx, products),
        "cohort_analysis": reports.cohort_analysis(tx, users),
        "monthly_revenue_sql": reports.monthly_revenue_sql(tx),
    }


# The column of each report whose sum its reader can check.
CONTROL_COLUMNS = {
    "top_products": "total_item_revenue",
    "category_revenue": "total_revenue",
    "user_segments": "total_spent",
    "product_affinity": "times_bought_together",
    "cohort_analysis": "revenue",
    "monthly_revenue_sql": "total_revenue",
}


def report_totals_job(spark: SparkSession, root: str, out: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Compute the six reports and write each as a CSV folder.

    Returns per report the rows written and their control total.  ``fmt`` is the
    format of the raw tables: ``parquet``, ``json`` (a record per line) or
    ``json-array`` (an array per file).
    """
    base = job_dir(spark, "analytics_reports", root, out)
    parts = []
    for name, df in standard_reports(ShopTables(spark, root, fmt)).items():
        write_csv_report(df, f"{base}/{name}", single_file=name not in MULTI_FILE_REPORTS)
        total = F.coalesce(money(CONTROL_COLUMNS[name]), F.lit(0.0)).alias("control_total")
        written = read_report(spark, base, name).agg(F.count("*").alias("row_count"), total)
        parts.append(written.select(F.lit(name).alias("report"), "row_count", "control_total"))
    return reduce(DataFrame.unionByName, parts)


def analytics_report_job(
    spark: SparkSession, root: str, out: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Write the six reports as :func:`report_totals_job` does; return rows written per report."""
    return report_totals_job(spark, root, out, fmt).select("report", "row_count")


def read_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one written report back with its declared columns."""
    return read_csv_report(spark, f"{folder}/{name}", REPORT_SCHEMAS[name])


def csv_report_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write revenue by category as one ordered CSV file and read it back typed."""
    path = job_dir(spark, "category_revenue_csv", root, out)
    t = ShopTables(spark, root)
    write_csv_report(reports.category_revenue(t.transactions, t.products, t.categories), path)
    return read_csv_report(spark, path, REPORT_SCHEMAS["category_revenue"])


# --- raw datasets -------------------------------------------------------------


def collection_import_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the five raw datasets as Parquet with nesting intact; return rows written."""
    base = job_dir(spark, "collections", root, out)
    t = ShopTables(spark, root)
    parts = []
    for dataset, (table, schema) in DATASETS.items():
        path = f"{base}/{dataset}"
        t.table(table).write.mode("overwrite").parquet(path)
        parts.append(
            spark.read.schema(schema)
            .parquet(path)
            .agg(F.count("*").alias("row_count"))
            .select(F.lit(dataset).alias("dataset"), "row_count")
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def dataset_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Row count and schema text of every raw dataset, as its files have it."""
    parts = []
    for dataset, (table, _) in DATASETS.items():
        df = spark.read.parquet(f"{root}/{table}.parquet")
        parts.append(
            df.agg(F.count("*").alias("row_count")).select(
                F.lit(dataset).alias("dataset"),
                "row_count",
                F.lit(df.schema.simpleString()).alias("schema"),
            )
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def json_export_job(
    spark: SparkSession, root: str, out: str | None = None, rows_per_file: int = 100_000
) -> DataFrame:
    """Export sessions and transactions as JSON Lines in bounded files."""
    base = job_dir(spark, "json_export", root, out)
    t = ShopTables(spark, root)
    parts = []
    for dataset, df, schema in (
        ("sessions", t.sessions, SESSIONS),
        ("transactions", t.transactions, TRANSACTIONS),
    ):
        path = f"{base}/{dataset}"
        write_json_chunks(df, path, rows_per_file)
        parts.append(count_files(spark, path, "json", schema).select(F.lit(dataset).alias("dataset"), "*"))
    return parts[0].unionByName(parts[1])


# --- validation and de-duplication --------------------------------------------


def transaction_validation_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write clean orders and quarantined rows with reasons; return the quarantine."""
    base = job_dir(spark, "order_validation", root, out)
    t = ShopTables(spark, root)
    checkpoint_root(spark)
    # Both outputs derive from one materialised copy of the per-order checks.
    reasons = quality.validation_reasons(t.transactions, t.users, t.products).checkpoint()
    quality.valid_rows(t.transactions, reasons).write.mode("overwrite").parquet(f"{base}/clean")
    quality.rejected_rows(reasons).write.mode("overwrite").parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine")


def dedupe_transactions_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one current row per order id; return the written table."""
    path = job_dir(spark, "orders_current", root, out)
    t = ShopTables(spark, root)
    write_key_sorted(quality.dedupe_transactions(t.transactions), path, "transaction_id")
    return spark.read.parquet(path)


def order_fulfilment_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replay all orders against stock by the shop's rules.

    Writes the accepted orders with their served lines and the stock left per product.
    A rerun starts from the same stock and replaces both.  Returns each order's outcome.
    """
    base = job_dir(spark, "order_fulfilment", root, out)
    t = ShopTables(spark, root)
    lines = fulfilment.served_lines(t.transactions, t.products)
    outcomes = fulfilment.order_outcomes(t.transactions, lines)
    fulfilment.accepted_orders(lines, outcomes).write.mode("overwrite").parquet(f"{base}/orders")
    fulfilment.stock_left(lines, t.products).write.mode("overwrite").parquet(f"{base}/stock")
    return outcomes


# --- sessions from the app's feed -----------------------------------------------


SESSION_SUMMARY = ["session_id", "user_id", "end_time", "view_count", "viewed_products", "cart_units", "cart_value", "conversion_status"]


def session_build_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write whole sessions built from the app's raw feed, and the orders they produce.

    ``sessions`` holds the records with nested views and cart, ``orders`` one order
    with its lines per converted session.  Returns a summary of each session.
    """
    base = job_dir(spark, "app_sessions", root, out)
    t = ShopTables(spark, root)
    built = commerce.build_sessions(t.session_headers, t.page_view_events, t.cart_adds, t.products)
    built.write.mode("overwrite").parquet(f"{base}/sessions")
    sessions = spark.read.parquet(f"{base}/sessions")
    commerce.session_orders(sessions).write.mode("overwrite").parquet(f"{base}/orders")
    return sessions.select(SESSION_SUMMARY)


# --- session store ------------------------------------------------------------


def session_store_load_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the key-sorted session store from every session; return it.

    With ``out`` the store is written there.  Without it the store goes to
    the shared location the store scans read (keyed by a digest of the
    sessions' files), replacing any earlier build of the same input.
    """
    if out is None:
        return stored_session_rows(spark, root, rebuild=True)
    _write_session_store(spark, root, out)
    return spark.read.parquet(out)


def _write_session_store(spark: SparkSession, root: str, path: str) -> None:
    write_placed(session_store.session_rows(ShopTables(spark, root).sessions, ranges=True), path, ["row_key"])


def session_store_put_job(
    spark: SparkSession, root: str, out: str | None = None, store: str | None = None
) -> DataFrame:
    """Apply the cell puts to the session store and write a new snapshot.

    ``store`` names an existing snapshot of versioned cells to start from;
    without it the store's cells are built from the sessions in the same
    plan.  The snapshot is written to a new folder; the store being read is
    never overwritten.  Returns the snapshot's cells.
    """
    base = job_dir(spark, "session_store_puts", root, out)
    t = ShopTables(spark, root)
    snapshot = fresh_path(spark, "session_store_snapshot") if out is None else f"{base}/snapshot-{uuid.uuid4().hex[:12]}"
    order = ["row_key", "family", "qualifier"]
    if store is None:
        rows = session_store.session_rows(t.sessions, collapse_copies=False)
        cells = session_store.rows_with_puts(rows, t.session_puts).select("row_key", F.inline("cells"))
        write_placed(cells, snapshot, order)
    else:
        write_clustered(session_store.apply_puts(spark.read.parquet(store), t.session_puts), snapshot, order)
    return spark.read.parquet(snapshot).select("row_key", "family", "qualifier", "value")


def session_store_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct row keys of the store after the puts."""
    t = ShopTables(spark, root)
    keys = (
        session_store.session_rows(t.sessions, collapse_copies=False)
        .select("row_key")
        .unionByName(t.session_puts.select("row_key"))
    )
    return session_store.row_count(keys)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a write to the folder has been committed."""
    return path_exists(spark, f"{folder}/_SUCCESS")


def stored_table(
    spark: SparkSession, path: str, build, sources: tuple[str, ...] = (), rebuild: bool = False
) -> DataFrame:
    """Read the table stored from ``sources`` under ``path``, building it first if missing.

    ``build(folder)`` writes the table.  The folder is ``path`` plus a digest
    of the source files (:func:`basketry.sources.source_signature`), so
    lookups pay for the clustered write once per version of their input and
    afterwards read only the files and row groups their key filter selects;
    a changed input gets a new table rather than stale rows.  Pass
    ``rebuild=True`` to rewrite it anyway.
    """
    folder = f"{path}/{source_signature(spark, *sources)}" if sources else path
    if not rebuild and is_complete(spark, folder):
        return spark.read.parquet(folder)
    build(folder)
    return spark.read.parquet(folder)


def stored_session_rows(spark: SparkSession, root: str, rebuild: bool = False) -> DataFrame:
    return stored_table(
        spark,
        job_dir(spark, "session_store", root),
        lambda path: _write_session_store(spark, root, path),
        (f"{root}/shop_sessions.parquet",),
        rebuild,
    )


def session_store_user_scan(spark: SparkSession, root: str, prefix: str = "user_00000001#") -> DataFrame:
    """One user's store rows by key prefix, in key order."""
    return session_store.prefix_scan(stored_session_rows(spark, root), prefix).select(
        "row_key",
        "info_session_id",
        "info_start_time",
        "info_end_time",
        "activity_conversion_status",
    )


def session_store_time_scan(
    spark: SparkSession,
    root: str,
    user: str = "user_00000001",
    start: str = "2024-02-01T00:00:00",
    end: str = "2024-03-01T00:00:00",
) -> DataFrame:
    """One user's store rows whose start time text lies in ``[start, end)``."""
    low, high = session_store.user_time_range(user, start, end)
    return session_store.key_range_scan(stored_session_rows(spark, root), low, high).select(
        "row_key",
        "info_session_id",
        "info_start_time",
        "info_duration_seconds",
        "activity_conversion_status",
    )


# --- clustered lookups --------------------------------------------------------


def user_transactions_lookup(spark: SparkSession, root: str, user: str = "user_00000001") -> DataFrame:
    """All order rows of one user, served from orders clustered by user."""
    stored = stored_table(
        spark,
        job_dir(spark, "orders_by_user", root),
        lambda path: write_clustered(
            ShopTables(spark, root).transactions, path, ["user_id"], ["transaction_id"]
        ),
        (f"{root}/shop_transactions.parquet",),
    )
    return (
        stored.where(F.col("user_id") == user)
        .select("transaction_id", "session_id", "timestamp", "total", "payment_method", "status")
    )


def category_products_lookup(spark: SparkSession, root: str, category: str = "cat_001") -> DataFrame:
    """All products of one category, served from products clustered by category."""
    stored = stored_table(
        spark,
        job_dir(spark, "products_by_category", root),
        lambda path: write_clustered(
            distinct_copies(ShopTables(spark, root).products), path, ["category_id"], ["product_id"]
        ),
        (f"{root}/shop_products.parquet",),
    )
    return (
        stored.where(F.col("category_id") == category)
        .select(
            "product_id",
            F.col("name").alias("product_name"),
            "base_price",
            "current_stock",
            "is_active",
        )
    )


def user_sessions_lookup(spark: SparkSession, root: str, user: str = "user_00000001") -> DataFrame:
    """All sessions of one user, served from sessions clustered by user."""
    stored = stored_table(
        spark,
        job_dir(spark, "sessions_by_user", root),
        lambda path: write_placed(
            placed_copies(ShopTables(spark, root).sessions, "user_id", "session_id", ranges=True), path, ["user_id", "session_id"]
        ),
        (f"{root}/shop_sessions.parquet",),
    )
    return (
        stored.where(F.col("user_id") == user)
        .select("session_id", "start_time", "duration_seconds", "conversion_status", "referrer")
    )


# --- reference SQL (DuckDB) for tests ------------------------------------------

COLLECTION_IMPORT_SQL = """
SELECT 'users' AS dataset, COUNT(*) AS row_count FROM shop_users
UNION ALL SELECT 'categories', COUNT(*) FROM shop_categories
UNION ALL SELECT 'products', COUNT(*) FROM shop_products
UNION ALL SELECT 'transactions', COUNT(*) FROM shop_transactions
UNION ALL SELECT 'sessions', COUNT(*) FROM shop_sessions
"""

USER_TRANSACTIONS_LOOKUP_SQL = """
SELECT transaction_id, session_id, timestamp, total, payment_method, status
FROM shop_transactions WHERE user_id = 'user_00000001'
"""

CATEGORY_PRODUCTS_LOOKUP_SQL = """
SELECT product_id, any_value(name) AS product_name, any_value(base_price) AS base_price,
       any_value(current_stock) AS current_stock, any_value(is_active) AS is_active
FROM shop_products WHERE category_id = 'cat_001' GROUP BY product_id
"""

USER_SESSIONS_LOOKUP_SQL = """
SELECT session_id, any_value(start_time) AS start_time, any_value(duration_seconds) AS duration_seconds,
       any_value(conversion_status) AS conversion_status, any_value(referrer) AS referrer
FROM shop_sessions WHERE user_id = 'user_00000001' GROUP BY session_id
"""

TRANSACTIONS_WITH_PRODUCT_SQL = """
SELECT transaction_id, user_id, timestamp, CAST(coalesce(len(items), 0) AS BIGINT) AS line_count, total, status
FROM shop_transactions WHERE list_contains([x.product_id FOR x IN items], 'prod_00000001')
"""
