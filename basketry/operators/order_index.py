"""Tables kept beside the orders: an index by product and daily summaries of buyers.

Both follow from the orders' rows alone and add up, so new orders merge into the
stored rows of their products or days (:mod:`basketry.sources.versions`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.timeparse import parse_iso
from basketry.operators import sqlparts as q

INDEX = (
    "product_id string, transaction_id string, status string, user_id string, timestamp string, "
    "total double, copies long, line_count long, quantity long"
)
INDEX_ORDER = ["product_id", "transaction_id", "status"]


def product_order_index(transactions: DataFrame) -> DataFrame:
    """One row for each product of each order and status.

    ``copies`` is the number of rows of that order and status, which are identical.
    ``quantity`` sums the product's lines within one of them.  Lines without a
    product are left out.
    """
    columns = ["transaction_id", "status", "user_id", "timestamp", "total"]
    orders = transactions.groupBy(*columns, "items").agg(F.count("*").alias("copies"))
    lines = orders.select(*columns, "copies", F.size("items").cast("long").alias("line_count"), F.inline("items"))
    return (
        lines.where("product_id IS NOT NULL")
        .groupBy("product_id", *columns, "copies", "line_count")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"))
        .select([field.split()[0] for field in INDEX.split(", ")])
    )


def with_new_orders(index: DataFrame, new: DataFrame) -> DataFrame:
    """The index after more rows of orders arrived; ``new`` is the index of just those."""
    others = [c for c in index.columns if c != "copies"]
    return index.unionByName(new).groupBy(*others).agg(F.sum("copies").alias("copies")).select(index.columns)


def orders_with_product(index: DataFrame, product: str) -> DataFrame:
    """Order rows that include the product, each as often as it was delivered."""
    found = index.where(F.col("product_id") == product)
    return found.select(
        "transaction_id", "user_id", "timestamp", "line_count", "total", "status", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("_copy")
    ).drop("_copy")


PRODUCT_ORDER_INDEX_SQL = """
WITH orders AS (
  SELECT transaction_id, status, any_value(user_id) AS user_id, any_value(timestamp) AS timestamp, any_value(total) AS total,
         any_value(items) AS items, COUNT(*) AS copies
  FROM shop_transactions GROUP BY transaction_id, status
),
lines AS (SELECT *, len(items) AS line_count, unnest(items) AS item FROM orders)
SELECT item.product_id AS product_id, transaction_id, status, any_value(user_id) AS user_id, any_value(timestamp) AS timestamp,
       any_value(total) AS total, any_value(copies) AS copies, any_value(line_count) AS line_count,
       CAST(coalesce(SUM(item.quantity), 0) AS BIGINT) AS quantity
FROM lines WHERE item.product_id IS NOT NULL GROUP BY item.product_id, transaction_id, status
"""

# --- buyers of any period ---------------------------------------------------------

DAILY_BUYERS = "order_date string, order_rows long, buyers binary"
# Sketches of 2^14 cells are within 1% most of the time and 5% in effect always.
SKETCH_BITS = 14


def daily_buyers(transactions: DataFrame) -> DataFrame:
    """Order rows and a distinct-count sketch of their users for each day, as ``yyyy-MM-dd``."""
    day = F.date_format(parse_iso("timestamp"), "yyyy-MM-dd")
    return (
        transactions.select(day.alias("order_date"), "user_id")
        .where("order_date IS NOT NULL")
        .groupBy("order_date")
        .agg(F.count("*").alias("order_rows"), F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("buyers"))
    )


def with_new_days(days: DataFrame, new: DataFrame) -> DataFrame:
    """The summaries after more orders arrived; ``new`` sums up just those."""
    return days.unionByName(new).groupBy("order_date").agg(
        F.sum("order_rows").alias("order_rows"), F.hll_union_agg("buyers").alias("buyers")
    )


def buyers_any_period(days: DataFrame) -> DataFrame:
    """Order rows and estimated buyers from each day to each later one.

    ``days`` has one row for each day with orders, so it is small however many orders there are.
    """
    until = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    period = Window.partitionBy("from_date").orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    begun = days.withColumn("from_dates", F.collect_list("order_date").over(until))
    return begun.select("*", F.explode("from_dates").alias("from_date")).select(
        F.col("from_date").cast("date").alias("from_date"),
        F.col("order_date").cast("date").alias("to_date"),
        F.sum("order_rows").over(period).alias("order_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers").over(period)).cast("double").alias("buyers_est"),
    )


EXACT_BUYERS_SQL = f"""
WITH o AS (SELECT CAST({q.ts('timestamp')} AS DATE) AS day, user_id FROM shop_transactions),
days AS (SELECT DISTINCT day FROM o WHERE day IS NOT NULL)
SELECT a.day AS from_date, b.day AS to_date, COUNT(*) AS order_rows, COUNT(DISTINCT user_id) AS buyers
FROM days a JOIN days b ON a.day <= b.day JOIN o ON o.day BETWEEN a.day AND b.day GROUP BY a.day, b.day
"""
