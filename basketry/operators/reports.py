"""The standard sales reports.

Two revenues are kept apart on purpose: product and category reports sum
line subtotals (before discount), user, cohort and monthly reports sum order
totals (after discount).  Nothing is filtered or de-duplicated first: every
status counts, a repeated order row adds to sums again but counts once in
``transaction_count``.

Plans aggregate before they join wherever the result allows it, so joins
with a dimension see one row per key instead of one row per line; partial
(map-side) aggregation keeps a few very hot products or users from
overloading one task.  Ties in every ordering are broken by key so reruns
give identical output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.money import mean_half_up, money, round_half_up, sum_exact
from basketry.functions.timeparse import month_text, parse_iso
from basketry.operators import sqlparts as q
from basketry.operators.normalize import (
    category_dim,
    order_lines,
    product_dim,
    transactions_with_cohort,
)

HIGH_VALUE_ABOVE = 15
MEDIUM_VALUE_FROM = 5


def segment_of(order_count, high_above: int = HIGH_VALUE_ABOVE, medium_from: int = MEDIUM_VALUE_FROM):
    """Segment by order count: above 15 High, from 5 Medium, else Low."""
    return (
        F.when(order_count > high_above, "High Value")
        .when(order_count >= medium_from, "Medium Value")
        .otherwise("Low Value")
    )


def _product_sales(transactions: DataFrame) -> DataFrame:
    return order_lines(transactions).groupBy("product_id").agg(
        F.sum("quantity").alias("total_quantity_sold"),
        money("item_subtotal").alias("total_item_revenue"),
        F.count_distinct("transaction_id").alias("transaction_count"),
    )


def top_products(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Per product sold: units, line revenue and distinct orders, best sellers first."""
    names = product_dim(products, "product_name", "category_id")
    return (
        _product_sales(transactions)
        .join(names, "product_id", "left")
        .select(
            "product_id",
            "product_name",
            "category_id",
            "total_quantity_sold",
            "total_item_revenue",
            "transaction_count",
        )
        .orderBy(F.desc("total_quantity_sold"), F.asc("product_id"))
    )


TOP_PRODUCTS_SQL = f"""
WITH {q.LINES}, {q.PRODUCTS}
SELECT l.product_id, p.product_name, p.category_id,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity_sold,
       {q.money('item_subtotal')} AS total_item_revenue,
       COUNT(DISTINCT transaction_id) AS transaction_count
FROM lines l LEFT JOIN products p USING (product_id)
GROUP BY l.product_id, p.product_name, p.category_id
ORDER BY total_quantity_sold DESC, product_id
"""


def chart_top_products(transactions: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with most units sold, with names: the best-seller chart feed.

    Only units are aggregated; the top ``k`` are taken before the name
    lookup, so the join sees ``k`` rows.
    """
    units = order_lines(transactions).groupBy("product_id").agg(
        F.sum("quantity").alias("total_quantity_sold")
    )
    top = units.orderBy(F.desc("total_quantity_sold"), F.asc("product_id")).limit(k)
    names = product_dim(products, "product_name")
    return (
        top.join(names, "product_id", "left")
        .select("product_id", "product_name", "total_quantity_sold")
        .orderBy(F.desc("total_quantity_sold"), F.asc("product_id"))
    )


CHART_TOP_PRODUCTS_SQL = f"""
WITH {q.LINES}, {q.PRODUCTS}
SELECT l.product_id, p.product_name, CAST(SUM(quantity) AS BIGINT) AS total_quantity_sold
FROM lines l LEFT JOIN products p USING (product_id)
GROUP BY l.product_id, p.product_name
ORDER BY total_quantity_sold DESC, product_id
LIMIT 10
"""


def doc_product_popularity(transactions: DataFrame, k: int = 10) -> DataFrame:
    """Ten best sellers by units, ids only, as the document-store aggregation reports."""
    return (
        order_lines(transactions)
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("total_quantity_sold"))
        .orderBy(F.desc("total_quantity_sold"), F.asc("product_id"))
        .limit(k)
    )


DOC_PRODUCT_POPULARITY_SQL = f"""
WITH {q.LINES}
SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS total_quantity_sold
FROM lines GROUP BY product_id
ORDER BY total_quantity_sold DESC, product_id
LIMIT 10
"""


def _lines_with_category(transactions: DataFrame, products: DataFrame, how: str) -> DataFrame:
    cats = product_dim(products, "category_id")
    return order_lines(transactions).join(cats, "product_id", how)


def category_revenue(transactions: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Line revenue, units and distinct orders per category.

    Lines of unknown products form the group with a null id and name; an
    unknown category keeps its id with a null name.  Names are attached
    after aggregating.
    """
    agg = _lines_with_category(transactions, products, "left").groupBy("category_id").agg(
        money("item_subtotal").alias("total_revenue"),
        F.sum("quantity").alias("total_quantity_sold"),
        F.count_distinct("transaction_id").alias("transaction_count"),
    )
    return (
        agg.join(category_dim(categories), "category_id", "left")
        .select(
            "category_id",
            "category_name",
            "total_revenue",
            "total_quantity_sold",
            "transaction_count",
        )
        .orderBy(F.desc("total_revenue"), F.asc("category_id"))
    )


CATEGORY_REVENUE_SQL = f"""
WITH {q.LINES}, {q.PRODUCTS}
SELECT p.category_id, c.name AS category_name,
       {q.money('item_subtotal')} AS total_revenue,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity_sold,
       COUNT(DISTINCT transaction_id) AS transaction_count
FROM lines l LEFT JOIN products p USING (product_id)
LEFT JOIN shop_categories c ON c.category_id = p.category_id
GROUP BY p.category_id, c.name
ORDER BY total_revenue DESC, category_id
"""


def doc_category_revenue(transactions: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """As :func:`category_revenue`, but lines of unknown products or categories are dropped."""
    # Without an order count the lines reduce to one row per product before any join.
    per_product = order_lines(transactions).groupBy("product_id").agg(
        sum_exact("item_subtotal").alias("revenue"), F.sum("quantity").alias("units")
    )
    cats = category_dim(categories)
    agg = (
        per_product.join(product_dim(products, "category_id"), "product_id")
        .groupBy("category_id")
        .agg(round_half_up(F.sum("revenue")).alias("total_revenue"), F.sum("units").alias("total_quantity_sold"))
    )
    return (
        agg.join(cats, "category_id", "inner")
        .select("category_id", "category_name", "total_revenue", "total_quantity_sold")
        .orderBy(F.desc("total_revenue"), F.asc("category_id"))
    )


DOC_CATEGORY_REVENUE_SQL = f"""
WITH {q.LINES}, {q.PRODUCTS}
SELECT p.category_id, c.name AS category_name,
       {q.money('item_subtotal')} AS total_revenue,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity_sold
FROM lines l JOIN products p USING (product_id)
JOIN shop_categories c ON c.category_id = p.category_id
GROUP BY p.category_id, c.name
ORDER BY total_revenue DESC, category_id
"""


def category_monthly_revenue(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Line revenue, units and distinct orders per category and calendar month."""
    lines = transactions.select(
        "transaction_id",
        month_text(parse_iso("timestamp")).alias("revenue_month"),
        F.explode("items").alias("item"),
    ).select(
        "transaction_id",
        "revenue_month",
        F.col("item.product_id").alias("product_id"),
        F.col("item.quantity").alias("quantity"),
        F.col("item.subtotal").alias("item_subtotal"),
    )
    cats = product_dim(products, "category_id")
    return (
        lines.join(cats, "product_id", "left")
        .groupBy("category_id", "revenue_month")
        .agg(
            money("item_subtotal").alias("revenue"),
            F.sum("quantity").alias("units"),
            F.count_distinct("transaction_id").alias("orders"),
        )
    )


CATEGORY_MONTHLY_REVENUE_SQL = f"""
WITH {q.LINES}, {q.PRODUCTS}
SELECT p.category_id, {q.month('l.timestamp')} AS revenue_month,
       {q.money('item_subtotal')} AS revenue,
       CAST(SUM(quantity) AS BIGINT) AS units,
       COUNT(DISTINCT transaction_id) AS orders
FROM lines l LEFT JOIN products p USING (product_id)
GROUP BY ALL
"""


def top_products_per_category(
    transactions: DataFrame, products: DataFrame, k: int = 5, buckets: int = 64
) -> DataFrame:
    """The ``k`` best-selling known products of each category by units.

    Ranked by units descending, then product id; ranks have no gaps.  The
    top-k runs in two steps so a category with very many products is never
    ranked in one task: first within ``buckets`` hash buckets of products,
    then over the at most ``buckets * k`` survivors per category.
    """
    from basketry.operators.ranking import top_k_per_group

    units = order_lines(transactions).groupBy("product_id").agg(
        F.sum("quantity").alias("units")
    )
    cats = product_dim(products, "category_id")
    ranked = top_k_per_group(
        units.join(cats, "product_id", "inner"),
        group_cols=["category_id"],
        order_cols=[F.desc("units"), F.asc("product_id")],
        k=k,
        split_col="product_id",
        buckets=buckets,
        rank_col="rank",
    )
    return ranked.select("category_id", "rank", "product_id", "units")


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH {q.LINES}, {q.PRODUCTS},
units AS (
  SELECT p.category_id, l.product_id, CAST(SUM(quantity) AS BIGINT) AS units
  FROM lines l JOIN products p USING (product_id)
  GROUP BY p.category_id, l.product_id
)
SELECT category_id, rank, product_id, units FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY category_id ORDER BY units DESC, product_id) AS INTEGER) AS rank
  FROM units
) WHERE rank <= 5
"""


def user_segments(
    transactions: DataFrame,
    high_above: int = HIGH_VALUE_ABOVE,
    medium_from: int = MEDIUM_VALUE_FROM,
) -> DataFrame:
    """Per buying user: distinct orders, spend after discount, mean order value, segment."""
    agg = transactions.groupBy("user_id").agg(
        F.count_distinct("transaction_id").alias("transaction_count"),
        sum_exact("total").alias("spent_exact"),
        F.count("total").alias("n_totals"),
    )
    return (
        agg.select(
            "user_id",
            "transaction_count",
            round_half_up(F.col("spent_exact")).alias("total_spent"),
            mean_half_up(F.col("spent_exact"), F.col("n_totals")).alias("average_order_value"),
            segment_of(F.col("transaction_count"), high_above, medium_from).alias("segment"),
        )
        .orderBy(F.desc("total_spent"), F.asc("user_id"))
    )


USER_SEGMENTS_SQL = f"""
SELECT user_id, COUNT(DISTINCT transaction_id) AS transaction_count,
       {q.money('total')} AS total_spent,
       {q.mean('total')} AS average_order_value,
       CASE WHEN COUNT(DISTINCT transaction_id) > 15 THEN 'High Value'
            WHEN COUNT(DISTINCT transaction_id) >= 5 THEN 'Medium Value'
            ELSE 'Low Value' END AS segment
FROM shop_transactions GROUP BY user_id
ORDER BY total_spent DESC, user_id
"""


def doc_user_segments(
    transactions: DataFrame,
    high_above: int = HIGH_VALUE_ABOVE,
    medium_from: int = MEDIUM_VALUE_FROM,
) -> DataFrame:
    """Segments as the document-store aggregation computes them: orders counted as rows."""
    return (
        transactions.groupBy("user_id")
        .agg(F.count("*").alias("transaction_count"), money("total").alias("total_spent"))
        .withColumn("segment", segment_of(F.col("transaction_count"), high_above, medium_from))
        .orderBy(F.desc("total_spent"), F.asc("user_id"))
    )


DOC_USER_SEGMENTS_SQL = f"""
SELECT user_id, COUNT(*) AS transaction_count, {q.money('total')} AS total_spent,
       CASE WHEN COUNT(*) > 15 THEN 'High Value' WHEN COUNT(*) >= 5 THEN 'Medium Value'
            ELSE 'Low Value' END AS segment
FROM shop_transactions GROUP BY user_id
ORDER BY total_spent DESC, user_id
"""


def segment_distribution(segments: DataFrame) -> DataFrame:
    """Users per segment, largest first; empty segments are absent."""
    return (
        segments.groupBy("segment")
        .agg(F.count("*").alias("user_count"))
        .orderBy(F.desc("user_count"), F.asc("segment"))
    )


SEGMENT_DISTRIBUTION_SQL = """
SELECT segment, COUNT(*) AS user_count FROM (
  SELECT user_id, CASE WHEN COUNT(DISTINCT transaction_id) > 15 THEN 'High Value'
                       WHEN COUNT(DISTINCT transaction_id) >= 5 THEN 'Medium Value'
                       ELSE 'Low Value' END AS segment
  FROM shop_transactions GROUP BY user_id
) GROUP BY segment ORDER BY user_count DESC, segment
"""


def cohort_analysis(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Buyers, orders and revenue per (registration month, order month)."""
    return (
        transactions_with_cohort(transactions, users)
        .groupBy("registration_month", "transaction_month")
        .agg(
            F.count_distinct("user_id").alias("active_users"),
            F.count_distinct("transaction_id").alias("transaction_count"),
            money("total").alias("revenue"),
        )
        .orderBy(F.asc_nulls_first("registration_month"), F.asc_nulls_first("transaction_month"))
    )


COHORT_ANALYSIS_SQL = f"""
WITH {q.USERS}
SELECT {q.month('u.registration_date')} AS registration_month,
       {q.month('t.timestamp')} AS transaction_month,
       COUNT(DISTINCT t.user_id) AS active_users,
       COUNT(DISTINCT t.transaction_id) AS transaction_count,
       {q.money('t.total')} AS revenue
FROM shop_transactions t LEFT JOIN users u USING (user_id)
GROUP BY ALL
ORDER BY registration_month NULLS FIRST, transaction_month NULLS FIRST
"""


# Spark SQL text; ``{transactions}`` is bound to a DataFrame, so literal
# braces in the pattern are doubled.
MONTHLY_REVENUE_SPARK_SQL = """
SELECT revenue_month,
       COUNT(DISTINCT transaction_id) AS transaction_count,
       CAST(ROUND(SUM(amount), 2) AS DOUBLE) AS total_revenue,
       CASE WHEN COUNT(amount) > 0 THEN
         CAST(ROUND(CAST(SUM(amount) AS DECIMAL(30,8)) / CAST(COUNT(amount) AS DECIMAL(19,0)), 2) AS DOUBLE)
       END AS average_transaction_value
FROM (
  SELECT transaction_id,
         CAST(total AS DECIMAL(28,8)) AS amount,
         date_format(CASE WHEN timestamp RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\\\z'
                          THEN TRY_CAST(timestamp AS TIMESTAMP_NTZ) END, 'yyyy-MM') AS revenue_month
  FROM {transactions}
)
GROUP BY revenue_month
ORDER BY revenue_month ASC NULLS FIRST
"""


def monthly_revenue_sql(transactions: DataFrame) -> DataFrame:
    """Orders, revenue after discount and mean order value per month, as Spark SQL."""
    return transactions.sparkSession.sql(MONTHLY_REVENUE_SPARK_SQL, transactions=transactions)


MONTHLY_REVENUE_SQL = f"""
SELECT {q.month('timestamp')} AS revenue_month,
       COUNT(DISTINCT transaction_id) AS transaction_count,
       {q.money('total')} AS total_revenue,
       {q.mean('total')} AS average_transaction_value
FROM shop_transactions GROUP BY ALL
ORDER BY revenue_month NULLS FIRST
"""


def daily_revenue_by_payment(transactions: DataFrame) -> DataFrame:
    """Distinct orders and revenue after discount per day and payment method."""
    return (
        transactions.select(
            F.to_date(parse_iso("timestamp")).alias("order_date"),
            "payment_method",
            "transaction_id",
            "total",
        )
        .groupBy("order_date", "payment_method")
        .agg(
            F.count_distinct("transaction_id").alias("orders"),
            money("total").alias("revenue"),
        )
    )


DAILY_REVENUE_BY_PAYMENT_SQL = f"""
SELECT CAST({q.ts('timestamp')} AS DATE) AS order_date, payment_method,
       COUNT(DISTINCT transaction_id) AS orders, {q.money('total')} AS revenue
FROM shop_transactions GROUP BY ALL
"""


def remaining_stock(products: DataFrame) -> DataFrame:
    """Units left in stock over the catalogue, each product counted once."""
    return product_dim(products, "current_stock").agg(F.sum("current_stock").alias("remaining_units"))


REMAINING_STOCK_SQL = f"""
WITH {q.PRODUCTS}
SELECT CAST(SUM(current_stock) AS BIGINT) AS remaining_units FROM products
"""
