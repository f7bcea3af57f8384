"""Catalogue operators: prices from price history, availability, category listings.

Price histories are short arrays inside each product row, so they are
sorted and read with JVM array functions row by row: no shuffle beyond the
one that collapses repeated product rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.money import exact, round_half_up
from basketry.functions.timeparse import parse_iso
from basketry.operators import sqlparts as q
from basketry.operators.normalize import category_dim, distinct_copies, product_dim


def _sorted_history(col: str = "price_history"):
    """Entries as ``struct(date, pos, price)`` sorted by date text, then list position."""
    return F.array_sort(
        F.transform(
            F.col(col),
            lambda e, i: F.struct(
                e["date"].alias("date"), i.alias("pos"), e["price"].alias("price")
            ),
        )
    )


def current_prices(products: DataFrame) -> DataFrame:
    """Current price (latest date, later list entry on equal dates) and first listing date."""
    hist = products.select("product_id", "base_price", _sorted_history().alias("h"))
    last = F.try_element_at("h", F.lit(-1))
    first = F.try_element_at("h", F.lit(1))
    # Repeated product rows give identical results, collapsed after the
    # history is reduced to four values.
    return distinct_copies(
        hist.select(
            "product_id",
            last["price"].alias("current_price"),
            first["date"].alias("first_date"),
            F.array_size("h").cast("int").alias("price_count"),
            (last["price"] == F.col("base_price")).alias("matches_base"),
        )
    )


CURRENT_PRICES_SQL = """
WITH p AS (SELECT product_id, any_value(base_price) AS base_price, any_value(price_history) AS h
           FROM shop_products GROUP BY product_id),
e AS (SELECT product_id, base_price, unnest(h) AS x, generate_subscripts(h, 1) AS pos FROM p),
r AS (SELECT product_id, base_price, x.price AS price, x.date AS date,
             row_number() OVER (PARTITION BY product_id ORDER BY x.date, pos) AS asc_no,
             row_number() OVER (PARTITION BY product_id ORDER BY x.date DESC, pos DESC) AS desc_no,
             COUNT(*) OVER (PARTITION BY product_id) AS n
      FROM e)
SELECT p.product_id, cur.price AS current_price, fst.date AS first_date,
       CAST(coalesce(len(p.h), 0) AS INTEGER) AS price_count, cur.price = p.base_price AS matches_base
FROM p LEFT JOIN r cur ON cur.product_id = p.product_id AND cur.desc_no = 1
LEFT JOIN r fst ON fst.product_id = p.product_id AND fst.asc_no = 1
"""


def price_history_rows(products: DataFrame) -> DataFrame:
    """One row per price entry in date order with the change from the previous price."""
    base = distinct_copies(products.select("product_id", "price_history"))
    hist = base.select("product_id", _sorted_history().alias("h"))
    rows = hist.select(
        "product_id",
        F.posexplode("h").alias("k", "e"),
        F.array_size("h").alias("n"),
        F.col("h"),
    )
    prev = F.when(F.col("k") > 0, F.try_element_at("h", F.col("k").cast("int")))
    return rows.select(
        "product_id",
        (F.col("k") + 1).cast("int").alias("version"),
        F.col("e.date").alias("date"),
        F.col("e.price").alias("price"),
        (exact(F.col("e.price")) - exact(prev["price"])).cast("double").alias("change"),
        (F.col("k") == F.col("n") - 1).alias("is_current"),
    )


PRICE_HISTORY_ROWS_SQL = """
WITH p AS (SELECT product_id, any_value(price_history) AS h FROM shop_products GROUP BY product_id),
e AS (SELECT product_id, unnest(h) AS x, generate_subscripts(h, 1) AS pos, len(h) AS n FROM p),
r AS (SELECT product_id, x.date AS date, x.price AS price, n,
             row_number() OVER (PARTITION BY product_id ORDER BY x.date, pos) AS v FROM e)
SELECT product_id, CAST(v AS INTEGER) AS version, date, price,
       CAST(CAST(price AS DECIMAL(28,8)) - CAST(lag(price) OVER (PARTITION BY product_id ORDER BY v) AS DECIMAL(28,8)) AS DOUBLE) AS change,
       v = n AS is_current
FROM r
"""


def price_at_order(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Each order line's price beside the one listed for the product when it was ordered.

    Listed is the latest entry of the price history no later than the order, of equal
    dates the one further down the list.  Repeated rows of an order's status count once.
    """
    entry = lambda e, i: F.struct(parse_iso(e["date"]).alias("date"), i.alias("pos"), e["price"].alias("price"))
    dated = F.filter(F.transform("price_history", entry), lambda e: e["date"].isNotNull() & e["price"].isNotNull())
    listed = distinct_copies(products.select("product_id", "price_history")).select("product_id", dated.alias("_dated"))
    orders = distinct_copies(transactions.select("transaction_id", "status", "timestamp", "items"))
    lines = orders.select("transaction_id", "status", parse_iso("timestamp").alias("_at"), F.posexplode("items").alias("_pos", "_item")).select(
        "transaction_id", "status", "_at", (F.col("_pos") + 1).cast("int").alias("line"), "_item.product_id", "_item.unit_price"
    )
    price = F.array_max(F.filter("_dated", lambda e: e["date"] <= F.col("_at")))["price"]
    return lines.join(listed, "product_id", "left").select(
        "transaction_id",
        "status",
        "line",
        "product_id",
        "unit_price",
        price.alias("listed_price"),
        round_half_up(exact("unit_price") - exact(price)).alias("price_gap"),
    )


PRICE_AT_ORDER_SQL = f"""
WITH orders AS (
  SELECT transaction_id, status, any_value(items) AS items, any_value({q.ts('timestamp')}) AS ordered
  FROM shop_transactions GROUP BY transaction_id, status
),
lines AS (SELECT transaction_id, status, ordered, unnest(items) AS item, generate_subscripts(items, 1) AS line FROM orders),
history AS (SELECT product_id, any_value(price_history) AS h FROM shop_products GROUP BY product_id),
entries AS (SELECT product_id, unnest(h) AS e, generate_subscripts(h, 1) AS pos FROM history),
dated AS (SELECT product_id, e.price AS price, {q.ts('e.date')} AS day, pos FROM entries WHERE e.price IS NOT NULL),
priced AS (
  SELECT l.*, (SELECT arg_max(d.price, (d.day, d.pos)) FROM dated d WHERE d.product_id = l.item.product_id AND d.day <= l.ordered) AS listed
  FROM lines l
)
SELECT transaction_id, status, CAST(line AS INTEGER) AS line, item.product_id AS product_id, item.unit_price AS unit_price,
       listed AS listed_price, CAST(ROUND(CAST(item.unit_price AS DECIMAL(28,8)) - CAST(listed AS DECIMAL(28,8)), 2) AS DOUBLE) AS price_gap
FROM priced
"""


def available_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Active products with stock left, with their category name (null if unknown)."""
    return (
        product_dim(products)
        .where(F.col("is_active") & (F.col("current_stock") > 0))
        .join(category_dim(categories), "category_id", "left")
        .select(
            "product_id",
            "product_name",
            "category_id",
            "category_name",
            "base_price",
            "current_stock",
        )
    )


AVAILABLE_PRODUCTS_SQL = f"""
WITH {q.PRODUCTS}
SELECT p.product_id, p.product_name, p.category_id, c.name AS category_name, p.base_price, p.current_stock
FROM products p LEFT JOIN shop_categories c USING (category_id)
WHERE p.is_active AND p.current_stock > 0
"""


def categories_with_products(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Each category with the sorted ids of its products embedded (empty list if none).

    The listing is one array per category by definition; it is built by a
    partial ``collect_set`` (de-duplicated on the map side) so only distinct
    ids reach the category's task.
    """
    listed = (
        products.select("category_id", "product_id")
        .groupBy("category_id")
        .agg(F.array_sort(F.collect_set("product_id")).alias("product_ids"))
    )
    return (
        category_dim(categories)
        .join(listed, "category_id", "left")
        .select(
            "category_id",
            "category_name",
            F.coalesce("product_ids", F.array().cast("array<string>")).alias("product_ids"),
        )
        .withColumn("product_count", F.array_size("product_ids").cast("long"))
    )


CATEGORIES_WITH_PRODUCTS_SQL = """
WITH lp AS (SELECT category_id, list_sort(list(DISTINCT product_id)) AS ids
            FROM shop_products WHERE product_id IS NOT NULL GROUP BY category_id)
SELECT c.category_id, c.name AS category_name, coalesce(lp.ids, []::VARCHAR[]) AS product_ids,
       CAST(len(coalesce(lp.ids, []::VARCHAR[])) AS BIGINT) AS product_count
FROM shop_categories c LEFT JOIN lp USING (category_id)
"""
