"""Cleaning, dimensions and order lines.

These are the shared inputs of every report: parsed times, one row per
product, category or user, and one row per order line.  Raw rows are never
dropped or repaired here; repeated raw rows of a dimension (which are
identical copies) collapse to one so that joins never multiply facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.timeparse import month_text, parse_iso
from basketry.operators import sqlparts as _q


def clean_transactions(transactions: DataFrame) -> DataFrame:
    """Every order row with ``transaction_ts``, ``transaction_date`` and ``item_count``.

    A timestamp that is not valid ``yyyy-MM-ddTHH:mm:ss`` text gives nulls,
    never an error or a dropped row.
    """
    ts = parse_iso("timestamp")
    return transactions.select(
        "transaction_id",
        "session_id",
        "user_id",
        "timestamp",
        ts.alias("transaction_ts"),
        F.to_date(ts).alias("transaction_date"),
        F.coalesce(F.array_size("items"), F.lit(0)).cast("long").alias("item_count"),
        "subtotal",
        "discount",
        "total",
        "payment_method",
        "status",
    )


def clean_users(users: DataFrame) -> DataFrame:
    """Every user row with parsed registration and activity times, location flattened."""
    reg = parse_iso("registration_date")
    return users.select(
        "user_id",
        "registration_date",
        reg.alias("registration_ts"),
        month_text(reg).alias("registration_month"),
        parse_iso("last_active").alias("last_active_ts"),
        F.col("geo_data.city").alias("city"),
        F.col("geo_data.state").alias("state"),
        F.col("geo_data.country").alias("country"),
    )


def product_dim(products: DataFrame, *columns: str) -> DataFrame:
    """One row per product id with the columns reports join on.

    Rows sharing a product id are identical copies, so any one is kept.
    ``columns`` picks which of ``product_name, category_id, base_price,
    current_stock, is_active`` to keep (default: all); only those are read
    from the source and travel through the de-duplicating shuffle.
    """
    source = {
        "product_name": F.col("name").alias("product_name"),
        "category_id": F.col("category_id"),
        "base_price": F.col("base_price"),
        "current_stock": F.col("current_stock"),
        "is_active": F.col("is_active"),
    }
    wanted = columns or tuple(source)
    return distinct_copies(products.select("product_id", *[source[c] for c in wanted]))


def category_dim(categories: DataFrame) -> DataFrame:
    """Category id and display name, one row per category row."""
    return categories.select("category_id", F.col("name").alias("category_name"))


def user_dim(users: DataFrame, *columns: str) -> DataFrame:
    """One row per user id (repeated user rows are copies)."""
    cols = ["user_id", *columns]
    return distinct_copies(users.select(*cols))


def distinct_copies(df: DataFrame, *key: str) -> DataFrame:
    """Collapse identical rows with a hash aggregate.

    Used where rows sharing ``key`` are promised to be identical copies: a
    plain ``distinct`` then equals de-duplication by key, and it plans as a
    hash aggregate instead of the sort that ``dropDuplicates`` needs for
    text columns.  The aggregate runs partially in every map task before
    the shuffle, so a row delivered millions of times (a third of a table,
    say) leaves each task once instead of sending every copy to the one task
    owning its key.  Maps cannot be grouped (and the raw carts may repeat a
    key), so a frame with a map column is de-duplicated on ``key`` (default:
    the first column) instead, which also combines map-side; operators
    derive what they need from a map first wherever they can.
    """
    keys = list(key) or [df.columns[0]]
    if any(isinstance(f.dataType, T.MapType) for f in df.schema.fields):
        return df.dropDuplicates(keys)
    return df.distinct()


# Copies of a row beyond which they are collapsed before the shuffle.
MANY_COPIES = 10_000
KEY_GROUPS = 2**20
# Wide rows that one task sorts at most; of sessions they are about 450 MB.
SORTED_ROWS = 250_000


def placed_copies(rows: DataFrame, *keys: str, ranges: bool = False) -> DataFrame:
    """Collapse identical wide rows, placed by hash or by ranges of ``keys`` and sorted by them.

    :func:`distinct_copies` holds all different rows of a map task in memory, which for
    nested columns is many times the size of their file.  Here each row is shuffled once
    and compared with its neighbours in one sort, which spills where memory is short.
    Rows repeated more than :data:`MANY_COPIES` times still leave each map task once.  They are
    found by counts of :data:`KEY_GROUPS` groups of keys, so no task holds all its keys.
    Large tables get more partitions than the session's setting, so that each has about :data:`SORTED_ROWS` rows at most.
    """
    group = F.pmod(F.xxhash64(*keys), F.lit(KEY_GROUPS)).alias("_group")
    often = F.broadcast(rows.groupBy(group).count().where(F.col("count") > MANY_COPIES).select("_group"))
    grouped = rows.select("*", group)
    has_maps = any(isinstance(f.dataType, T.MapType) for f in rows.schema)
    compared = [*keys, *([] if has_maps else [c for c in rows.columns if c not in keys])]
    many = grouped.join(often, "_group", "left_semi").select(rows.columns)
    once = many.dropDuplicates(compared).unionByName(grouped.join(often, "_group", "left_anti").select(rows.columns))
    parts = -(-rows.count() // SORTED_ROWS)
    more = [parts] if parts > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    placed = once.repartitionByRange(*more, *keys) if ranges else once.repartition(*more, *keys)
    copy = F.row_number().over(Window.partitionBy(*compared).orderBy(*keys))
    return placed.withColumn("_copy", copy).where("_copy = 1").drop("_copy")


def distinct_sessions(sessions: DataFrame, *columns: str) -> DataFrame:
    """One row per session id with the given columns.

    Repeated session rows are identical deliveries; only the named columns
    travel through the de-duplicating shuffle.
    """
    cols = ["session_id", *[c for c in columns if c != "session_id"]]
    return distinct_copies(sessions.select(*cols))


def line_items(transactions: DataFrame) -> DataFrame:
    """One row per element of ``items``, with the order's columns and parsed time.

    ``line`` is the 1-based position in ``items``.  A repeated order row gives
    its lines again; a null or empty list gives none.  This is a narrow
    operation: no shuffle.
    """
    ts = parse_iso("timestamp")
    exploded = transactions.select(
        "transaction_id",
        "user_id",
        "session_id",
        "payment_method",
        "status",
        ts.alias("transaction_ts"),
        F.posexplode("items").alias("pos", "item"),
    )
    return exploded.select(
        "transaction_id",
        "user_id",
        "session_id",
        "payment_method",
        "status",
        "transaction_ts",
        F.to_date("transaction_ts").alias("transaction_date"),
        (F.col("pos") + 1).cast("int").alias("line"),
        F.col("item.product_id").alias("product_id"),
        F.col("item.quantity").alias("quantity"),
        F.col("item.unit_price").alias("unit_price"),
        F.col("item.subtotal").alias("item_subtotal"),
    )


def order_lines(transactions: DataFrame) -> DataFrame:
    """The minimal line shape most reports need: order, product, quantity, subtotal."""
    return transactions.select(
        "transaction_id", F.posexplode("items").alias("pos", "item")
    ).select(
        "transaction_id",
        (F.col("pos") + 1).cast("int").alias("line"),
        F.col("item.product_id").alias("product_id"),
        F.col("item.quantity").alias("quantity"),
        F.col("item.subtotal").alias("item_subtotal"),
    )


def enriched_line_items(
    lines: DataFrame, products: DataFrame, categories: DataFrame, how: str = "left"
) -> DataFrame:
    """Lines joined to product then category.

    ``how="left"`` keeps lines whose product or category is unknown (nulls);
    ``how="inner"`` drops them, as a document-store lookup-and-unwind does.
    Product rows are de-duplicated before the join so lines never multiply.
    """
    prods = product_dim(products, "product_name", "category_id")
    cats = category_dim(categories)
    return lines.join(prods, "product_id", how).join(cats, "category_id", how)


def transaction_products(transactions: DataFrame) -> DataFrame:
    """Distinct (transaction_id, product_id) pairs over all lines."""
    return (
        transactions.select("transaction_id", F.explode("items.product_id").alias("product_id"))
        .distinct()
    )


def transactions_with_cohort(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Each order row with its own month and its buyer's registration month.

    Unknown users and unparsable times give a null month.
    """
    regs = user_dim(users, "registration_date").select(
        "user_id", month_text(parse_iso("registration_date")).alias("registration_month")
    )
    return transactions.select(
        "transaction_id",
        "user_id",
        "total",
        month_text(parse_iso("timestamp")).alias("transaction_month"),
    ).join(regs, "user_id", "left").select(
        "transaction_id", "user_id", "total", "transaction_month", "registration_month"
    )


# --- reference SQL (DuckDB) for tests ------------------------------------------


CLEAN_TRANSACTIONS_SQL = f"""
SELECT transaction_id, session_id, user_id, timestamp,
       {_q.ts('timestamp')} AS transaction_ts,
       CAST({_q.ts('timestamp')} AS DATE) AS transaction_date,
       CAST(coalesce(len(items), 0) AS BIGINT) AS item_count,
       subtotal, discount, total, payment_method, status
FROM shop_transactions
"""

CLEAN_USERS_SQL = f"""
SELECT user_id, registration_date,
       {_q.ts('registration_date')} AS registration_ts,
       {_q.month('registration_date')} AS registration_month,
       {_q.ts('last_active')} AS last_active_ts,
       geo_data.city AS city, geo_data.state AS state, geo_data.country AS country
FROM shop_users
"""

PRODUCT_DIM_SQL = f"""
WITH {_q.PRODUCTS}
SELECT product_id, product_name, category_id, base_price, current_stock, is_active FROM products
"""

CATEGORY_DIM_SQL = "SELECT category_id, name AS category_name FROM shop_categories"

LINE_ITEMS_SQL = f"""
WITH {_q.LINES}
SELECT transaction_id, user_id, session_id, payment_method, status,
       {_q.ts('timestamp')} AS transaction_ts,
       CAST({_q.ts('timestamp')} AS DATE) AS transaction_date,
       CAST(line AS INTEGER) AS line, product_id, quantity, unit_price, item_subtotal
FROM lines
"""

ENRICHED_LINE_ITEMS_SQL = f"""
WITH {_q.LINES}, {_q.PRODUCTS}
SELECT l.transaction_id, CAST(l.line AS INTEGER) AS line, l.product_id, l.quantity,
       l.item_subtotal, p.product_name, p.category_id, c.name AS category_name
FROM lines l LEFT JOIN products p USING (product_id)
LEFT JOIN shop_categories c ON c.category_id = p.category_id
"""

TRANSACTION_PRODUCTS_SQL = f"""
WITH {_q.LINES}
SELECT DISTINCT transaction_id, product_id FROM lines
"""

TRANSACTIONS_WITH_COHORT_SQL = f"""
WITH {_q.USERS}
SELECT t.transaction_id, t.user_id, t.total,
       {_q.month('t.timestamp')} AS transaction_month,
       {_q.month('u.registration_date')} AS registration_month
FROM shop_transactions t LEFT JOIN users u USING (user_id)
"""
