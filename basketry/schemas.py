"""Declared schemas of the raw shop datasets.

Reading with a declared schema avoids an eager inference pass and keeps the
cart a map keyed by product id (inference over JSON would turn it into a
struct with one field per product).
"""

from __future__ import annotations

from pyspark.sql import types as T

GEO = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

SESSION_GEO = T.StructType(GEO.fields + [T.StructField("ip_address", T.StringType())])

DEVICE = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("browser", T.StringType()),
    ]
)

USERS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("geo_data", GEO),
        T.StructField("registration_date", T.StringType()),
        T.StructField("last_active", T.StringType()),
    ]
)

SUBCATEGORY = T.StructType(
    [
        T.StructField("subcategory_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("profit_margin", T.DoubleType()),
    ]
)

CATEGORIES = T.StructType(
    [
        T.StructField("category_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("subcategories", T.ArrayType(SUBCATEGORY)),
    ]
)

PRICE_POINT = T.StructType(
    [T.StructField("price", T.DoubleType()), T.StructField("date", T.StringType())]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category_id", T.StringType()),
        T.StructField("base_price", T.DoubleType()),
        T.StructField("current_stock", T.LongType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("price_history", T.ArrayType(PRICE_POINT)),
        T.StructField("creation_date", T.StringType()),
    ]
)

ITEM = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("subtotal", T.DoubleType()),
    ]
)

TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("items", T.ArrayType(ITEM)),
        T.StructField("subtotal", T.DoubleType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("total", T.DoubleType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

PAGE_VIEW = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("page_type", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category_id", T.StringType()),
        T.StructField("view_duration", T.LongType()),
    ]
)

CART_LINE = T.StructType(
    [T.StructField("quantity", T.LongType()), T.StructField("price", T.DoubleType())]
)

SESSIONS = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("start_time", T.StringType()),
        T.StructField("end_time", T.StringType()),
        T.StructField("duration_seconds", T.LongType()),
        T.StructField("geo_data", SESSION_GEO),
        T.StructField("device_profile", DEVICE),
        T.StructField("viewed_products", T.ArrayType(T.StringType())),
        T.StructField("page_views", T.ArrayType(PAGE_VIEW)),
        T.StructField("cart_contents", T.MapType(T.StringType(), CART_LINE)),
        T.StructField("conversion_status", T.StringType()),
        T.StructField("referrer", T.StringType()),
    ]
)

SESSION_PUTS = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("version", T.LongType()),
    ]
)

# The raw feed of the shop's app: sessions as loose events.
SESSION_HEADERS = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("start_time", T.StringType()),
        T.StructField("duration_seconds", T.LongType()),
        T.StructField("paid", T.BooleanType()),
    ]
)

PAGE_VIEW_EVENTS = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("page_type", T.StringType()),
        T.StructField("product_id", T.StringType()),
    ]
)

CART_ADDS = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("added_at", T.StringType()),
    ]
)

ORDER_RATES = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("discount_rate", T.DoubleType()),
    ]
)

# Dataset name -> (stored table name, schema).  The short names are the ones
# the batch jobs report; the stored names are the files in a data folder.
DATASETS = {
    "users": ("shop_users", USERS),
    "categories": ("shop_categories", CATEGORIES),
    "products": ("shop_products", PRODUCTS),
    "transactions": ("shop_transactions", TRANSACTIONS),
    "sessions": ("shop_sessions", SESSIONS),
}

TABLE_SCHEMAS = {table: schema for table, schema in DATASETS.values()}
TABLE_SCHEMAS |= {
    "session_puts": SESSION_PUTS,
    "session_headers": SESSION_HEADERS,
    "page_view_events": PAGE_VIEW_EVENTS,
    "cart_adds": CART_ADDS,
    "order_rates": ORDER_RATES,
}
