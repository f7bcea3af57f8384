"""The folders of test tables, and DuckDB views over the shop's tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os

SHOP_TABLES = [
    "shop_users",
    "shop_categories",
    "shop_products",
    "shop_transactions",
    "shop_sessions",
    "session_puts",
    "session_headers",
    "page_view_events",
    "cart_adds",
    "order_rates",
]


def data_dir(name: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, name)


def duck_views(folder: str):
    import duckdb

    con = duckdb.connect()
    for t in SHOP_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
