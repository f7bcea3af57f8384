"""Fragments of the DuckDB reference SQL kept beside the operators.

The reference queries restate each operator's result in plain SQL over the
raw tables so tests can compare the two.  These fragments express the same
time parsing and exact money rounding as :mod:`basketry.functions`.
"""

from __future__ import annotations


def ts(col: str) -> str:
    """Valid ``yyyy-MM-ddTHH:mm:ss`` text to a timestamp, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%dT%H:%M:%S') END)"
    )


def month(col: str) -> str:
    """``yyyy-MM`` of parsed time text."""
    return f"strftime({ts(col)}, '%Y-%m')"


def dec(col: str) -> str:
    return f"CAST({col} AS DECIMAL(28,8))"


def money(col: str) -> str:
    """Exact sum rounded half-up to cents, as DOUBLE."""
    return f"CAST(ROUND(SUM({dec(col)}), 2) AS DOUBLE)"


def mean(col: str) -> str:
    """Exact mean of cent amounts rounded half-up, in integer cents."""
    c = f"CAST(SUM({dec(col)}) * 100 AS HUGEINT)"
    n = f"COUNT({col})"
    return (
        f"(CASE WHEN {n} = 0 THEN NULL WHEN {c} >= 0 "
        f"THEN CAST((2 * {c} + {n}) // (2 * {n}) AS DOUBLE) / 100 "
        f"ELSE -CAST((-2 * {c} + {n}) // (2 * {n}) AS DOUBLE) / 100 END)"
    )


LINES = """
lines AS (
  SELECT transaction_id, user_id, session_id, payment_method, status, timestamp,
         pos AS line, item.product_id AS product_id, item.quantity AS quantity,
         item.unit_price AS unit_price, item.subtotal AS item_subtotal
  FROM (SELECT t.*, unnest(t.items) AS item, generate_subscripts(t.items, 1) AS pos
        FROM shop_transactions t)
)"""

PRODUCTS = """
products AS (
  SELECT product_id, any_value(name) AS product_name, any_value(category_id) AS category_id,
         any_value(base_price) AS base_price, any_value(current_stock) AS current_stock,
         any_value(is_active) AS is_active
  FROM shop_products GROUP BY product_id
)"""

USERS = """
users AS (
  SELECT user_id, any_value(registration_date) AS registration_date
  FROM shop_users GROUP BY user_id
)"""

SESSIONS = """
sessions AS (
  SELECT * FROM (
    SELECT s.*, row_number() OVER (PARTITION BY session_id) AS copy_no FROM shop_sessions s
  ) WHERE copy_no = 1
)"""
