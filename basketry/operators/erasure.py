"""Erasing users from all shop tables, with whatever belongs to them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.config import checkpoint_root

ERASED_TABLES = [
    "shop_users", "shop_sessions", "shop_transactions", "session_puts", "session_headers", "page_view_events", "cart_adds", "order_rates",
]


# Ids up to which every task gets all of them.
FEW_IDS = 1_000_000


def without_ids(table: DataFrame, key: str, ids: DataFrame, users: list[str]) -> DataFrame:
    """The rows whose ``key`` is none of ``ids``, which hold those of all rows of the users.

    The users' own rows show by their user.  Only what ids others share with them takes a
    join, and these are mostly so few that whole rows need not be shuffled for it.
    """
    own = F.coalesce(F.col("user_id").isin(users), F.lit(False)) & F.col(key).isNotNull()
    checkpoint_root(table.sparkSession)
    shared = table.where(~own).select(key).join(ids, key, "left_semi").distinct().checkpoint()
    shared = F.broadcast(shared) if shared.count() <= FEW_IDS else shared
    return table.where(~own).join(shared, key, "left_anti").select(table.columns)


def without_users(tables: dict[str, DataFrame], users: list[str]) -> dict[str, DataFrame]:
    """The tables without the given users, their sessions, events, orders and store cells.

    Their sessions are those of either session table; their orders are those they
    placed or that came out of these sessions.  All other rows stay as they are,
    repeated ones and those with null ids included.
    """
    erased = lambda name: tables[name].where(F.col("user_id").isin(users))
    sessions = erased("shop_sessions").select("session_id").union(erased("session_headers").select("session_id")).distinct()
    orders = tables["shop_transactions"]
    placed = erased("shop_transactions").select("transaction_id")
    from_sessions = orders.join(sessions, "session_id", "left_semi").select("transaction_id")
    order_ids = placed.union(from_sessions).distinct()
    no_user = lambda name: tables[name].where(~F.coalesce(F.col("user_id").isin(users), F.lit(False)))
    no_session = lambda name: tables[name].join(sessions, "session_id", "left_anti").select(tables[name].columns)
    no_order = lambda name: tables[name].join(order_ids, "transaction_id", "left_anti").select(tables[name].columns)
    cell = reduce(lambda a, b: a | b, [F.col("row_key").startswith(f"{user}#") for user in users], F.lit(False))
    return {
        "shop_users": no_user("shop_users"),
        **{name: without_ids(tables[name], "session_id", sessions, users) for name in ("shop_sessions", "session_headers")},
        **{name: no_session(name) for name in ("page_view_events", "cart_adds")},
        "shop_transactions": without_ids(orders, "transaction_id", order_ids, users),
        "order_rates": no_order("order_rates"),
        "session_puts": tables["session_puts"].where(~F.coalesce(cell, F.lit(False))),
    }


_USER = "'user_00000001'"
_ERASED = f"""
WITH s AS (SELECT session_id FROM shop_sessions WHERE user_id = {_USER} UNION SELECT session_id FROM session_headers WHERE user_id = {_USER}),
o AS (SELECT DISTINCT transaction_id FROM shop_transactions WHERE user_id = {_USER} OR session_id IN (SELECT session_id FROM s WHERE session_id IS NOT NULL))
"""
_OWNED = {
    "shop_users": f"user_id = {_USER}",
    "session_puts": f"starts_with(row_key, {_USER} || '#')",
    **{t: "session_id IN (SELECT session_id FROM s WHERE session_id IS NOT NULL)" for t in ("shop_sessions", "session_headers", "page_view_events", "cart_adds")},
    **{t: "transaction_id IN (SELECT transaction_id FROM o WHERE transaction_id IS NOT NULL)" for t in ("shop_transactions", "order_rates")},
}
USER_ERASURE_SQL = _ERASED + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) FILTER (WHERE coalesce({owned}, false)) AS removed_rows, "
    f"COUNT(*) FILTER (WHERE NOT coalesce({owned}, false)) AS kept_rows FROM {t}"
    for t, owned in _OWNED.items()
)
