"""Crediting order revenue to the traffic source that brought the buyer.

An order belongs to its own session where that is known, otherwise to the
buyer's latest session that had started by then.  The second rule is an as-of
join: sessions and orders of one user and hour are ordered together, and
each hour hands its latest session on to later hours.  So the busiest user is
spread over many tasks, and what is ordered per user as a whole is one row an
hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.money import money
from basketry.functions.timeparse import parse_iso
from basketry.operators import sqlparts as q
from basketry.operators.clickstream import normalized_referrer
from basketry.operators.normalize import distinct_copies


def orders_with_session(transactions: DataFrame, visits: DataFrame) -> DataFrame:
    """Every order row with ``own``: whether its session is known, and that session's ``referrer``.

    Direct orders have no session id and skip the join, where they would all
    meet in one task.
    """
    orders = transactions.select("transaction_id", "session_id", "user_id", parse_iso("timestamp").alias("at"), "total")
    known = visits.select("session_id", "referrer", F.lit(True).alias("own"))
    linked = orders.where("session_id IS NOT NULL").join(known, "session_id", "left")
    direct = orders.where("session_id IS NULL")
    return linked.unionByName(direct, allowMissingColumns=True).withColumn("own", F.coalesce("own", F.lit(False)))


def latest_visit(orders: DataFrame, visits: DataFrame) -> DataFrame:
    """The orders with ``visit``: the user's latest session that started no later than ``at``.

    Of sessions that started together the one with the largest id counts.
    ``visit`` is null where there is none or the order's time or user is unknown.
    """
    hour = F.date_trunc("hour", "at").alias("hour")
    visit = F.struct("at", "session_id", "referrer").alias("visit")
    started = visits.where("at IS NOT NULL AND user_id IS NOT NULL").select("user_id", "at", hour, visit)
    timed = orders.where("at IS NOT NULL AND user_id IS NOT NULL").select("user_id", "at", hour, F.struct(*orders.columns).alias("order"))
    both = started.unionByName(timed, allowMissingColumns=True)

    # Orders come after the sessions that start in the same second.
    in_hour = Window.partitionBy("user_id", "hour").orderBy(
        "at", F.col("order").isNotNull(), "visit.session_id"
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    here = both.withColumn("here", F.last("visit", ignorenulls=True).over(in_hour)).where("order IS NOT NULL")

    before = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = both.groupBy("user_id", "hour").agg(F.max("visit").alias("latest"))
    earlier = hours.select("user_id", "hour", F.last("latest", ignorenulls=True).over(before).alias("earlier"))
    found = here.join(earlier, ["user_id", "hour"], "left").select("order.*", F.coalesce("here", "earlier").alias("visit"))
    return found.unionByName(orders.where("at IS NULL OR user_id IS NULL"), allowMissingColumns=True)


def revenue_by_channel(transactions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Orders and revenue per way of crediting (``own``, ``earlier`` or ``none``) and traffic source."""
    visits = distinct_copies(
        sessions.select("session_id", "user_id", parse_iso("start_time").alias("at"), normalized_referrer().alias("referrer"))
    )
    orders = orders_with_session(transactions, visits)
    own = orders.where("own").select(F.lit("own").alias("link"), "referrer", "transaction_id", "total")
    others = latest_visit(orders.where("NOT own").drop("referrer"), visits).select(
        F.when(F.col("visit").isNotNull(), "earlier").otherwise("none").alias("link"),
        F.col("visit.referrer").alias("referrer"),
        "transaction_id",
        "total",
    )
    return (
        own.unionByName(others)
        .groupBy("link", "referrer")
        .agg(F.count_distinct("transaction_id").alias("orders"), money("total").alias("revenue"))
    )


REVENUE_BY_CHANNEL_SQL = f"""
WITH visits AS (
  SELECT session_id, any_value(user_id) AS user_id, any_value({q.ts('start_time')}) AS at,
         lower(regexp_replace(any_value(referrer), '^\\s+|\\s+$', '', 'g')) AS referrer
  FROM shop_sessions GROUP BY session_id
),
orders AS (
  SELECT row_number() OVER () AS n, t.transaction_id, t.user_id, t.total, {q.ts('t.timestamp')} AS at,
         v.session_id AS own, v.referrer
  FROM shop_transactions t LEFT JOIN visits v ON v.session_id = t.session_id
),
earlier AS (
  SELECT o.n, v.session_id, v.referrer
  FROM orders o JOIN visits v ON v.user_id = o.user_id AND v.at <= o.at WHERE o.own IS NULL
  QUALIFY row_number() OVER (PARTITION BY o.n ORDER BY v.at DESC, v.session_id DESC) = 1
)
SELECT CASE WHEN own IS NOT NULL THEN 'own' WHEN e.session_id IS NOT NULL THEN 'earlier' ELSE 'none' END AS link,
       CASE WHEN own IS NOT NULL THEN o.referrer ELSE e.referrer END AS referrer,
       COUNT(DISTINCT transaction_id) AS orders, {q.money('total')} AS revenue
FROM orders o LEFT JOIN earlier e USING (n) GROUP BY ALL
"""
