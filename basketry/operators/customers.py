"""Per-user measures: activity summary and cohort retention.

Sessions and orders are first reduced to one row per (user, session) or
(user, order) and then to one row per user, each step with partial
aggregation, so the busiest user (a test account with a tenth of all
sessions) is pre-aggregated on the map side instead of landing whole in one
task.  The per-user results are joined one row per user, which is never
skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.money import round_half_up, sum_exact
from basketry.functions.timeparse import month_text, parse_iso
from basketry.operators import sqlparts as q
from basketry.operators.normalize import user_dim


def user_activity_summary(users: DataFrame, sessions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Sessions, converted sessions, orders, spend and first order time per registered user."""
    per_session = (
        sessions.select(
            "user_id",
            "session_id",
            (F.col("conversion_status") == "converted").alias("converted"),
        )
        .groupBy("user_id", "session_id")
        .agg(F.bool_or("converted").alias("converted"))
    )
    session_stats = per_session.groupBy("user_id").agg(
        F.count("*").alias("sessions"),
        F.count_if(F.col("converted")).alias("converted_sessions"),
    )
    per_order = transactions.groupBy("user_id", "transaction_id").agg(
        F.first("total", ignorenulls=True).alias("total"),
        F.min(parse_iso("timestamp")).alias("first_ts"),
    )
    order_stats = per_order.groupBy("user_id").agg(
        F.count("*").alias("orders"),
        sum_exact("total").alias("spent_exact"),
        F.min("first_ts").alias("first_order_ts"),
    )
    return (
        user_dim(users)
        .join(session_stats, "user_id", "left")
        .join(order_stats, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
            F.coalesce("converted_sessions", F.lit(0)).cast("long").alias("converted_sessions"),
            F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
            F.coalesce(round_half_up(F.col("spent_exact")), F.lit(0.0)).alias("spent"),
            "first_order_ts",
        )
    )


USER_ACTIVITY_SUMMARY_SQL = f"""
WITH u AS (SELECT DISTINCT user_id FROM shop_users),
s AS (SELECT user_id, COUNT(DISTINCT session_id) AS sessions,
             COUNT(DISTINCT CASE WHEN conversion_status = 'converted' THEN session_id END) AS conv
      FROM shop_sessions GROUP BY user_id),
o1 AS (SELECT user_id, transaction_id, any_value(total) AS total, MIN({q.ts('timestamp')}) AS ts
       FROM shop_transactions GROUP BY user_id, transaction_id),
o AS (SELECT user_id, COUNT(*) AS orders, SUM({q.dec('total')}) AS spent, MIN(ts) AS first_ts
      FROM o1 GROUP BY user_id)
SELECT u.user_id, CAST(coalesce(s.sessions, 0) AS BIGINT) AS sessions,
       CAST(coalesce(s.conv, 0) AS BIGINT) AS converted_sessions,
       CAST(coalesce(o.orders, 0) AS BIGINT) AS orders,
       coalesce(CAST(ROUND(o.spent, 2) AS DOUBLE), 0.0) AS spent,
       o.first_ts AS first_order_ts
FROM u LEFT JOIN s USING (user_id) LEFT JOIN o USING (user_id)
"""


def _month_index(month_col):
    return F.year(month_col) * 12 + F.month(month_col)


def cohort_retention(users: DataFrame, transactions: DataFrame) -> DataFrame:
    """Share of each registration-month cohort buying in each month offset."""
    reg = parse_iso("registration_date")
    cohort_users = (
        user_dim(users, "registration_date")
        .select("user_id", reg.alias("reg_ts"))
        .where(F.col("reg_ts").isNotNull())
        .select("user_id", month_text("reg_ts").alias("cohort"), _month_index("reg_ts").alias("c_idx"))
    )
    sizes = cohort_users.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    ts = parse_iso("timestamp")
    buys = (
        transactions.select("user_id", ts.alias("ts"))
        .where(F.col("ts").isNotNull())
        .select("user_id", _month_index("ts").alias("o_idx"))
        .distinct()
    )
    active = (
        buys.join(cohort_users, "user_id")
        .select("cohort", (F.col("o_idx") - F.col("c_idx")).cast("int").alias("month_offset"), "user_id")
        .groupBy("cohort", "month_offset")
        .agg(F.count_distinct("user_id").alias("active_users"))
    )
    return active.join(sizes, "cohort").select(
        "cohort",
        "month_offset",
        "cohort_size",
        "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"),
    )


COHORT_RETENTION_SQL = f"""
WITH u AS (SELECT user_id, any_value({q.ts('registration_date')}) AS reg FROM shop_users GROUP BY user_id),
cu AS (SELECT user_id, strftime(reg, '%Y-%m') AS cohort, year(reg) * 12 + month(reg) AS c_idx
       FROM u WHERE reg IS NOT NULL),
sz AS (SELECT cohort, COUNT(*) AS cohort_size FROM cu GROUP BY cohort),
b AS (SELECT DISTINCT user_id, year(ts) * 12 + month(ts) AS o_idx
      FROM (SELECT user_id, {q.ts('timestamp')} AS ts FROM shop_transactions) WHERE ts IS NOT NULL),
a AS (SELECT cu.cohort, CAST(o_idx - c_idx AS INTEGER) AS month_offset, COUNT(DISTINCT b.user_id) AS active_users
      FROM b JOIN cu USING (user_id) GROUP BY ALL)
SELECT a.cohort, a.month_offset, CAST(sz.cohort_size AS BIGINT) AS cohort_size,
       CAST(a.active_users AS BIGINT) AS active_users, a.active_users / sz.cohort_size AS retention
FROM a JOIN sz USING (cohort)
"""
