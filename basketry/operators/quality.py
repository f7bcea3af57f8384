"""Data-quality operators: order validation, de-duplication and audits.

Rows sharing ``(transaction_id, status)`` are identical copies, so that pair
identifies a row's content.  Checks that need a lookup (known user, known
products) are computed once per distinct content and joined back by that
pair, never by a row number, so recomputing a lost partition gives the same
answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.money import array_sum_exact, exact, round_half_up
from basketry.functions.timeparse import parse_iso
from basketry.operators import sqlparts as q
from basketry.operators.normalize import distinct_copies

# Reasons, in the order they are checked; a row gets the first that fails.
REASONS = ["bad_timestamp", "no_items", "unknown_user", "unknown_product", "repeated_row"]

# How many copies of a rejected order one row may stand for.
COPIES_PER_ROW = 10_000

# Order status progression used to pick the current row of a re-sent order;
# completed counts as delivered.
STATUS_RANK = {"processing": 1, "shipped": 2, "delivered": 3, "completed": 3}


def join_content(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on order id and status; a null matches a null."""
    names = {"transaction_id": "_other_id", "status": "_other_status"}
    same = [F.col(name).eqNullSafe(F.col(other)) for name, other in names.items()]
    return left.join(right.withColumnsRenamed(names), same, how).drop(*names.values())


def validation_reasons(
    transactions: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """One row per distinct order content with its copy count and first failing check.

    Columns: ``transaction_id, status, copies, reason`` where ``reason`` is
    null when the content passes the first four checks.
    """
    known_users = users.select("user_id").distinct().withColumn("_known_user", F.lit(True))
    lines = transactions.select("transaction_id", "status", F.explode("items.product_id").alias("product_id"))
    # Reduced to distinct ids first, so no best seller's lines meet in one task.
    unknown_products = (
        lines.select("product_id").distinct().join(products.select("product_id"), "product_id", "left_anti")
    ).withColumnRenamed("product_id", "_unknown")
    # Copies share every column, so grouping by the user id as well changes
    # nothing and keeps the aggregate hash-based (fixed-width buffers only).
    content = transactions.groupBy("transaction_id", "status", "user_id").agg(
        F.count("*").alias("copies"),
        F.max(parse_iso("timestamp").isNull()).alias("_bad_ts"),
        F.max(F.coalesce(F.array_size("items"), F.lit(0)) == 0).alias("_no_items"),
    )
    bad_products = (
        lines.join(unknown_products, F.col("product_id").eqNullSafe(F.col("_unknown")), "left_semi")
        .select("transaction_id", "status")
        .distinct()
        .withColumn("_bad_product", F.lit(True))
    )
    checked = join_content(content.join(known_users, "user_id", "left"), bad_products, "left")
    reason = (
        F.when(F.col("_bad_ts"), "bad_timestamp")
        .when(F.col("_no_items"), "no_items")
        .when(F.col("_known_user").isNull(), "unknown_user")
        .when(F.col("_bad_product").isNotNull(), "unknown_product")
    )
    return checked.select("transaction_id", "status", "copies", reason.alias("reason"))


def rejected_copies(reasons: DataFrame) -> DataFrame:
    """``transaction_id, status, reason, copies``: how often each content is rejected.

    A content failing a check rejects all its copies; a passing content with
    ``k`` copies keeps one and rejects ``k - 1`` as ``repeated_row``.  An
    optional boolean ``seen`` column marks contents accepted earlier (by a
    previous micro-batch); all their copies are repeats.  A content rejected
    more than ``COPIES_PER_ROW`` times takes several rows.
    """
    seen = F.col("seen") if "seen" in reasons.columns else F.lit(False)
    n_rejected = F.when(F.col("reason").isNotNull() | seen, F.col("copies")).otherwise(F.col("copies") - 1)
    step = F.lit(COPIES_PER_ROW)
    return (
        reasons.withColumn("_n", n_rejected)
        .where("_n > 0")
        .select("*", F.explode(F.sequence(F.lit(0), F.col("_n") - 1, step)).alias("_from"))
        .select(
            "transaction_id",
            "status",
            F.coalesce("reason", F.lit("repeated_row")).alias("reason"),
            F.least(F.col("_n") - F.col("_from"), step).cast("int").alias("copies"),
        )
    )


def rejected_rows(reasons: DataFrame) -> DataFrame:
    """One row per rejected raw row; a heavily repeated order is spread over tasks first."""
    return (
        rejected_copies(reasons)
        .hint("rebalance")
        .select("transaction_id", "status", F.explode(F.array_repeat("reason", F.col("copies"))).alias("reason"))
    )


def valid_rows(transactions: DataFrame, reasons: DataFrame) -> DataFrame:
    """One raw row for each content that passes every check (and was not seen before)."""
    seen = F.col("seen") if "seen" in reasons.columns else F.lit(False)
    ok = reasons.where(F.col("reason").isNull() & ~seen).select("transaction_id", "status")
    return join_content(distinct_copies(transactions), ok, "left_semi")


def transaction_validation(
    transactions: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Rejected order rows with the first failing reason (one row per rejected raw row)."""
    return rejected_rows(validation_reasons(transactions, users, products))


TRANSACTION_VALIDATION_SQL = f"""
WITH c AS (
  SELECT transaction_id, status, COUNT(*) AS copies, any_value(user_id) AS user_id,
         bool_or({q.ts('timestamp')} IS NULL) AS bad_ts,
         bool_or(coalesce(len(items), 0) = 0) AS no_items
  FROM shop_transactions GROUP BY transaction_id, status
),
bp AS (
  SELECT DISTINCT transaction_id, status FROM (
    SELECT transaction_id, status, unnest(items).product_id AS product_id FROM shop_transactions
  ) l WHERE NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = l.product_id)
),
r AS (
  SELECT c.*, CASE WHEN bad_ts THEN 'bad_timestamp' WHEN no_items THEN 'no_items'
                   WHEN NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.user_id = c.user_id) THEN 'unknown_user'
                   WHEN bp.transaction_id IS NOT NULL THEN 'unknown_product' END AS reason
  FROM c LEFT JOIN bp USING (transaction_id, status)
)
SELECT transaction_id, status, coalesce(reason, 'repeated_row') AS reason
FROM r, range(CASE WHEN reason IS NULL THEN copies - 1 ELSE copies END)
"""


def dedupe_transactions(transactions: DataFrame) -> DataFrame:
    """One current row per order id: the most advanced status wins.

    ``max_by`` over a struct of the row is a partial aggregate, so repeated
    deliveries are collapsed on the map side.  Equal ranks are broken by the
    status text, so reruns keep the same row.
    """
    rank = F.coalesce(
        F.element_at(F.create_map(*[F.lit(x) for kv in STATUS_RANK.items() for x in kv]), F.col("status")),
        F.lit(0),
    )
    row = F.struct("session_id", "user_id", "timestamp", "total", "status")
    return (
        transactions.groupBy("transaction_id")
        .agg(
            F.max_by(row, F.struct(rank, F.col("status"))).alias("r"),
            F.count("*").alias("copies"),
        )
        .select(
            "transaction_id",
            "r.session_id",
            "r.user_id",
            "r.timestamp",
            "r.total",
            "r.status",
            "copies",
        )
    )


DEDUPE_TRANSACTIONS_SQL = """
WITH r AS (
  SELECT *, COUNT(*) OVER (PARTITION BY transaction_id) AS copies,
         row_number() OVER (PARTITION BY transaction_id ORDER BY
           CASE status WHEN 'processing' THEN 1 WHEN 'shipped' THEN 2 WHEN 'delivered' THEN 3
                       WHEN 'completed' THEN 3 ELSE 0 END DESC, status DESC) AS k
  FROM shop_transactions
)
SELECT transaction_id, session_id, user_id, timestamp, total, status, CAST(copies AS BIGINT) AS copies
FROM r WHERE k = 1
"""


def order_totals_check(transactions: DataFrame) -> DataFrame:
    """Recomputed subtotal from lines, checked against stored subtotal and total."""
    items_sum = array_sum_exact(F.coalesce(F.col("items"), F.array()), lambda x: exact(x["subtotal"]))
    base = transactions.select(
        "transaction_id", "status", "subtotal", "discount", "total", F.round(items_sum, 2).alias("items_dec")
    )
    base = distinct_copies(base)
    sub = exact("subtotal")
    return base.select(
        "transaction_id",
        "status",
        F.col("items_dec").cast("double").alias("items_subtotal"),
        (F.abs(sub - F.col("items_dec")) < F.lit(0.005)).alias("subtotal_ok"),
        (F.abs(exact("total") - (sub - exact("discount"))) <= F.lit(0.005)).alias("total_ok"),
        F.when(sub != 0, round_half_up(exact("discount") / sub)).alias("discount_rate"),
    )


ORDER_TOTALS_CHECK_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id, status) AS k
                          FROM shop_transactions) WHERE k = 1),
s AS (SELECT transaction_id, status,
             ROUND(coalesce((SELECT SUM(CAST(x.subtotal AS DECIMAL(28,8))) FROM (SELECT unnest(d.items) AS x)), 0), 2) AS items_dec,
             CAST(subtotal AS DECIMAL(28,8)) AS sub, CAST(discount AS DECIMAL(28,8)) AS dis,
             CAST(total AS DECIMAL(28,8)) AS tot
      FROM d)
SELECT transaction_id, status, CAST(items_dec AS DOUBLE) AS items_subtotal,
       abs(sub - items_dec) < 0.005 AS subtotal_ok,
       abs(tot - (sub - dis)) <= 0.005 AS total_ok,
       CASE WHEN sub <> 0 THEN CAST(ROUND(dis / sub, 2) AS DOUBLE) END AS discount_rate
FROM s
"""


def session_order_match(sessions: DataFrame, transactions: DataFrame) -> DataFrame:
    """One-row audit of the session-order link.

    Both sides are reduced to distinct ids before the join and the four
    counts come out of one aggregate over a tagged union, so no cross join
    is needed to put them in one row.
    """
    sess = sessions.select(
        "session_id",
        F.col("user_id").alias("s_user"),
        "conversion_status",
        F.array_size(F.map_keys("cart_contents")).alias("cart_size"),
    )
    sess = distinct_copies(sess)
    orders = (
        transactions.where(F.col("session_id").isNotNull())
        .select("transaction_id", "session_id", "user_id")
        .join(sess.select("session_id", "s_user"), "session_id", "left")
        .groupBy("transaction_id")
        .agg(
            F.bool_or(F.col("s_user").isNotNull()).alias("matched"),
            F.bool_or(F.col("s_user").isNotNull() & (F.col("s_user") != F.col("user_id"))).alias("mismatch"),
        )
    )
    referenced = transactions.where(F.col("session_id").isNotNull()).select("session_id").distinct()
    orphan_conversions = (
        sess.where((F.col("conversion_status") == "converted") & (F.col("cart_size") > 0))
        .join(referenced, "session_id", "left_anti")
    )
    tagged = orders.select(
        F.lit(1).alias("o"),
        F.col("matched").cast("int").alias("m"),
        F.col("mismatch").cast("int").alias("u"),
        F.lit(0).alias("c"),
    ).unionByName(
        orphan_conversions.select(
            F.lit(0).alias("o"), F.lit(0).alias("m"), F.lit(0).alias("u"), F.lit(1).alias("c")
        )
    )
    return tagged.agg(
        F.coalesce(F.sum("o"), F.lit(0)).cast("long").alias("orders_with_session"),
        F.coalesce(F.sum("m"), F.lit(0)).cast("long").alias("matched"),
        F.coalesce(F.sum("u"), F.lit(0)).cast("long").alias("user_mismatch"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("converted_without_order"),
    )


SESSION_ORDER_MATCH_SQL = """
WITH s AS (SELECT session_id, any_value(user_id) AS s_user, any_value(conversion_status) AS st,
                  any_value(cardinality(cart_contents)) AS cart_size
           FROM shop_sessions GROUP BY session_id),
o AS (SELECT DISTINCT t.transaction_id, t.user_id, s.s_user,
             s.session_id IS NOT NULL AS matched
      FROM shop_transactions t LEFT JOIN s USING (session_id) WHERE t.session_id IS NOT NULL),
oa AS (SELECT transaction_id, bool_or(matched) AS matched, bool_or(matched AND s_user <> user_id) AS mismatch
       FROM o GROUP BY transaction_id)
SELECT CAST((SELECT COUNT(*) FROM oa) AS BIGINT) AS orders_with_session,
       CAST((SELECT COUNT(*) FROM oa WHERE matched) AS BIGINT) AS matched,
       CAST((SELECT COUNT(*) FROM oa WHERE mismatch) AS BIGINT) AS user_mismatch,
       CAST((SELECT COUNT(*) FROM s WHERE st = 'converted' AND cart_size > 0
             AND session_id NOT IN (SELECT session_id FROM shop_transactions WHERE session_id IS NOT NULL)) AS BIGINT)
         AS converted_without_order
"""
