"""Shop rules that derive session and order fields from raw events.

* :func:`session_page_events` flattens stored sessions into a click table
  (one row per page view) and :func:`assemble_sessions` nests such a table
  back into sessions: ordered views, products seen on detail pages, end time;
* :func:`cart_lines` builds carts from cart additions (at most
  ``per_add_cap`` units counted per addition, never more than the stock
  snapshot, priced at the current base price, empty lines removed) and
  :func:`session_carts` nests them;
* :func:`conversion_status` classifies a session from its evidence;
* :func:`build_sessions` applies these rules to the raw feed of an app and
  :func:`session_orders` gives the orders that its sessions produce;
* :func:`order_totals` recomputes subtotal, discount and total from lines
  and a discount rate.

All of it is grouping by session or order plus JVM array and map functions.
A nested session holds its own views and cart lines, so a task needs memory for
the largest session, not for all of a user's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.money import array_sum_exact, exact, round_half_up
from basketry.functions.timeparse import add_seconds, iso_text, parse_iso
from basketry.operators import sqlparts as q
from basketry.operators.clickstream import CHECKOUT_PAGES
from basketry.operators.normalize import distinct_copies, product_dim


def session_page_events(sessions: DataFrame) -> DataFrame:
    """One row per page view of each distinct session, with its 1-based position."""
    base = distinct_copies(sessions.select("session_id", "page_views"))
    return base.select("session_id", F.posexplode("page_views").alias("pos", "v")).select(
        "session_id",
        (F.col("pos") + 1).cast("long").alias("seq"),
        parse_iso("v.timestamp").alias("timestamp"),
        F.col("v.page_type").alias("page_type"),
        F.col("v.product_id").alias("product_id"),
        F.col("v.category_id").alias("category_id"),
    )


def session_headers(sessions: DataFrame) -> DataFrame:
    """``session_id, user_id, start_time, duration_seconds`` of each distinct session."""
    return distinct_copies(
        sessions.select(
            "session_id",
            "user_id",
            parse_iso("start_time").alias("start_time"),
            "duration_seconds",
        )
    )


def _as_iso_text(rows: DataFrame, name: str) -> DataFrame:
    """The rows with a time column as text; text is left as it is, valid or not."""
    return rows if dict(rows.dtypes)[name] == "string" else rows.withColumn(name, iso_text(name))


def assemble_sessions(page_views: DataFrame, headers: DataFrame) -> DataFrame:
    """Nest a click table into sessions, one row per header.

    ``page_views`` has one row per view: ``session_id, seq, timestamp,
    page_type, product_id`` and any further columns to keep in the view.
    ``headers`` has one row per session: ``session_id, user_id, start_time,
    duration_seconds`` and any further columns to keep.  Times are timestamps or
    text.  Views are ordered by time, those without a valid time last, then by
    ``seq``.  A view lasts until the next one, the last until ``end_time`` =
    start + duration.  A session without views gets empty lists; views without a
    header are left out.
    """
    page_views, headers = _as_iso_text(page_views, "timestamp"), _as_iso_text(headers, "start_time")
    carried = [c for c in page_views.columns if c not in ("session_id", "seq", "timestamp")]
    time = parse_iso("timestamp")
    nested = page_views.groupBy("session_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(time.isNull().alias("no_time"), time.alias("time"), "seq", "timestamp", *carried)
            )
        ).alias("views"),
        F.array_sort(
            F.collect_set(
                F.when(F.col("page_type") == "product_detail", F.col("product_id"))
            )
        ).alias("viewed_products"),
    )
    end = add_seconds(parse_iso("start_time"), F.col("duration_seconds"))

    def view(v: Column, i: Column) -> Column:
        following = F.try_element_at(F.col("views"), (i + 2).cast("int"))
        until = F.when(following.isNull(), end).otherwise(following["time"])
        return F.struct(
            v["timestamp"].alias("timestamp"),
            *[v[c].alias(c) for c in carried],
            F.timestamp_diff("SECOND", v["time"], until).alias("view_duration"),
        )

    return headers.join(nested, "session_id", "left").select(
        "session_id",
        "user_id",
        "start_time",
        iso_text(end).alias("end_time"),
        *[c for c in headers.columns if c not in ("session_id", "user_id", "start_time")],
        F.coalesce(F.col("viewed_products"), F.array().cast("array<string>")).alias("viewed_products"),
        F.transform(F.coalesce(F.col("views"), F.array()), view).alias("page_views"),
    )


FEED_SESSIONS = f"""
headers AS (
  SELECT session_id, any_value(user_id) AS user_id, any_value(start_time) AS start_time,
         any_value({q.ts('start_time')} + to_seconds(duration_seconds)) AS end_ts, bool_or(paid) AS paid
  FROM session_headers GROUP BY session_id
),
views AS (
  SELECT session_id, seq, any_value(timestamp) AS timestamp, any_value(page_type) AS page_type,
         any_value(product_id) AS product_id
  FROM page_view_events GROUP BY session_id, seq
),
timed AS (
  SELECT v.*, {q.ts('v.timestamp')} AS ts, h.end_ts,
         lead({q.ts('v.timestamp')}) OVER w AS next_ts, row_number() OVER w AS place,
         COUNT(*) OVER (PARTITION BY session_id) AS n
  FROM views v JOIN headers h USING (session_id)
  WINDOW w AS (PARTITION BY session_id ORDER BY {q.ts('v.timestamp')} NULLS LAST, seq)
),
nested AS (
  SELECT session_id,
         list({{'timestamp': timestamp, 'page_type': page_type, 'product_id': product_id,
               'view_duration': date_diff('second', ts, CASE WHEN place = n THEN end_ts ELSE next_ts END)}}
              ORDER BY place) AS page_views,
         coalesce(list(DISTINCT product_id ORDER BY product_id)
                  FILTER (WHERE page_type = 'product_detail' AND product_id IS NOT NULL), []) AS viewed_products,
         bool_or(page_type IN ('checkout', 'confirmation')) AS checkout
  FROM timed GROUP BY session_id
)"""

ASSEMBLE_SESSIONS_SQL = f"""
WITH {FEED_SESSIONS}
SELECT session_id, user_id, start_time, strftime(end_ts, '%Y-%m-%dT%H:%M:%S') AS end_time,
       coalesce(viewed_products, []) AS viewed_products, coalesce(page_views, []) AS page_views
FROM headers LEFT JOIN nested USING (session_id)
"""


def cart_lines(cart_adds: DataFrame, products: DataFrame, per_add_cap: int = 3) -> DataFrame:
    """Cart lines from additions: ``session_id, product_id, quantity, price``.

    ``cart_adds`` has one row per addition.  Each counts at most ``per_add_cap``
    units, and none if its quantity is null or negative.  The sum per session
    and product is capped at the product's stock snapshot, and the price is its
    base price.  Lines left with no units and unknown products are absent.
    """
    units = F.greatest(F.lit(0), F.least(F.coalesce("quantity", F.lit(0)), F.lit(per_add_cap)))
    wanted = cart_adds.groupBy("session_id", "product_id").agg(F.sum(units).alias("wanted"))
    return (
        wanted.where("wanted > 0")
        .join(product_dim(products, "base_price", "current_stock"), "product_id")
        .select(
            "session_id",
            "product_id",
            F.least("wanted", F.coalesce("current_stock", F.lit(0))).alias("quantity"),
            F.col("base_price").alias("price"),
        )
        .where("quantity > 0")
    )


CART_LINES = f"""
{q.PRODUCTS},
additions AS (
  SELECT session_id, seq, any_value(product_id) AS product_id, any_value(quantity) AS quantity
  FROM cart_adds GROUP BY session_id, seq
),
cart_lines AS (
  SELECT a.session_id, a.product_id, any_value(p.base_price) AS price,
         CAST(least(SUM(greatest(0, least(3, coalesce(a.quantity, 0)))), any_value(p.current_stock)) AS BIGINT) AS quantity
  FROM additions a JOIN products p USING (product_id) GROUP BY a.session_id, a.product_id
)"""

SESSION_CARTS_SQL = f"""
WITH {CART_LINES}
SELECT session_id, product_id, quantity, price FROM cart_lines WHERE quantity > 0
"""


def session_carts(cart_adds: DataFrame, products: DataFrame, per_add_cap: int = 3) -> DataFrame:
    """The carts of :func:`cart_lines` nested: ``session_id, cart_contents`` (product -> quantity, price).

    A session that only tried sold-out products has an empty cart.
    """
    line = F.struct("product_id", F.struct("quantity", "price"))
    carts = cart_lines(cart_adds, products, per_add_cap).groupBy("session_id").agg(
        F.map_from_entries(F.collect_list(line)).alias("cart_contents")
    )
    empty = F.create_map().cast("map<string,struct<quantity:bigint,price:double>>")
    return (
        cart_adds.select("session_id")
        .distinct()
        .join(carts, "session_id", "left")
        .select("session_id", F.coalesce("cart_contents", empty).alias("cart_contents"))
    )


def conversion_status(added: Column, checkout: Column, paid: Column) -> Column:
    """``converted`` with an addition, a checkout or confirmation view and payment;
    ``abandoned`` with an addition only; else ``browsed``.

    Additions, not the final cart, are the evidence: a session whose
    additions were all sold out is still abandoned (or converted).  Null
    evidence counts as none.
    """
    return F.when(added & checkout & paid, "converted").when(added, "abandoned").otherwise("browsed")


def build_sessions(
    headers: DataFrame, page_views: DataFrame, cart_adds: DataFrame, products: DataFrame
) -> DataFrame:
    """Whole session records from an app's raw feed, one row per header.

    The inputs have one row per session, view and addition.  ``headers`` also
    tells whether the session was ``paid``.
    """
    sessions = assemble_sessions(page_views, headers).join(session_carts(cart_adds, products), "session_id", "left")
    status = conversion_status(
        F.col("cart_contents").isNotNull(),
        F.exists("page_views", lambda v: v["page_type"].isin(CHECKOUT_PAGES)),
        F.col("paid"),
    )
    lines = F.map_values("cart_contents")
    value = array_sum_exact(lines, lambda x: F.round(exact(x["price"]) * x["quantity"].cast("decimal(20,0)"), 2))
    units = F.aggregate(lines, F.lit(0).cast("long"), lambda total, x: total + x["quantity"])
    return sessions.select(
        *[c for c in sessions.columns if c not in ("paid", "cart_contents")],
        "cart_contents",
        F.size("page_views").cast("long").alias("view_count"),
        F.coalesce(units, F.lit(0)).alias("cart_units"),
        F.coalesce(round_half_up(value), F.lit(0.0)).alias("cart_value"),
        status.alias("conversion_status"),
    )


BUILD_SESSIONS_SQL = f"""
WITH {FEED_SESSIONS}, {CART_LINES},
added AS (SELECT DISTINCT session_id, true AS added FROM cart_adds),
carts AS (
  SELECT session_id, SUM(quantity) AS units, SUM(ROUND(CAST(price AS DECIMAL(28,8)) * quantity, 2)) AS value
  FROM cart_lines WHERE quantity > 0 GROUP BY session_id
)
SELECT session_id, user_id, strftime(end_ts, '%Y-%m-%dT%H:%M:%S') AS end_time,
       CAST(coalesce(len(page_views), 0) AS BIGINT) AS view_count,
       coalesce(viewed_products, []) AS viewed_products,
       CAST(coalesce(units, 0) AS BIGINT) AS cart_units,
       CAST(ROUND(coalesce(value, 0), 2) AS DOUBLE) AS cart_value,
       CASE WHEN added AND checkout AND paid THEN 'converted' WHEN added THEN 'abandoned' ELSE 'browsed' END
         AS conversion_status
FROM headers LEFT JOIN nested USING (session_id) LEFT JOIN added USING (session_id) LEFT JOIN carts USING (session_id)
"""


def session_orders(sessions: DataFrame) -> DataFrame:
    """One completed order, with its lines, for each converted session that has something in its cart.

    ``sessions`` are those of :func:`build_sessions`.  Orders are stamped at the
    session's end and named after the session.
    """
    items = F.transform(
        F.array_sort(F.map_entries("cart_contents")),
        lambda e: F.struct(
            e["key"].alias("product_id"),
            e["value"]["quantity"].alias("quantity"),
            e["value"]["price"].alias("unit_price"),
            round_half_up(exact(e["value"]["price"]) * e["value"]["quantity"].cast("decimal(20,0)")).alias("subtotal"),
        ),
    )
    return sessions.where("conversion_status = 'converted' AND cart_units > 0").select(
        F.concat(F.lit("chk_"), F.col("session_id")).alias("transaction_id"),
        "session_id",
        "user_id",
        F.col("end_time").alias("timestamp"),
        items.alias("items"),
        F.col("cart_value").alias("subtotal"),
        F.lit("completed").alias("status"),
    )


def order_totals(orders: DataFrame, rate: Column) -> DataFrame:
    """Recompute ``subtotal``, ``discount`` and ``total`` from ``items`` and a rate.

    subtotal = exact sum of line subtotals; discount = subtotal x rate and
    total = subtotal - discount, each rounded half-up to cents.  The rate counts
    as the decimal number it is written as, up to 12 places.
    """
    subtotal = array_sum_exact(F.coalesce(F.col("items"), F.array()), lambda x: exact(x["subtotal"]))
    with_sub = orders.withColumn("_sub", F.round(subtotal, 2).cast("decimal(22,2)"))
    discount = F.round(F.col("_sub") * rate.cast("decimal(15,12)"), 2)
    return (
        with_sub.withColumn("_disc", discount)
        .withColumn("subtotal", F.col("_sub").cast("double"))
        .withColumn("discount", F.col("_disc").cast("double"))
        .withColumn("total", round_half_up(F.col("_sub") - F.col("_disc")))
        .drop("_sub", "_disc")
    )


def order_totals_with_rate(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Totals of each order and status under the discount rate granted for the order, 0 without one.

    Repeated rows of an order's status and of a rate are copies and count once.
    """
    orders = distinct_copies(transactions.select("transaction_id", "status", "items"))
    granted = distinct_copies(rates.select("transaction_id", "discount_rate"))
    rated = orders.join(granted, "transaction_id", "left").withColumn(
        "discount_rate", F.coalesce("discount_rate", F.lit(0.0))
    )
    return order_totals(rated, F.col("discount_rate")).select(
        "transaction_id", "status", "discount_rate", "subtotal", "discount", "total"
    )


ORDER_TOTALS_WITH_RATE_SQL = """
WITH orders AS (
  SELECT transaction_id, status, any_value(items) AS items FROM shop_transactions GROUP BY ALL
),
rates AS (SELECT transaction_id, any_value(discount_rate) AS rate FROM order_rates GROUP BY transaction_id),
sums AS (
  SELECT transaction_id, status, coalesce(rate, 0) AS rate,
         ROUND(coalesce(list_sum([CAST(x.subtotal AS DECIMAL(28,8)) FOR x IN items]), 0), 2) AS subtotal
  FROM orders LEFT JOIN rates USING (transaction_id)
),
cut AS (
  SELECT *, ROUND(CAST(subtotal AS DECIMAL(18,2)) * CAST(rate AS DECIMAL(8,6)), 2) AS discount FROM sums
)
SELECT transaction_id, status, CAST(rate AS DOUBLE) AS discount_rate, CAST(subtotal AS DOUBLE) AS subtotal,
       CAST(discount AS DOUBLE) AS discount, CAST(subtotal - discount AS DOUBLE) AS total
FROM cut
"""
