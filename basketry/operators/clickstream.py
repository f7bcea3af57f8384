"""Browsing-session operators: dwell, page flow, funnels, carts and checkout.

Page views and carts are arrays and maps inside each session row.  All
per-session logic (ordering views, next-view times, flags, cart sums) runs
on those nested values with JVM higher-order functions, so it needs no
shuffle and no window over sessions.  Repeated deliveries of a session are
identical, so everything derived from them is identical too.  Queries that
reduce a session to a few values (flags, counts, a detail-view list) derive
them first and collapse copies afterwards, so the de-duplicating shuffle
carries those narrow columns.  Queries that emit a row per view (dwell, page
flow) collapse the session's view list first: exploding before the shuffle
would hash every view, while its rows are hardly narrower than the list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.money import array_sum_exact, exact, round_half_up
from basketry.functions.timeparse import add_seconds, iso_text, parse_iso, seconds_between
from basketry.operators import sqlparts as q
from basketry.operators.normalize import distinct_copies, distinct_sessions, order_lines, user_dim

CHECKOUT_PAGES = ["checkout", "confirmation"]
FUNNEL_STAGES = ["all", "product_detail", "cart", "checkout", "confirmation", "converted"]


def sorted_views(page_views: str = "page_views") -> Column:
    """Views as ``struct(ts, seq, page_type, product_id)`` ordered by parsed time then position.

    ``seq`` is the 1-based position in the raw list; views whose time does
    not parse sort after the others.
    """
    parsed = F.transform(
        F.col(page_views),
        lambda v, i: F.struct(
            parse_iso(v["timestamp"]).alias("ts"),
            (i + 1).cast("int").alias("seq"),
            v["page_type"].alias("page_type"),
            v["product_id"].alias("product_id"),
        ),
    )
    tagged = F.transform(
        parsed,
        lambda p: F.struct(
            p["ts"].isNull().alias("no_ts"),
            p["ts"].alias("ts"),
            p["seq"].alias("seq"),
            p["page_type"].alias("page_type"),
            p["product_id"].alias("product_id"),
        ),
    )
    return F.array_sort(tagged)


def session_end(start: str = "start_time", duration: str = "duration_seconds") -> Column:
    """Parsed start plus duration; null when the start time is not valid."""
    return add_seconds(parse_iso(start), F.col(duration))


def sessions_with_geo(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Session location rebuilt from the user's location plus the session's address."""
    geo = user_dim(users, "geo_data").select(
        "user_id",
        F.col("geo_data.city").alias("city"),
        F.col("geo_data.state").alias("state"),
        F.col("geo_data.country").alias("country"),
    )
    addresses = distinct_copies(
        sessions.select("session_id", "user_id", F.col("geo_data.ip_address").alias("ip_address"))
    )
    return (
        addresses.join(geo, "user_id", "left")
        .select("session_id", "user_id", "city", "state", "country", "ip_address")
    )


SESSIONS_WITH_GEO_SQL = f"""
WITH {q.SESSIONS},
u AS (SELECT user_id, any_value(geo_data) AS g FROM shop_users GROUP BY user_id)
SELECT s.session_id, s.user_id, u.g.city AS city, u.g.state AS state, u.g.country AS country,
       s.geo_data.ip_address AS ip_address
FROM sessions s LEFT JOIN u USING (user_id)
"""


def page_dwell(sessions: DataFrame) -> DataFrame:
    """Seconds on each view: to the next view in time order, or to the session's end."""
    base = distinct_sessions(sessions, "start_time", "duration_seconds", "page_views").select(
        "session_id", sorted_views().alias("v"), session_end().alias("end_ts")
    )

    def dwell(view: Column, i: Column) -> Column:
        following = F.try_element_at(F.col("v"), (i + 2).cast("int"))
        until = F.when(following.isNull(), F.col("end_ts")).otherwise(following["ts"])
        return F.struct(
            view["seq"].alias("seq"),
            view["page_type"].alias("page_type"),
            seconds_between(view["ts"], until).alias("dwell_seconds"),
        )

    # Next-view times are resolved inside each session's array, so the
    # exploded rows carry only their own three fields.
    return base.select("session_id", F.inline(F.transform("v", dwell)))


PAGE_DWELL_SQL = f"""
WITH {q.SESSIONS},
v AS (SELECT session_id, {q.ts('start_time')} + to_seconds(duration_seconds) AS end_ts,
             unnest(page_views) AS pv, generate_subscripts(page_views, 1) AS seq FROM sessions),
o AS (SELECT session_id, end_ts, CAST(seq AS INTEGER) AS seq, pv.page_type AS page_type,
             {q.ts('pv.timestamp')} AS ts,
             lead({q.ts('pv.timestamp')}) OVER w AS next_ts,
             row_number() OVER w AS k, COUNT(*) OVER (PARTITION BY session_id) AS n
      FROM v WINDOW w AS (PARTITION BY session_id ORDER BY {q.ts('pv.timestamp')} NULLS LAST, seq))
SELECT session_id, seq, page_type,
       CAST(date_diff('second', ts, CASE WHEN k = n THEN end_ts ELSE next_ts END) AS BIGINT) AS dwell_seconds
FROM o
"""


def page_transitions(sessions: DataFrame) -> DataFrame:
    """Measured first-order page-flow matrix; a null ``from_page`` is session entry."""
    moves = distinct_sessions(sessions, "page_views").select(
        sorted_views().alias("v")
    ).select(
        F.inline(
            F.transform(
                "v",
                lambda x, i: F.struct(
                    F.when(i > 0, F.col("v")[i - 1]["page_type"]).alias("from_page"),
                    x["page_type"].alias("to_page"),
                ),
            )
        )
    )
    # The matrix has at most (page types + 1) x page types cells, so the
    # per-row share is a window over that tiny aggregate.
    counts = moves.groupBy("from_page", "to_page").agg(F.count("*").alias("transitions"))
    from_total = F.sum("transitions").over(Window.partitionBy("from_page"))
    return counts.select(
        "from_page",
        "to_page",
        "transitions",
        (F.col("transitions") / from_total).alias("probability"),
    )


PAGE_TRANSITIONS_SQL = f"""
WITH {q.SESSIONS},
v AS (SELECT session_id, unnest(page_views) AS pv, generate_subscripts(page_views, 1) AS seq FROM sessions),
m AS (SELECT lag(pv.page_type) OVER (PARTITION BY session_id ORDER BY {q.ts('pv.timestamp')} NULLS LAST, seq) AS from_page,
             pv.page_type AS to_page FROM v),
c AS (SELECT from_page, to_page, COUNT(*) AS transitions FROM m GROUP BY ALL)
SELECT from_page, to_page, CAST(transitions AS BIGINT) AS transitions,
       transitions / SUM(transitions) OVER (PARTITION BY from_page) AS probability
FROM c
"""


def session_consistency(sessions: DataFrame) -> DataFrame:
    """Per session: do viewed products, total duration and end time agree with the views?"""
    detail_products = F.transform(
        F.filter(
            "page_views",
            lambda v: (v["page_type"] == "product_detail") & v["product_id"].isNotNull(),
        ),
        lambda v: v["product_id"],
    )
    viewed = F.array_sort(F.array_distinct(F.filter("viewed_products", lambda p: p.isNotNull())))
    total_dwell = F.aggregate(
        "page_views", F.lit(0).cast("long"), lambda acc, v: acc + v["view_duration"]
    )
    return distinct_copies(
        sessions.select(
            "session_id",
            F.array_size("page_views").cast("int").alias("view_count"),
            (viewed == F.array_sort(F.array_distinct(detail_products))).alias("viewed_ok"),
            (total_dwell == F.col("duration_seconds")).alias("duration_ok"),
            (F.col("end_time") == iso_text(session_end())).alias("end_ok"),
        )
    )


SESSION_CONSISTENCY_SQL = f"""
WITH {q.SESSIONS}
SELECT session_id, CAST(len(page_views) AS INTEGER) AS view_count,
       list_sort(list_distinct([x FOR x IN viewed_products IF x IS NOT NULL])) =
       list_sort(list_distinct([v.product_id FOR v IN page_views IF v.page_type = 'product_detail' AND v.product_id IS NOT NULL]))
         AS viewed_ok,
       list_sum([v.view_duration FOR v IN page_views]) = duration_seconds AS duration_ok,
       end_time = strftime({q.ts('start_time')} + to_seconds(duration_seconds), '%Y-%m-%dT%H:%M:%S') AS end_ok
FROM sessions
"""


def _has_page(types: list[str]) -> Column:
    return F.exists("page_views", lambda v: v["page_type"].isin(types))


def _cart_size() -> Column:
    return F.coalesce(F.array_size(F.map_keys("cart_contents")), F.lit(0))


def conversion_status_profile(sessions: DataFrame) -> DataFrame:
    """Sessions per conversion status against their cart and checkout evidence."""
    flags = distinct_copies(
        sessions.select(
            "session_id",
            "conversion_status",
            (_cart_size() > 0).alias("cart"),
            F.coalesce(_has_page(CHECKOUT_PAGES), F.lit(False)).alias("checkout"),
        )
    )
    return flags.groupBy("conversion_status").agg(
        F.count("*").alias("sessions"),
        F.count_if("cart").alias("with_cart"),
        F.count_if("checkout").alias("with_checkout_view"),
        F.count_if(F.col("cart") & F.col("checkout")).alias("with_both"),
    )


CONVERSION_STATUS_PROFILE_SQL = f"""
WITH {q.SESSIONS},
f AS (SELECT conversion_status, coalesce(cardinality(cart_contents), 0) > 0 AS cart,
             coalesce(len([v FOR v IN page_views IF v.page_type IN ('checkout', 'confirmation')]) > 0, false) AS chk
      FROM sessions)
SELECT conversion_status, COUNT(*) AS sessions, COUNT(*) FILTER (WHERE cart) AS with_cart,
       COUNT(*) FILTER (WHERE chk) AS with_checkout_view, COUNT(*) FILTER (WHERE cart AND chk) AS with_both
FROM f GROUP BY ALL
"""


def checkout_orders(sessions: DataFrame) -> DataFrame:
    """The order each converted session with a non-empty cart produces, stamped at its end."""
    base = sessions.where((F.col("conversion_status") == "converted") & (_cart_size() > 0))
    lines = F.map_values("cart_contents")

    def line_subtotal(x: Column) -> Column:
        return F.round(exact(x["price"]) * x["quantity"].cast("decimal(20,0)"), 2)

    subtotal = array_sum_exact(lines, line_subtotal)
    units = F.aggregate(lines, F.lit(0).cast("long"), lambda acc, x: acc + x["quantity"])
    # Each session's order is derived from its own row; repeated deliveries
    # of a session give identical small rows, collapsed afterwards.
    return distinct_copies(
        base.select(
            "session_id",
            "user_id",
            session_end().alias("order_time"),
            _cart_size().cast("long").alias("item_count"),
            units.alias("units"),
            round_half_up(subtotal).alias("subtotal"),
            F.lit("completed").alias("status"),
        )
    )


CHECKOUT_ORDERS_SQL = f"""
WITH {q.SESSIONS}
SELECT session_id, user_id, {q.ts('start_time')} + to_seconds(duration_seconds) AS order_time,
       CAST(cardinality(cart_contents) AS BIGINT) AS item_count,
       CAST(list_sum([v.quantity FOR v IN map_values(cart_contents)]) AS BIGINT) AS units,
       CAST(ROUND(list_sum([ROUND(CAST(v.price AS DECIMAL(28,8)) * v.quantity, 2) FOR v IN map_values(cart_contents)]), 2) AS DOUBLE) AS subtotal,
       'completed' AS status
FROM sessions WHERE conversion_status = 'converted' AND cardinality(cart_contents) > 0
"""


def combined_orders(sessions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Orders rebuilt from converted sessions appended to the recorded direct orders.

    Rebuilt orders get the id ``chk_<session_id>``, unique within the output
    because recorded ids have another prefix and sessions are distinct.
    """
    rebuilt = checkout_orders(sessions).select(
        F.concat(F.lit("chk_"), F.col("session_id")).alias("transaction_id"),
        F.lit("session").alias("source"),
        "session_id",
        "user_id",
        "order_time",
        F.col("subtotal").alias("total"),
        "item_count",
    )
    direct = transactions.where(F.col("session_id").isNull()).select(
        "transaction_id",
        F.lit("direct").alias("source"),
        "session_id",
        "user_id",
        parse_iso("timestamp").alias("order_time"),
        "total",
        F.coalesce(F.array_size("items"), F.lit(0)).cast("long").alias("item_count"),
    )
    return rebuilt.unionByName(direct)


def abandoned_cart_value(sessions: DataFrame) -> DataFrame:
    """Carts left in abandoned sessions per start date: count, units and exact value."""
    base = sessions.where((F.col("conversion_status") == "abandoned") & (_cart_size() > 0))
    lines = F.map_values("cart_contents")
    value = array_sum_exact(lines, lambda x: exact(x["price"]) * x["quantity"].cast("decimal(20,0)"))
    units = F.aggregate(lines, F.lit(0).cast("long"), lambda acc, x: acc + F.coalesce(x["quantity"], F.lit(0)))
    per_session = distinct_copies(
        base.select(
            "session_id",
            F.to_date(parse_iso("start_time")).alias("session_date"),
            units.alias("units"),
            value.alias("value"),
        )
    )
    return (
        per_session.groupBy("session_date")
        .agg(
            F.count("*").alias("carts"),
            F.sum("units").alias("units"),
            round_half_up(F.sum("value")).alias("cart_value"),
        )
    )


ABANDONED_CART_VALUE_SQL = f"""
WITH {q.SESSIONS},
c AS (SELECT CAST({q.ts('start_time')} AS DATE) AS session_date,
             list_sum([coalesce(v.quantity, 0) FOR v IN map_values(cart_contents)]) AS units,
             list_sum([CAST(v.price AS DECIMAL(28,8)) * v.quantity FOR v IN map_values(cart_contents)]) AS value
      FROM sessions WHERE conversion_status = 'abandoned' AND cardinality(cart_contents) > 0)
SELECT session_date, COUNT(*) AS carts, CAST(SUM(units) AS BIGINT) AS units,
       CAST(ROUND(SUM(value), 2) AS DOUBLE) AS cart_value
FROM c GROUP BY ALL
"""


def normalized_referrer(col: str = "referrer") -> Column:
    """Referrer with surrounding white space removed and lower-cased."""
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def conversion_by_channel(sessions: DataFrame) -> DataFrame:
    """Conversion rate per traffic source and device type."""
    base = distinct_copies(
        sessions.select(
            "session_id",
            normalized_referrer().alias("referrer"),
            F.col("device_profile.type").alias("device_type"),
            (F.col("conversion_status") == "converted").alias("converted"),
        )
    )
    return (
        base.groupBy("referrer", "device_type")
        .agg(F.count("*").alias("sessions"), F.count_if("converted").alias("converted"))
        .withColumn("conversion_rate", F.col("converted") / F.col("sessions"))
    )


CONVERSION_BY_CHANNEL_SQL = f"""
WITH {q.SESSIONS}
SELECT lower(regexp_replace(referrer, '^\\s+|\\s+$', '', 'g')) AS referrer, device_profile.type AS device_type,
       COUNT(*) AS sessions, COUNT(*) FILTER (WHERE conversion_status = 'converted') AS converted,
       COUNT(*) FILTER (WHERE conversion_status = 'converted') / COUNT(*) AS conversion_rate
FROM sessions GROUP BY ALL
"""


def checkout_funnel(sessions: DataFrame) -> DataFrame:
    """Sessions reaching each funnel stage and their share of all sessions.

    One aggregate computes all six counts; the result is unpivoted to six
    rows.
    """
    flags = distinct_copies(
        sessions.select(
            "session_id",
            *[
                F.coalesce(_has_page([stage]), F.lit(False)).alias(stage)
                for stage in FUNNEL_STAGES[1:-1]
            ],
            (F.col("conversion_status") == "converted").alias("converted"),
        )
    )
    counts = flags.agg(
        F.count("*").alias("all"),
        *[F.count_if(stage).alias(stage) for stage in FUNNEL_STAGES[1:]],
    )
    rows = counts.select(
        F.col("all").alias("_all"),
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("_pos"),
                        F.lit(stage).alias("stage"),
                        F.col(stage).cast("long").alias("sessions"),
                    )
                    for i, stage in enumerate(FUNNEL_STAGES)
                ]
            )
        ),
    )
    return rows.orderBy("_pos").select(
        "stage", "sessions", (F.col("sessions") / F.col("_all")).alias("share")
    )


CHECKOUT_FUNNEL_SQL = f"""
WITH {q.SESSIONS},
f AS (SELECT len([v FOR v IN page_views IF v.page_type = 'product_detail']) > 0 AS pd,
             len([v FOR v IN page_views IF v.page_type = 'cart']) > 0 AS ca,
             len([v FOR v IN page_views IF v.page_type = 'checkout']) > 0 AS ch,
             len([v FOR v IN page_views IF v.page_type = 'confirmation']) > 0 AS co,
             conversion_status = 'converted' AS cv FROM sessions),
c AS (SELECT COUNT(*) AS a, COUNT(*) FILTER (WHERE pd) AS pd, COUNT(*) FILTER (WHERE ca) AS ca,
             COUNT(*) FILTER (WHERE ch) AS ch, COUNT(*) FILTER (WHERE co) AS co, COUNT(*) FILTER (WHERE cv) AS cv FROM f)
SELECT stage, CAST(n AS BIGINT) AS sessions, n / a AS share FROM (
  SELECT 'all' AS stage, a AS n, a FROM c UNION ALL SELECT 'product_detail', pd, a FROM c
  UNION ALL SELECT 'cart', ca, a FROM c UNION ALL SELECT 'checkout', ch, a FROM c
  UNION ALL SELECT 'confirmation', co, a FROM c UNION ALL SELECT 'converted', cv, a FROM c)
"""


def product_view_purchase(sessions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Detail-page views against units sold per product."""
    detail_views = (
        sessions.select("session_id", F.posexplode("page_views").alias("pos", "v"))
        .where((F.col("v.page_type") == "product_detail") & F.col("v.product_id").isNotNull())
        .select("session_id", "pos", F.col("v.product_id").alias("product_id"))
    )
    views = (
        distinct_copies(detail_views)
        .groupBy("product_id")
        .agg(F.count("*").alias("views"), F.count_distinct("session_id").alias("sessions_viewed"))
    )
    sold = order_lines(transactions).groupBy("product_id").agg(F.sum("quantity").alias("units_sold"))
    joined = views.join(sold, views["product_id"].eqNullSafe(sold["product_id"]), "full")
    return joined.select(
        F.coalesce(views["product_id"], sold["product_id"]).alias("product_id"),
        F.coalesce("views", F.lit(0)).cast("long").alias("views"),
        F.coalesce("sessions_viewed", F.lit(0)).cast("long").alias("sessions_viewed"),
        F.coalesce("units_sold", F.lit(0)).cast("long").alias("units_sold"),
        F.when(F.col("sessions_viewed") > 0, F.coalesce("units_sold", F.lit(0)) / F.col("sessions_viewed")).alias(
            "units_per_session"
        ),
    )


PRODUCT_VIEW_PURCHASE_SQL = f"""
WITH {q.SESSIONS}, {q.LINES},
v AS (SELECT session_id, unnest(page_views) AS pv FROM sessions),
vw AS (SELECT pv.product_id AS product_id, COUNT(*) AS views, COUNT(DISTINCT session_id) AS sv
       FROM v WHERE pv.page_type = 'product_detail' AND pv.product_id IS NOT NULL GROUP BY ALL),
so AS (SELECT product_id, SUM(quantity) AS units FROM lines GROUP BY ALL)
SELECT coalesce(vw.product_id, so.product_id) AS product_id, CAST(coalesce(views, 0) AS BIGINT) AS views,
       CAST(coalesce(sv, 0) AS BIGINT) AS sessions_viewed, CAST(coalesce(units, 0) AS BIGINT) AS units_sold,
       CASE WHEN sv > 0 THEN coalesce(units, 0) / sv END AS units_per_session
FROM vw FULL JOIN so ON vw.product_id IS NOT DISTINCT FROM so.product_id
"""


def session_duration_quantiles(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of session length per device type.

    ``percentile_approx`` keeps a bounded summary per group and returns
    values from the data; with ``accuracy`` 10,000 the rank error is at most
    0.01% of the group size.
    """
    base = distinct_copies(
        sessions.select(
            "session_id", F.col("device_profile.type").alias("device_type"), "duration_seconds"
        )
    )
    pct = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], accuracy)
    return base.groupBy("device_type").agg(F.count("*").alias("sessions"), pct.alias("p")).select(
        "device_type",
        "sessions",
        F.col("p")[0].cast("long").alias("p50"),
        F.col("p")[1].cast("long").alias("p90"),
        F.col("p")[2].cast("long").alias("p99"),
    )
