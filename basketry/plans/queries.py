"""Named queries over a data folder.

Each function takes ``(spark, root)``, where ``root`` is a folder holding the
raw shop tables, reads what it needs with declared schemas and returns the
query's DataFrame.  Jobs that write tables live in :mod:`basketry.plans.jobs`
and streaming jobs in :mod:`basketry.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import (
    approx,
    attribution,
    baskets,
    catalog,
    clickstream,
    commerce,
    customers,
    normalize,
    page_paths,
    propensity,
    quality,
    reports,
    stock,
)
from basketry.operators import product_groups as groups
from basketry.sources.tables import ShopTables


def _t(spark: SparkSession, root: str) -> ShopTables:
    return ShopTables(spark, root)


# --- cleaning and dimensions -------------------------------------------------


def clean_transactions(spark: SparkSession, root: str) -> DataFrame:
    return normalize.clean_transactions(_t(spark, root).transactions)


def clean_users(spark: SparkSession, root: str) -> DataFrame:
    return normalize.clean_users(_t(spark, root).users)


def product_dim(spark: SparkSession, root: str) -> DataFrame:
    return normalize.product_dim(_t(spark, root).products)


def category_dim(spark: SparkSession, root: str) -> DataFrame:
    return normalize.category_dim(_t(spark, root).categories)


def line_items(spark: SparkSession, root: str) -> DataFrame:
    return normalize.line_items(_t(spark, root).transactions)


def enriched_line_items(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    lines = normalize.order_lines(t.transactions)
    return normalize.enriched_line_items(lines, t.products, t.categories).select(
        "transaction_id",
        "line",
        "product_id",
        "quantity",
        "item_subtotal",
        "product_name",
        "category_id",
        "category_name",
    )


def transaction_products(spark: SparkSession, root: str) -> DataFrame:
    return normalize.transaction_products(_t(spark, root).transactions)


def transactions_with_cohort(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return normalize.transactions_with_cohort(t.transactions, t.users)


# --- reports -----------------------------------------------------------------


def top_products(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.top_products(t.transactions, t.products)


def chart_top_products(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.chart_top_products(t.transactions, t.products)


def doc_product_popularity(spark: SparkSession, root: str) -> DataFrame:
    return reports.doc_product_popularity(_t(spark, root).transactions)


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.category_revenue(t.transactions, t.products, t.categories)


def doc_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.doc_category_revenue(t.transactions, t.products, t.categories)


def category_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.category_monthly_revenue(t.transactions, t.products)


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.top_products_per_category(t.transactions, t.products)


def user_segments(spark: SparkSession, root: str) -> DataFrame:
    return reports.user_segments(_t(spark, root).transactions)


def doc_user_segments(spark: SparkSession, root: str) -> DataFrame:
    return reports.doc_user_segments(_t(spark, root).transactions)


def segment_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.segment_distribution(reports.user_segments(_t(spark, root).transactions))


def cohort_analysis(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.cohort_analysis(t.transactions, t.users)


def monthly_revenue_sql(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_revenue_sql(_t(spark, root).transactions)


def daily_revenue_by_payment(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_revenue_by_payment(_t(spark, root).transactions)


def remaining_stock(spark: SparkSession, root: str) -> DataFrame:
    return reports.remaining_stock(_t(spark, root).products)


# --- baskets -----------------------------------------------------------------


def basket_pairs(spark: SparkSession, root: str) -> DataFrame:
    return baskets.basket_pairs(_t(spark, root).transactions)


def product_affinity(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return baskets.product_affinity(t.transactions, t.products)


def product_groups(spark: SparkSession, root: str) -> DataFrame:
    return groups.product_groups(_t(spark, root).transactions)


def association_rules(spark: SparkSession, root: str) -> DataFrame:
    return baskets.association_rules(_t(spark, root).transactions)


def frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    return baskets.frequent_itemsets(_t(spark, root).transactions)


# --- catalogue ---------------------------------------------------------------


def current_prices(spark: SparkSession, root: str) -> DataFrame:
    return catalog.current_prices(_t(spark, root).products)


def price_at_order(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return catalog.price_at_order(t.transactions, t.products)


def price_history_rows(spark: SparkSession, root: str) -> DataFrame:
    return catalog.price_history_rows(_t(spark, root).products)


def available_products(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return catalog.available_products(t.products, t.categories)


def categories_with_products(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return catalog.categories_with_products(t.categories, t.products)


# --- customers ---------------------------------------------------------------


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return customers.user_activity_summary(t.users, t.sessions, t.transactions)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return customers.cohort_retention(t.users, t.transactions)


# --- quality -----------------------------------------------------------------


def order_totals_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.order_totals_check(_t(spark, root).transactions)


def session_order_match(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return quality.session_order_match(t.sessions, t.transactions)


# --- clickstream -------------------------------------------------------------


def sessions_with_geo(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return clickstream.sessions_with_geo(t.sessions, t.users)


def page_dwell(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.page_dwell(_t(spark, root).sessions)


def page_transitions(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.page_transitions(_t(spark, root).sessions)


def frequent_page_paths(spark: SparkSession, root: str) -> DataFrame:
    return page_paths.frequent_page_paths(_t(spark, root).sessions)


def session_consistency(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.session_consistency(_t(spark, root).sessions)


def conversion_status_profile(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.conversion_status_profile(_t(spark, root).sessions)


def checkout_orders(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.checkout_orders(_t(spark, root).sessions)


def combined_orders(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return clickstream.combined_orders(t.sessions, t.transactions)


def abandoned_cart_value(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.abandoned_cart_value(_t(spark, root).sessions)


def conversion_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.conversion_by_channel(_t(spark, root).sessions)


def checkout_funnel(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.checkout_funnel(_t(spark, root).sessions)


def product_view_purchase(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return clickstream.product_view_purchase(t.sessions, t.transactions)


def session_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.session_duration_quantiles(_t(spark, root).sessions)


# --- session store -----------------------------------------------------------


# --- stock -------------------------------------------------------------------


def allocate_stock(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return stock.allocate_stock(stock.order_requests(t.transactions), t.products)


# --- approximate aggregates and models ---------------------------------------


def approx_monthly_buyers(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_monthly_buyers(_t(spark, root).transactions)


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_products(_t(spark, root).transactions)


def conversion_propensity(spark: SparkSession, root: str) -> DataFrame:
    return propensity.conversion_propensity(_t(spark, root).sessions)


# --- session events ----------------------------------------------------------


def session_page_events(spark: SparkSession, root: str) -> DataFrame:
    return commerce.session_page_events(_t(spark, root).sessions)


def rebuilt_sessions(spark: SparkSession, root: str) -> DataFrame:
    sessions = _t(spark, root).sessions
    return commerce.assemble_sessions(
        commerce.session_page_events(sessions), commerce.session_headers(sessions)
    )


# --- the app's raw feed --------------------------------------------------------


def assemble_sessions(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return commerce.assemble_sessions(t.page_view_events, t.session_headers.drop("paid")).drop("duration_seconds")


def session_carts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return commerce.cart_lines(t.cart_adds, t.products)


# --- discounts, channels and recommendations -----------------------------------


def order_totals_with_rate(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return commerce.order_totals_with_rate(t.transactions, t.order_rates)


def revenue_by_channel(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return attribution.revenue_by_channel(t.transactions, t.sessions)


def user_recommendations(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return baskets.user_recommendations(t.transactions, t.products)
