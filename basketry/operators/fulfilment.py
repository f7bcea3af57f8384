"""Replaying whole orders against stock by the shop's rules.

Orders run in time order, their lines in list order.  A line is served if its product
is known and has enough stock left, which it then takes.  The first line of a
session's order that cannot be served rejects the order and ends it, while stock
that earlier lines took stays taken.  A direct order drops such lines, and those of
inactive products, and keeps the rest.

So whether a line asks for stock at all may hang on lines of other products.  The
replay therefore repeats two steps until nothing changes: given which lines ask, each
product is replayed on its own (:func:`basketry.operators.stock.allocate_stock`, in
parallel within a product too); given which lines were served, each order tells
which of its lines ask.  Every round settles at least the earliest line still wrong,
and the outcome that no round changes is that of the sequential replay.  Products with
stock for all lines that could ask never need a replay, and later rounds replay only
products whose requests changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.config import checkpoint_root
from basketry.functions.money import exact, round_half_up
from basketry.functions.timeparse import parse_iso
from basketry.operators.normalize import product_dim
from basketry.operators.stock import allocate_stock


def order_lines(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with a positive quantity, and whether each could be served at all.

    An order delivered with several statuses counts once, with the smallest.
    """
    content = F.struct("status", "session_id", "user_id", "timestamp", "items")
    orders = transactions.groupBy("transaction_id").agg(F.min(content).alias("o"))
    lines = orders.select(
        "transaction_id",
        parse_iso("o.timestamp").alias("ts"),
        F.col("o.session_id").isNotNull().alias("from_session"),
        F.posexplode("o.items").alias("pos", "item"),
    )
    known = product_dim(products, "current_stock", "is_active").withColumnsRenamed({"current_stock": "stock", "is_active": "active"})
    return (
        lines.select("transaction_id", "ts", "from_session", (F.col("pos") + 1).cast("int").alias("line"), "item", "item.product_id", "item.quantity")
        .where("quantity > 0")
        .join(known, "product_id", "left")
        .withColumn("possible", F.coalesce((F.col("stock") >= F.col("quantity")) & (F.col("from_session") | F.col("active")), F.lit(False)))
        .drop("active", "stock")
    )


def served_lines(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """The lines of :func:`order_lines` with ``asks`` and ``served``."""
    checkpoint_root(transactions.sparkSession)
    lines = order_lines(transactions, products)
    asked = lines.where("possible").groupBy("product_id").agg(F.sum(F.col("quantity").cast("decimal(38,0)")).alias("asked"))
    scarce = (
        asked.join(product_dim(products, "current_stock"), "product_id")
        .where("asked > current_stock")
        .select("product_id", F.lit(True).alias("scarce"))
    )
    state = (
        lines.join(scarce, "product_id", "left")
        .withColumn("scarce", F.coalesce("scarce", F.lit(False)))
        .withColumn("asks", F.lit(None).cast("boolean"))
        .withColumn("served", F.col("possible"))
        .checkpoint()
    )
    earlier = Window.partitionBy("transaction_id").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    asks = F.col("possible") & (~F.col("from_session") | F.coalesce(F.min("served").over(earlier), F.lit(True)))
    while True:
        state = state.withColumnRenamed("asks", "before").withColumn("asks", asks).checkpoint()
        changed = state.where(~F.col("asks").eqNullSafe(F.col("before")))
        if changed.isEmpty():
            return state.drop("before", "scarce", "possible")
        again = changed.where("scarce").select("product_id").distinct().withColumn("again", F.lit(True)).checkpoint()
        requests = state.where("asks").join(again, "product_id", "left_semi")
        replayed = allocate_stock(requests, products.join(again, "product_id", "left_semi")).select("transaction_id", "line", "accepted")
        served = F.when(~F.col("asks"), False).when(~F.col("scarce"), True).when(F.col("again"), F.col("accepted")).otherwise(F.col("served"))
        state = (
            state.join(again, "product_id", "left")
            .join(replayed, ["transaction_id", "line"], "left")
            .withColumn("served", F.coalesce(served, F.lit(False)))
            .drop("again", "accepted", "before")
        )


def order_outcomes(transactions: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per order: whether it was accepted, and its served lines with their units and subtotal."""
    taken = lines.groupBy("transaction_id").agg(
        (F.max("served") & ~(F.max("from_session") & ~F.min("served"))).alias("accepted"),
        F.count_if("served").alias("lines"),
        F.sum(F.when(F.col("served"), F.col("quantity"))).alias("units"),
        F.coalesce(round_half_up(F.sum(F.when(F.col("served"), exact("item.subtotal")))), F.lit(0.0)).alias("subtotal"),
    )
    value = lambda name, zero: F.when(F.col("accepted"), F.col(name)).otherwise(F.lit(zero)).alias(f"served_{name}")
    return (
        transactions.select("transaction_id")
        .distinct()
        .join(taken, "transaction_id", "left")
        .withColumn("accepted", F.coalesce("accepted", F.lit(False)))
        .select("transaction_id", "accepted", value("lines", 0), value("units", 0), value("subtotal", 0.0))
    )


def accepted_orders(lines: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The accepted orders with the lines that were served, in order."""
    items = F.array_sort(F.collect_list(F.struct("line", "item")))
    served = lines.where("served").groupBy("transaction_id").agg(F.transform(items, lambda x: x["item"]).alias("items"))
    return outcomes.where("accepted").join(served, "transaction_id")


def stock_left(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each product's stock after all orders, rejected ones that took some included."""
    taken = lines.where("served").groupBy("product_id").agg(F.sum("quantity").alias("taken"))
    return product_dim(products, "current_stock").join(taken, "product_id", "left").select(
        "product_id", (F.col("current_stock") - F.coalesce("taken", F.lit(0))).alias("stock_left")
    )
