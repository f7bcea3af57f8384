"""Approximate aggregates and best sellers with bounded memory per task.

* Distinct buyers per month use HyperLogLog++ (``approx_count_distinct``):
  fixed-size partial sketches are merged, so memory does not grow with the
  number of users.
* Best sellers need no sketch: units per product add up in every map task, so
  only one row per product and task is shuffled and the estimates are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.config import checkpoint_root
from basketry.functions.timeparse import month_text, parse_iso
from basketry.operators.normalize import order_lines


def approx_monthly_buyers(transactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers and exact row count per order month."""
    return (
        transactions.select(month_text(parse_iso("timestamp")).alias("revenue_month"), "user_id")
        .groupBy("revenue_month")
        .agg(
            F.approx_count_distinct("user_id", rsd).cast("double").alias("buyers_est"),
            F.count("*").alias("exact_rows"),
        )
    )


def approx_top_products(transactions: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all units, with their units."""
    checkpoint_root(transactions.sparkSession)
    units = (
        order_lines(transactions).groupBy("product_id").agg(F.sum("quantity").cast("long").alias("est_units")).checkpoint()
    )
    total = units.agg(F.sum("est_units")).first()[0] or 0
    return units.where((F.col("est_units") >= share * total) & (F.col("est_units") > 0))
