"""Top-k per group.

A plain ``Window.partitionBy(group)`` ranks each group inside one task, so
one huge group (a category holding most products, the busiest user) would
serialise the job.  :func:`top_k_per_group` ranks in two steps instead:
first within hash buckets of the group (any row outside a bucket's top k
cannot be in the group's top k), then over the few survivors.  The result
is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    k: int,
    split_col: str,
    buckets: int = 64,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k in each group, ``row_number`` semantics (ties by order)."""
    bucket = F.pmod(F.xxhash64(split_col), F.lit(buckets))
    w_bucket = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    first = (
        df.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(w_bucket))
        .where(F.col("_r") <= k)
        .drop("_r", "_bucket")
    )
    w_group = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (
        first.withColumn(rank_col, F.row_number().over(w_group).cast("int"))
        .where(F.col(rank_col) <= k)
    )
