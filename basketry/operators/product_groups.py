"""Groups of products that are mostly bought together.

Products are a graph whose links weigh how many orders two of them share.  A good
division has more weight inside its groups than their products' links would have
by chance (modularity).  Each product starts alone and moves to the group that gains
most.  All products are judged at once; in each round half of them, drawn by a hash,
may move, so that neighbours rarely swap places.  It ends when no product gains by
moving, or after a set number of rounds.  Gains are whole numbers, so every run gives the same groups.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.config import checkpoint_root
from basketry.operators.baskets import pair_counts

WHOLE = "decimal(38,0)"


def product_groups(transactions: DataFrame, rounds: int = 24) -> DataFrame:
    """``product_id, group_id, group_size`` of each product that shares an order with another.

    ``group_id`` is the smallest product id of the group.  At most ``rounds`` rounds
    are made, as later ones hardly change the result.
    """
    folder = f"{checkpoint_root(transactions.sparkSession)}/product-groups-{uuid.uuid4().hex}"
    pairs = pair_counts(transactions).select("product_a", "product_b", F.col("together").cast(WHOLE).alias("w"))
    ends = F.array(*[F.struct(F.col(a).alias("product_id"), F.col(b).alias("other"), "w") for a, b in (("product_a", "product_b"), ("product_b", "product_a"))])
    links = pairs.select(F.inline(ends)).checkpoint()
    products = links.groupBy("product_id").agg(F.sum("w").cast(WHOLE).alias("degree"))
    state = products.select("product_id", "degree", F.col("product_id").alias("group"), F.lit(True).alias("gains")).checkpoint()
    both_ways = state.agg(F.coalesce(F.sum("degree"), F.lit(0))).first()[0]
    for turn in range(rounds):
        if state.where("gains").isEmpty():
            break
        home = state.select("product_id", "degree", F.col("group").alias("home"))
        near = links.join(state.select(F.col("product_id").alias("other"), "group"), "other").select("product_id", "group", "w")
        own = state.select("product_id", "group", F.lit(0).cast(WHOLE).alias("w"))
        weights = near.unionByName(own).groupBy("product_id", "group").agg(F.sum("w").cast(WHOLE).alias("w"))
        totals = state.groupBy("group").agg(F.sum("degree").cast(WHOLE).alias("total"))
        at_home = F.col("group") == F.col("home")
        others = F.col("total") - F.when(at_home, F.col("degree")).otherwise(0)
        gain = (F.col("w") * F.lit(both_ways) - F.col("degree") * others).cast(WHOLE)
        best = (
            weights.join(totals, "group")
            .join(home, "product_id")
            .withColumn("loss", -gain)
            .groupBy("product_id", "degree", "home")
            .agg(F.min(F.struct("loss", "group")).alias("best"), F.min(F.when(at_home, F.col("loss"))).alias("staying"))
        )
        gains = F.col("best.loss") < F.col("staying")
        moves = gains & (F.pmod(F.xxhash64("product_id", F.lit(turn)), F.lit(2)) == 0)
        moved = F.when(moves, F.col("best.group")).otherwise(F.col("home")).alias("group")
        # Written and read again, as a checkpoint keeps size estimates that grow with every round.
        best.select("product_id", "degree", moved, gains.alias("gains")).write.parquet(f"{folder}/{turn}")
        state = transactions.sparkSession.read.parquet(f"{folder}/{turn}")
    named = state.groupBy("group").agg(F.min("product_id").alias("group_id"), F.count("*").alias("group_size"))
    return state.join(named, "group").select("product_id", "group_id", "group_size")
