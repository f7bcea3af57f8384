"""Basket analysis: product pairs, affinity, association rules, frequent itemsets.

A basket is the set of distinct products over all rows of one order, so
quantities, repeated lines, repeated rows and re-sent orders never inflate a
count.  Baskets are built with one shuffle by order id (orders are small, so
no key is hot).  Each basket of ``n`` products then yields exactly
``n(n-1)/2`` pairs with JVM array functions, with no self-join and no
all-pairs cross product; pair counts use partial aggregation, so very
popular pairs are pre-counted on the map side.  Product names are attached
after counting.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.operators import sqlparts as q
from basketry.operators.normalize import product_dim
from basketry.operators.ranking import top_k_per_group


def baskets(transactions: DataFrame) -> DataFrame:
    """``transaction_id, products``: sorted distinct product ids per order.

    Orders whose lines name no product give an empty basket.
    """
    return transactions.select(
        "transaction_id", F.explode("items.product_id").alias("product_id")
    ).groupBy("transaction_id").agg(
        F.array_sort(F.collect_set("product_id")).alias("products")
    )


def basket_count(transactions: DataFrame) -> int:
    """Number of non-empty baskets: order ids with at least one line naming a product.

    Equal to counting the non-empty rows of :func:`baskets`, but only order
    ids (de-duplicated on the map side) travel through the shuffle.
    """
    return (
        transactions.where(F.exists("items", lambda x: x["product_id"].isNotNull()))
        .select("transaction_id")
        .distinct()
        .count()
    )


def basket_pairs(transactions: DataFrame) -> DataFrame:
    """Every unordered pair ``product_a < product_b`` of distinct products sharing an order."""
    # First one row per product, then its partners, so no array holds all pairs of an order.
    later = F.slice("products", F.col("at") + 2, F.size("products"))
    return (
        baskets(transactions)
        .select("transaction_id", "products", F.posexplode("products").alias("at", "product_a"))
        .select("transaction_id", "product_a", F.explode(later).alias("product_b"))
    )


BASKET_PAIRS_SQL = f"""
WITH {q.LINES},
tp AS (SELECT DISTINCT transaction_id, product_id FROM lines WHERE product_id IS NOT NULL)
SELECT a.transaction_id, a.product_id AS product_a, b.product_id AS product_b
FROM tp a JOIN tp b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id
"""


def pair_counts(transactions: DataFrame) -> DataFrame:
    """``product_a, product_b, together``: orders holding both products."""
    return (
        basket_pairs(transactions)
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("together"))
    )


def product_affinity(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Number of orders holding each pair of products, with names; no minimum support."""
    names = product_dim(products, "product_name")
    a_names = names.withColumnRenamed("product_id", "product_a").withColumnRenamed(
        "product_name", "product_a_name"
    )
    b_names = names.withColumnRenamed("product_id", "product_b").withColumnRenamed(
        "product_name", "product_b_name"
    )
    return (
        pair_counts(transactions)
        .join(a_names, "product_a", "left")
        .join(b_names, "product_b", "left")
        .select(
            "product_a",
            "product_a_name",
            "product_b",
            "product_b_name",
            F.col("together").alias("times_bought_together"),
        )
        .orderBy(F.desc("times_bought_together"), "product_a", "product_b")
    )


PRODUCT_AFFINITY_SQL = f"""
WITH {q.LINES}, {q.PRODUCTS},
tp AS (SELECT DISTINCT transaction_id, product_id FROM lines WHERE product_id IS NOT NULL),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS n
  FROM tp a JOIN tp b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id
  GROUP BY ALL
)
SELECT product_a, pa.product_name AS product_a_name, product_b, pb.product_name AS product_b_name,
       CAST(n AS BIGINT) AS times_bought_together
FROM pairs LEFT JOIN products pa ON pa.product_id = product_a
LEFT JOIN products pb ON pb.product_id = product_b
ORDER BY times_bought_together DESC, product_a, product_b
"""


def association_rules(transactions: DataFrame, min_together: int = 5) -> DataFrame:
    """Directed rules A -> B with support count, confidence and lift.

    ``n`` is the number of non-empty baskets (a single number computed by one
    aggregate); item counts and pair counts are aggregates over baskets.
    Each pair held together by at least ``min_together`` baskets gives one
    row per direction.
    """
    b = baskets(transactions).where(F.array_size("products") > 0)
    n_baskets = basket_count(transactions)
    item_counts = b.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(
        F.count("*").alias("n_item")
    )
    pairs = pair_counts(transactions).where(F.col("together") >= min_together)
    both = pairs.select(
        F.col("product_a").alias("antecedent"), F.col("product_b").alias("consequent"), "together"
    ).unionByName(
        pairs.select(
            F.col("product_b").alias("antecedent"), F.col("product_a").alias("consequent"), "together"
        )
    )
    ante = item_counts.select(F.col("product_id").alias("antecedent"), F.col("n_item").alias("n_a"))
    cons = item_counts.select(F.col("product_id").alias("consequent"), F.col("n_item").alias("n_c"))
    return (
        both.join(ante, "antecedent")
        .join(cons, "consequent")
        .select(
            "antecedent",
            "consequent",
            "together",
            (F.col("together") / F.col("n_a")).alias("confidence"),
            (F.col("together") * F.lit(float(n_baskets)) / (F.col("n_a") * F.col("n_c"))).alias("lift"),
        )
    )


ASSOCIATION_RULES_SQL = f"""
WITH {q.LINES},
tp AS (SELECT DISTINCT transaction_id, product_id FROM lines WHERE product_id IS NOT NULL),
n AS (SELECT COUNT(DISTINCT transaction_id) AS n FROM tp),
cnt AS (SELECT product_id, COUNT(*) AS c FROM tp GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS x, b.product_id AS y, COUNT(*) AS together
  FROM tp a JOIN tp b ON a.transaction_id = b.transaction_id AND a.product_id <> b.product_id
  GROUP BY ALL HAVING COUNT(*) >= 5
)
SELECT x AS antecedent, y AS consequent, CAST(together AS BIGINT) AS together,
       together / ca.c AS confidence, together * n.n / (ca.c * cb.c) AS lift
FROM pairs JOIN cnt ca ON ca.product_id = x JOIN cnt cb ON cb.product_id = y, n
"""


def frequent_itemsets(transactions: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Every product set contained in at least ``ceil(min_share * n)`` baskets.

    Uses Spark ML's parallel FP-growth over the non-empty baskets.  The
    support threshold is passed so that FP-growth's own rounding lands on
    exactly ``m``, and the result is filtered on ``m`` again.
    """
    from pyspark.ml.fpm import FPGrowth

    b = baskets(transactions).where(F.array_size("products") > 0).select("products")
    n = basket_count(transactions)
    if n == 0:
        return b.select(
            F.col("products").alias("itemset"),
            F.lit(0).alias("size"),
            F.lit(0).cast("long").alias("support"),
        ).limit(0)
    m = max(1, math.ceil(Decimal(str(min_share)) * n))
    model = FPGrowth(itemsCol="products", minSupport=(m - 0.5) / n, minConfidence=1.0).fit(b)
    return model.freqItemsets.where(F.col("freq") >= m).select(
        F.array_sort("items").alias("itemset"),
        F.array_size("items").cast("int").alias("size"),
        F.col("freq").cast("long").alias("support"),
    )


def user_recommendations(
    transactions: DataFrame, products: DataFrame, related: int = 20, per_user: int = 5
) -> DataFrame:
    """Up to ``per_user`` available products for each buyer: ``user_id, rank, product_id, score``.

    Each product has up to ``related`` available products most often bought with it.  A
    buyer's candidates are those of all products bought so far, scored by how often
    they were bought together, without what the buyer already has.
    """
    available = product_dim(products, "current_stock", "is_active").where("is_active AND current_stock > 0")
    directed = pair_counts(transactions).select(
        F.inline(
            F.array(
                F.struct(F.col("product_a").alias("owned"), F.col("product_b").alias("product_id"), "together"),
                F.struct(F.col("product_b").alias("owned"), F.col("product_a").alias("product_id"), "together"),
            )
        )
    )
    partners = top_k_per_group(
        directed.join(available.select("product_id"), "product_id"),
        ["owned"], [F.desc("together"), F.asc("product_id")], related, "product_id",
    ).drop("rank")
    bought = (
        transactions.where("user_id IS NOT NULL")
        .select("user_id", F.explode("items.product_id").alias("owned"))
        .where("owned IS NOT NULL")
        .distinct()
    )
    scores = bought.join(partners, "owned").groupBy("user_id", "product_id").agg(F.sum("together").alias("score"))
    new = scores.join(bought.withColumnRenamed("owned", "product_id"), ["user_id", "product_id"], "left_anti")
    best = top_k_per_group(new, ["user_id"], [F.desc("score"), F.asc("product_id")], per_user, "product_id")
    return best.select("user_id", "rank", "product_id", "score")


USER_RECOMMENDATIONS_SQL = f"""
WITH {q.LINES}, {q.PRODUCTS},
tp AS (SELECT DISTINCT transaction_id, product_id FROM lines WHERE product_id IS NOT NULL),
pairs AS (
  SELECT a.product_id AS owned, b.product_id AS product_id, COUNT(*) AS together
  FROM tp a JOIN tp b ON a.transaction_id = b.transaction_id AND a.product_id <> b.product_id GROUP BY ALL
),
partners AS (
  SELECT owned, product_id, together FROM pairs JOIN products USING (product_id)
  WHERE is_active AND current_stock > 0
  QUALIFY row_number() OVER (PARTITION BY owned ORDER BY together DESC, product_id) <= 20
),
bought AS (SELECT DISTINCT user_id, product_id AS owned FROM lines WHERE product_id IS NOT NULL),
scores AS (SELECT user_id, product_id, SUM(together) AS score FROM bought JOIN partners USING (owned) GROUP BY ALL)
SELECT user_id, CAST(row_number() OVER w AS INTEGER) AS rank, product_id, CAST(score AS BIGINT) AS score
FROM scores s WHERE NOT EXISTS (SELECT 1 FROM bought b WHERE b.user_id = s.user_id AND b.owned = s.product_id)
WINDOW w AS (PARTITION BY user_id ORDER BY score DESC, product_id)
QUALIFY rank <= 5
"""
