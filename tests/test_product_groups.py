"""Product groups are about as good as those of moving one product after the other."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from shop_data import data_dir

from basketry.operators.product_groups import product_groups
from basketry.sources.tables import ShopTables


def modularity(links, group):
    total, inside, degree = sum(links.values()), 0, Counter()
    for (a, b), w in links.items():
        inside += w * (group[a] == group[b])
        degree[group[a]] += w
        degree[group[b]] += w
    return inside / total - sum((d / (2 * total)) ** 2 for d in degree.values())


def one_by_one(links):
    """Each product in turn moves to the group that gains most, until none moves."""
    near, total = defaultdict(dict), sum(links.values())
    for (a, b), w in links.items():
        near[a][b] = near[b][a] = w
    degree = {p: sum(n.values()) for p, n in near.items()}
    group, totals, moved = {p: p for p in near}, dict(degree), True
    while moved:
        moved = False
        for p in sorted(near):
            weight = Counter({group[p]: 0})
            for other, w in near[p].items():
                weight[group[other]] += w
            totals[group[p]] -= degree[p]
            gain = {g: 2 * total * w - degree[p] * totals[g] for g, w in weight.items()}
            best = min(gain, key=lambda g: (-gain[g], g))
            if gain[best] > gain[group[p]]:
                group[p], moved = best, True
            totals[group[p]] += degree[p]
    return group


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_groups_are_good_and_the_same_on_every_run(spark, name):
    orders = ShopTables(spark, data_dir(name)).transactions
    baskets = defaultdict(set)
    for r in orders.select("transaction_id", "items.product_id").collect():
        baskets[r[0]].update(p for p in r[1] or [] if p is not None)
    links = Counter(pair for basket in baskets.values() for pair in combinations(sorted(basket), 2))
    found = product_groups(orders).collect()
    group = {r["product_id"]: r["group_id"] for r in found}
    assert set(group) == {p for pair in links for p in pair} and len(found) == len(group)
    sizes = Counter(group.values())
    assert all(r["group_size"] == sizes[r["group_id"]] and r["group_id"] <= r["product_id"] and group[r["group_id"]] == r["group_id"] for r in found)
    assert modularity(links, group) >= 0.9 * modularity(links, one_by_one(links))
    if name == "sf0.001":
        assert {r["product_id"]: r["group_id"] for r in product_groups(orders.repartition(5)).collect()} == group


def test_no_orders(spark):
    assert product_groups(ShopTables(spark, data_dir("odd")).transactions.limit(0)).count() == 0
