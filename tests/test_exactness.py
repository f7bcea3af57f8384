"""Queries without reference SQL, checked against brute force, round trips or error bounds."""

from __future__ import annotations

import json
import math
import os
import tempfile
from collections import Counter

import duckdb
import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from basketry import schemas
from basketry.operators import approx, baskets, stock
from basketry.plans import jobs
from basketry.plans import queries as q
from basketry.sources.tables import ShopTables
from basketry.streaming import jobs as sj
from compare import spark_rows
from shop_data import data_dir


def brute_force_allocation(root: str) -> dict:
    """Sequential replay in plain Python, the definition of the rule."""
    tx = pd.read_parquet(f"{root}/shop_transactions.parquet").drop_duplicates("transaction_id")
    products = pd.read_parquet(f"{root}/shop_products.parquet").drop_duplicates("product_id")
    remaining = dict(zip(products.product_id, products.current_stock))
    reqs = []
    for r in tx.itertuples():
        ts = pd.to_datetime(r.timestamp, format="%Y-%m-%dT%H:%M:%S", errors="coerce")
        for i, it in enumerate(r.items if r.items is not None else []):
            reqs.append((it["product_id"], pd.isna(ts), ts, r.transaction_id, i + 1, it["quantity"]))
    reqs.sort(key=lambda x: (str(x[0]), x[1], x[2] if not x[1] else pd.Timestamp(0), x[3], x[4]))
    out = {}
    for p, _, _, txn, line, qty in reqs:
        if p not in remaining:
            out[(txn, line)] = (False, None)
        elif qty is not None and not pd.isna(qty) and qty >= 0 and remaining[p] >= qty:
            remaining[p] -= qty
            out[(txn, line)] = (True, int(remaining[p]))
        else:
            out[(txn, line)] = (False, int(remaining[p]))
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_allocate_stock_matches_sequential_replay(spark, folder):
    root = data_dir(folder)
    got = {(r.transaction_id, r.line): (r.accepted, r.stock_after) for r in q.allocate_stock(spark, root).collect()}
    assert got == brute_force_allocation(root)


def test_allocate_stock_splits_one_hot_product_over_many_segments(spark):
    # Made-up requests: one product, many partitions, rejections followed by smaller fits.
    products = spark.createDataFrame([("p", "n", "c", 1.0, 100, True, [], "x")], schemas.PRODUCTS)
    quantities = [(i * 7) % 5 + 1 for i in range(400)]
    req = spark.createDataFrame(
        [(f"t{i:04d}", None, 1, "p", qty) for i, qty in enumerate(quantities)],
        "transaction_id string, ts timestamp_ntz, line int, product_id string, quantity long",
    ).repartition(13)
    got = {r.transaction_id: (r.accepted, r.stock_after) for r in stock.allocate_stock(req, products).collect()}
    left, expected = 100, {}
    for i, qty in enumerate(quantities):
        if left >= qty:
            left -= qty
            expected[f"t{i:04d}"] = (True, left)
        else:
            expected[f"t{i:04d}"] = (False, left)
    assert got == expected


def test_basket_pairs_law(spark):
    root = data_dir("odd")
    t = ShopTables(spark, root)
    pairs = baskets.product_affinity(t.transactions, t.products).agg(F.sum("times_bought_together")).first()[0]
    sizes = baskets.baskets(t.transactions).select(F.array_size("products").alias("n"))
    expected = sizes.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0]
    assert pairs == expected


def test_frequent_itemsets_against_counting(spark):
    root = data_dir("sf0.01")
    got = {tuple(r.itemset): r.support for r in q.frequent_itemsets(spark, root).collect()}
    tx = pd.read_parquet(f"{root}/shop_transactions.parquet")
    per_order: dict[str, set] = {}
    for r in tx.itertuples():
        per_order.setdefault(r.transaction_id, set()).update(
            it["product_id"] for it in (r.items if r.items is not None else []) if it["product_id"] is not None
        )
    basket_sets = [b for b in per_order.values() if b]
    m = math.ceil(0.002 * len(basket_sets))
    for itemset, support in got.items():
        assert support >= m
        assert support == sum(1 for b in basket_sets if set(itemset) <= b)
    singles = {}
    for b in basket_sets:
        for p in b:
            singles[p] = singles.get(p, 0) + 1
    assert {k for k, v in singles.items() if v >= m} == {i[0] for i in got if len(i) == 1}


def test_approx_top_products_bounds(spark):
    root = data_dir("sf0.01")
    got = {r.product_id: r.est_units for r in q.approx_top_products(spark, root).collect()}
    ex = duckdb.sql(
        f"select it.product_id p, sum(it.quantity) u from "
        f"(select unnest(items) it from '{root}/shop_transactions.parquet') group by 1"
    ).fetchall()
    total = sum(u for _, u in ex)
    units = dict(ex)
    assert {p for p, u in ex if u >= 0.01 * total} <= set(got)
    assert not {p for p, u in ex if u < 0.005 * total} & set(got)
    assert all(abs(units[p] - v) <= 0.005 * total for p, v in got.items())


def test_approx_monthly_buyers_within_five_percent(spark):
    root = data_dir("sf0.01")
    got = q.approx_monthly_buyers(spark, root).collect()
    ex = dict(
        duckdb.sql(
            f"select strftime(try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S'), '%Y-%m'), count(distinct user_id) "
            f"from '{root}/shop_transactions.parquet' group by 1"
        ).fetchall()
    )
    for r in got:
        assert abs(r.buyers_est - ex[r.revenue_month]) <= 0.05 * ex[r.revenue_month]


def test_session_duration_quantiles_rank_error(spark):
    root = data_dir("sf0.01")
    sessions = pd.read_parquet(f"{root}/shop_sessions.parquet").drop_duplicates("session_id")
    sessions["device"] = sessions.device_profile.map(lambda d: None if d is None else d["type"])
    for r in q.session_duration_quantiles(spark, root).collect():
        group = sessions[sessions.device.isna()] if r.device_type is None else sessions[sessions.device == r.device_type]
        values = sorted(group.duration_seconds)
        n = len(values)
        assert r.sessions == n
        for qv, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i + 1 for i, v in enumerate(values) if v == est]
            assert positions and min(abs(p - qv * n) for p in positions) <= 0.01 * n + 1


def test_conversion_propensity_auc(spark):
    root = data_dir("sf0.01")
    scores = q.conversion_propensity(spark, root)
    labels = ShopTables(spark, root).sessions.select(
        "session_id", (F.col("conversion_status") == "converted").cast("double").alias("label")
    ).dropDuplicates(["session_id"])
    joined = scores.join(labels, "session_id")
    assert joined.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(joined)
    assert auc >= 0.80


def test_report_job_writes_six_readable_reports(spark):
    root = data_dir("odd")
    out = tempfile.mkdtemp(prefix="reports-")
    counts = {r.report: r.row_count for r in jobs.analytics_report_job(spark, root, out).collect()}
    again = {r.report: r.row_count for r in jobs.analytics_report_job(spark, root, out).collect()}
    assert counts == again and len(counts) == 6
    t = ShopTables(spark, root)
    for name, df in jobs.standard_reports(t).items():
        back = Counter(map(tuple, jobs.read_report(spark, out, name).collect()))
        assert sum(back.values()) == counts[name]
        assert back == Counter(map(tuple, df.collect()))


def test_json_export_round_trip(spark):
    root = data_dir("odd")
    out = tempfile.mkdtemp(prefix="export-")
    res = {r.dataset: r for r in jobs.json_export_job(spark, root, out, rows_per_file=1000).collect()}
    t = ShopTables(spark, root)
    for name, df, schema in (("sessions", t.sessions, schemas.SESSIONS), ("transactions", t.transactions, schemas.TRANSACTIONS)):
        n = df.count()
        assert res[name].row_count == n
        assert res[name].file_count >= math.ceil(n / 1000)
        back = spark.read.schema(schema).json(os.path.join(out, name))
        assert Counter(spark_rows(back)) == Counter(spark_rows(df))


def test_dataset_check_names_every_column(spark):
    root = data_dir("sf0.001")
    for r in jobs.dataset_check_job(spark, root).collect():
        table, schema = schemas.DATASETS[r.dataset]
        assert all(f.name in r.schema for f in schema.fields)
        assert r.row_count == len(pd.read_parquet(f"{root}/{table}.parquet"))


def test_streams_survive_restart_between_files(spark):
    # Split the orders into several files; stream the first half, stop, then the rest.
    root = data_dir("odd")
    src = tempfile.mkdtemp(prefix="stream-src-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    tx = pd.read_parquet(f"{root}/shop_transactions.parquet")
    parts = [tx.iloc[i::4] for i in range(4)]
    for i, part in enumerate(parts[:2]):
        part.to_parquet(f"{src}/shop_transactions-{i}.parquet")
    stream = sj.table_stream(spark, src, "shop_transactions")
    sj.stream_monthly_revenue(stream, f"{work}/monthly", f"{work}/ckpt-monthly")
    sj.stream_order_validation(
        stream, ShopTables(spark, root).users, ShopTables(spark, root).products, f"{work}/valid", f"{work}/ckpt-valid"
    )
    for i, part in enumerate(parts[2:], start=2):
        part.to_parquet(f"{src}/shop_transactions-{i}.parquet")
    stream = sj.table_stream(spark, src, "shop_transactions")
    sj.stream_monthly_revenue(stream, f"{work}/monthly", f"{work}/ckpt-monthly")
    sj.stream_order_validation(
        stream, ShopTables(spark, root).users, ShopTables(spark, root).products, f"{work}/valid", f"{work}/ckpt-valid"
    )
    got = sorted(map(tuple, spark.read.parquet(f"{work}/monthly").collect()), key=str)
    expected = sorted(map(tuple, q.monthly_revenue_sql(spark, root).collect()), key=str)
    assert got == expected
    quarantine = spark.read.parquet(f"{work}/valid/quarantine").select("transaction_id", "status", "reason")
    batch = jobs.transaction_validation_job(spark, root, tempfile.mkdtemp(prefix="valid-"))
    assert quarantine.exceptAll(batch).count() == 0 and batch.exceptAll(quarantine).count() == 0
    clean = spark.read.parquet(f"{work}/valid/clean")
    assert clean.count() + quarantine.count() == len(tx)


def test_json_array_files_read_as_rows(spark):
    # Two made-up session chunks written as whole-file JSON arrays, one with an empty cart.
    folder = tempfile.mkdtemp(prefix="json-array-")
    root = data_dir("sf0.001")
    rows = [r.asDict(recursive=True) for r in ShopTables(spark, root).sessions.limit(6).collect()]
    for i, chunk in enumerate((rows[:3], rows[3:])):
        if i == 1:
            for rec in chunk:
                rec["cart_contents"] = {}
        with open(os.path.join(folder, f"sessions_{i}.json"), "w") as fh:
            json.dump(chunk, fh)
    from basketry.sources.tables import read_json_records

    back = read_json_records(spark, os.path.join(folder, "sessions_*.json"), schemas.SESSIONS, multiline=True)
    assert back.count() == 6
    assert back.schema["cart_contents"].dataType.typeName() == "map"
    assert back.where(F.size("cart_contents") == 0).count() >= 3


def test_stored_lookup_follows_a_changed_input(spark, tmp_path):
    # Made-up orders; the table is rewritten between the two lookups.
    root = str(tmp_path / "shop")

    def orders(*ids):
        rows = [(i, None, "u1", "2024-01-01T00:00:00", [], 1.0, 0.0, 1.0, "card", "completed") for i in ids]
        spark.createDataFrame(rows, schemas.TRANSACTIONS).write.mode("overwrite").parquet(
            f"{root}/shop_transactions.parquet"
        )

    orders("t1")
    first = sorted(r.transaction_id for r in jobs.user_transactions_lookup(spark, root, "u1").collect())
    again = sorted(r.transaction_id for r in jobs.user_transactions_lookup(spark, root, "u1").collect())
    orders("t1", "t2")
    changed = sorted(r.transaction_id for r in jobs.user_transactions_lookup(spark, root, "u1").collect())
    assert first == again == ["t1"]
    assert changed == ["t1", "t2"]


def test_late_older_put_never_overwrites(spark, tmp_path):
    # Made-up puts for one cell: version 5 arrives first, version 3 later.
    src, work = tmp_path / "src", tmp_path / "work"
    src.mkdir()
    schema = schemas.TABLE_SCHEMAS["session_puts"]
    base = spark.createDataFrame([], "row_key string, family string, qualifier string, value string")
    for i, (version, value) in enumerate([(5, "new"), (3, "old")]):
        spark.createDataFrame([("u#t#s", "info", "end_time", value, version)], schema).toPandas().to_parquet(
            src / f"session_puts-{i}.parquet"
        )
        stream = sj.table_stream(spark, str(src), "session_puts")
        sj.stream_session_store_puts(stream, str(work / "deltas"), str(work / "ckpt"))
    got = sj.store_with_deltas(spark, base, str(work / "deltas")).collect()
    assert [(r.row_key, r.value, r.version) for r in got] == [("u#t#s", "new", 5)]


def test_approx_top_products_bounds_on_skewed_odd_orders(spark):
    # Made-up orders: one product with ~40% of units, a few mid-sized ones,
    # a long tail of 3000 products (more counters than a summary keeps), lines
    # with a null product id or quantity, and null or empty item lists.
    def item(p, qty):
        return {"product_id": p, "quantity": qty, "unit_price": 1.0, "subtotal": 1.0}

    rows = []
    for i in range(3000):
        items = [item(f"tail{i:04d}", 1 + i % 3), item("hot", 3), item(f"mid{i % 4}", 1 if i % 5 else 2)]
        if i % 50 == 0:
            items.append(item(None, 5))
        if i % 70 == 0:
            items.append(item("hot", None))
        rows.append((f"t{i}", None, "u", "2024-01-01T00:00:00", items, 1.0, 0.0, 1.0, "card", "completed"))
    rows += [("n1", None, "u", "2024-01-01T00:00:00", None, 1.0, 0.0, 1.0, "card", "completed")]
    rows += [("e1", None, "u", "2024-01-01T00:00:00", [], 1.0, 0.0, 1.0, "card", "completed")]
    tx = spark.createDataFrame(rows, schemas.TRANSACTIONS).repartition(7)

    units: Counter = Counter()
    for r in rows:
        for it in r[4] or []:
            if it["quantity"] is not None:
                units[it["product_id"]] += it["quantity"]
    total = sum(units.values())
    got = {r.product_id: r.est_units for r in approx.approx_top_products(tx).collect()}
    assert {p for p, u in units.items() if u >= 0.01 * total} <= set(got)
    assert not {p for p, u in units.items() if u < 0.005 * total} & set(got)
    assert all(abs(units[p] - v) <= 0.005 * total for p, v in got.items())
    assert "hot" in got and None in got


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("joined", ["true", "false"])
def test_allocate_stock_random_requests_equal_sequential_replay(spark, seed, joined):
    # Made-up requests: small stocks and quantities up to 9, so most products
    # sell out early and later smaller requests must still fit; null,
    # negative and zero quantities, null times and an unknown product mixed in.
    import random
    from datetime import datetime, timedelta

    rnd = random.Random(seed)
    stocks = {f"p{i}": rnd.choice([0, 7, 25, 100, 300]) for i in range(4)}
    products = spark.createDataFrame(
        [(p, "n", "c", 1.0, s, True, [], "x") for p, s in stocks.items()], schemas.PRODUCTS
    )
    reqs = []
    for i in range(600):
        qty = rnd.choice([None, -1, 0] + list(range(1, 10)) * 3)
        ts = None if rnd.random() < 0.05 else datetime(2024, 1, 1) + timedelta(minutes=rnd.randint(0, 500))
        product = rnd.choice(list(stocks) + ["unknown"])
        reqs.append((f"t{i:04d}", ts, 1 + i % 3, product, qty))
    df = spark.createDataFrame(
        reqs, "transaction_id string, ts timestamp_ntz, line int, product_id string, quantity long"
    ).repartition(9)
    # Small partitions are joined or not; if not, every product is divided.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", joined)
    try:
        got = {(r.transaction_id, r.line): (r.accepted, r.stock_after) for r in stock.allocate_stock(df, products).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    left, expected = dict(stocks), {}
    order = sorted(reqs, key=lambda r: (r[3], r[1] is None, r[1] or datetime(1970, 1, 1), r[0], r[2]))
    for tid, _ts, line, p, qty in order:
        if p not in left:
            expected[(tid, line)] = (False, None)
        elif qty is not None and qty >= 0 and left[p] >= qty:
            left[p] -= qty
            expected[(tid, line)] = (True, left[p])
        else:
            expected[(tid, line)] = (False, left[p])
    assert got == expected


def test_order_requests_count_each_line_once_at_the_earliest_valid_time(spark):
    # Made-up re-sent order: the same lines under three statuses and times,
    # one of them unparsable; plus an order whose only time is unparsable.
    def item(p, qty):
        return {"product_id": p, "quantity": qty, "unit_price": 1.0, "subtotal": 1.0}

    items = [item("a", 2), item("b", 1)]
    rows = [
        ("t1", None, "u", "2024-01-03T00:00:00", items, 3.0, 0.0, 3.0, "card", "shipped"),
        ("t1", None, "u", "bad", items, 3.0, 0.0, 3.0, "card", "processing"),
        ("t1", None, "u", "2024-01-02T00:00:00", items, 3.0, 0.0, 3.0, "card", "completed"),
        ("t2", None, "u", "bad", [item("a", 1)], 1.0, 0.0, 1.0, "card", "completed"),
    ]
    tx = spark.createDataFrame(rows, schemas.TRANSACTIONS)
    got = sorted(tuple(r) for r in stock.order_requests(tx).collect())
    from datetime import datetime

    assert got == [
        ("t1", datetime(2024, 1, 2), 1, "a", 2),
        ("t1", datetime(2024, 1, 2), 2, "b", 1),
        ("t2", None, 1, "a", 1),
    ]
