"""Replaying order lines against product stock.

Per product, requests run in a fixed order.  A request is accepted when the
remaining stock covers its quantity and then consumes it; otherwise it is
rejected and consumes nothing, so a later, smaller request may still pass.
This is not a running sum, and the natural implementation (one task walks
each product's requests) puts a best-selling product, which may hold a
third of all lines, into a single task.

The replay here is exact and splits every product over many tasks.  Let
``half`` be the largest power of two within the stock that is left:

* A request for less than ``half`` always fits.
* One for ``half`` or more fits or not, but once it does, less than ``half``
  is left.

So a product passes through at most as many phases as its starting stock has
binary digits, and up to the end of a phase only running totals of the smaller
requests matter.  Requests are range-partitioned by (product, order).  Most
products lie in one partition, which is replayed with array operations as its
rows stream by.  Those divided by a cut, at most one for each cut, first need the
stock at the start of each part.  A table of totals, one row per part with an
entry for each size of ``half``, tells in which part a phase ends; only that
part's rows are opened, and the search goes on behind it.

Null or negative quantities are invalid requests: rejected, consuming
nothing.  Requests for unknown products are rejected with a null
``stock_after``.  A product without a stock figure accepts nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.config import checkpoint_root, fresh_path
from basketry.functions.timeparse import parse_iso
from basketry.operators.normalize import product_dim

OUTPUT = ["transaction_id", "line", "product_id", "quantity", "accepted", "stock_after"]


def order_requests(transactions: DataFrame) -> DataFrame:
    """Lines of each distinct order id with the order's parsed time.

    Rows sharing an order id share their lines, so each line counts once;
    should repeated rows disagree on the time, the earliest valid one is
    used, so the result never depends on which copy is read first.  The
    lines are grouped with a hash aggregate that collapses repeated rows in
    each map task before the shuffle.
    """
    lines = transactions.select(
        "transaction_id",
        parse_iso("timestamp").alias("ts"),
        F.posexplode("items").alias("pos", "item"),
    ).select(
        "transaction_id",
        "ts",
        (F.col("pos") + 1).cast("int").alias("line"),
        F.col("item.product_id").alias("product_id"),
        F.col("item.quantity").alias("quantity"),
    )
    return lines.groupBy("transaction_id", "line", "product_id", "quantity").agg(
        F.min("ts").alias("ts")
    ).select("transaction_id", "ts", "line", "product_id", "quantity")


PART = ["product_id", "_part"]
NEVER = np.iinfo(np.int64).max


def half_of(stock: np.ndarray) -> np.ndarray:
    """The largest power of two within each stock, 0 where nothing is left."""
    bits = np.maximum(stock, 0)
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits | bits >> shift
    return bits - (bits >> 1)


def replayed(product: np.ndarray, quantity: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each request is accepted, and the stock after it.

    Rows are in order; ``product`` numbers their products from 0, and ``left``
    has each product's stock, which is brought up to date.  A negative quantity
    never fits, and a negative stock accepts nothing.
    """
    accepted, after = np.zeros(len(product), bool), np.zeros(len(product), np.int64)
    at = np.arange(len(product))
    while len(at):
        p, asked = product[at], quantity[at]
        first = np.flatnonzero(np.append(True, p[1:] != p[:-1]))
        rows = np.diff(np.append(first, len(p)))

        def up_to_here(values: np.ndarray, first: np.ndarray = first, rows: np.ndarray = rows) -> np.ndarray:
            sums = np.cumsum(values)
            return sums - np.repeat(sums[first] - values[first], rows)

        stock = left[p]
        half = half_of(stock)
        is_small = (stock >= 0) & (asked >= 0) & ((asked < half) | (asked == 0))
        rest = stock - up_to_here(np.where(is_small, asked, 0))
        is_large = (half > 0) & (asked >= half) & (asked <= rest)
        rest = rest - np.where(is_large, asked, 0)
        ends = ((half > 0) & (rest < half)).astype(np.int64)
        later = up_to_here(ends) - ends > 0
        now = at[~later]
        accepted[now], after[now] = (is_small | is_large)[~later], rest[~later]
        left[product[now]] = after[now]  # a product's last row stays
        at = at[later]
    return accepted, after


def part_totals(table: pa.Table) -> pa.Table:
    """For each ``half`` up to the product's stock: what all smaller requests take, and the stock that a large one needs."""
    table = table.sort_by("_place")
    quantity, stock = table["_q"].to_numpy(), table["_start"][0].as_py() or 0
    small, needed = [], []
    for digit in range(max(stock, 0).bit_length()):
        half = 1 << digit
        taken = np.cumsum(np.where((quantity >= 0) & (quantity < half), quantity, 0))
        is_large = (quantity >= half) & (quantity >> 1 < half)
        small.append(int(taken[-1]))
        needed.append(int(np.min(quantity + taken, where=is_large, initial=NEVER)))
    kinds = [table.schema.field("product_id").type, pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
    values = [table["product_id"][0].as_py(), table["_part"][0].as_py(), small, needed]
    return pa.table([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], [*PART, "small", "needed"])


def stock_behind(table: pa.Table) -> pa.Table:
    """The stock left after a part, and the number of the part from which the search goes on."""
    table = table.sort_by("_place")
    left = np.array([table["_left"][0].as_py()], np.int64)
    replayed(np.zeros(len(table), np.int64), table["_q"].to_numpy(), left)
    return pa.table({"product_id": table["product_id"][:1], "_from": pa.array([table["_part"][0].as_py() + 1]), "_left": left})


def stock_at_parts(rows: DataFrame, divided: DataFrame) -> DataFrame:
    """``product_id, _part, _left``: the stock at the start of every part of the divided products."""
    spark = rows.sparkSession
    path = fresh_path(spark, "stock-requests")
    narrow = rows.join(F.broadcast(divided.select("product_id")), "product_id").select(*PART, "_place", "_q", "_start")
    narrow.write.partitionBy("_part").parquet(path)
    stored = spark.read.schema(narrow.schema).parquet(path)
    totals = stored.groupBy(*PART).applyInArrow(
        part_totals, "product_id string, _part long, small array<long>, needed array<long>"
    ).checkpoint()
    state, found = divided, []
    earlier = Window.partitionBy("product_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    digit = F.length(F.bin("_left")) - 1
    while True:
        parts = (
            totals.join(state, "product_id")
            .where("_part >= _from")
            .withColumn("_half", F.when(F.col("_left") > 0, F.expr("shiftleft(1L, length(bin(_left)) - 1)")))
            .withColumn("_small", F.when(F.col("_left") > 0, F.get("small", digit)).otherwise(0))
            .withColumn("_needed", F.get("needed", digit))
            .withColumn("_left", F.col("_left") - F.coalesce(F.sum("_small").over(earlier), F.lit(0)))
            .withColumn("_ends", (F.col("_left") - F.col("_small") < F.col("_half")) | (F.col("_needed") <= F.col("_left")))
            .withColumn("_end", F.min(F.when(F.col("_ends"), F.col("_part"))).over(Window.partitionBy("product_id")))
            .where("_end is null or _part <= _end")
            .select(*PART, "_left", "_end")
            .checkpoint()
        )
        found.append(parts.select(*PART, "_left"))
        # One part for each product at most; only their folders are read.
        opened = parts.where("_part = _end").select(*PART, "_left")
        state = (
            stored.join(F.broadcast(opened), PART)
            .groupBy(*PART)
            .applyInArrow(stock_behind, "product_id string, _from long, _left long")
            .checkpoint()
        )
        if state.isEmpty():
            return reduce(DataFrame.unionByName, found)


def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replay a partition's requests in order; a product's stock is carried from batch to batch."""
    last, carried = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        names = batch["product_id"]
        changes = pc.not_equal(names[1:], names[:-1]).to_numpy(zero_copy_only=False)
        product = np.concatenate([[0], np.cumsum(changes)]).astype(np.int64)
        stock = batch["_left"]
        left = pc.fill_null(stock, -1).to_numpy()[np.append(True, changes)]
        if names[0].as_py() == last:
            left[0] = carried
        accepted, after = replayed(product, batch["_q"].to_numpy(), left)
        last, carried = names[-1].as_py(), left[-1]
        columns = [batch[c] for c in OUTPUT[:4]] + [pa.array(accepted), pa.array(after, mask=stock.is_null().to_numpy(zero_copy_only=False))]
        yield pa.RecordBatch.from_arrays(columns, OUTPUT)


def allocate_stock(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Accept or reject each request against its product's stock; see the module notes.

    ``requests`` has ``transaction_id, ts, line, product_id, quantity``;
    they run per product by ``ts`` (null last), then order id, then line.
    """
    checkpoint_root(requests.sparkSession)
    stock = product_dim(products, "current_stock").select("product_id", F.col("current_stock").cast("long").alias("_start"))
    req = requests.select(
        "transaction_id",
        "line",
        "product_id",
        "quantity",
        F.struct(
            F.col("ts").isNull().alias("invalid_ts"),
            F.coalesce(F.col("ts"), F.lit("1970-01-01").cast("timestamp_ntz")).alias("ts"),
            "transaction_id",
            "line",
        ).alias("_key"),
        # An invalid request asks for less than nothing and never fits.
        F.when(F.col("quantity") >= 0, F.col("quantity")).otherwise(-1).cast("long").alias("_q"),
    )
    unknown = req.join(stock, "product_id", "left_anti").select(
        "transaction_id",
        "line",
        "product_id",
        "quantity",
        F.lit(False).alias("accepted"),
        F.lit(None).cast("long").alias("stock_after"),
    )
    # Range boundaries come from a sample, so a checkpoint fixes the parts.
    rows = (
        req.join(stock, "product_id")
        .repartitionByRange("product_id", "_key")
        .sortWithinPartitions("product_id", "_key")
        .drop("_key")
        .withColumn("_place", F.monotonically_increasing_id())
        .withColumn("_part", F.spark_partition_id().cast("long"))
        .checkpoint()
    )
    # A cut between two partitions divides one product at most.
    divided = (
        rows.groupBy("product_id")
        .agg(F.min("_part").alias("_from"), F.max("_part").alias("_to"), F.min("_start").alias("_left"))
        .where("_from < _to")
        .drop("_to")
        .checkpoint()
    )
    if divided.isEmpty():
        rows = rows.withColumn("_left", F.col("_start"))
    else:
        starts = stock_at_parts(rows, divided)
        rows = rows.join(F.broadcast(starts), PART, "left").withColumn("_left", F.coalesce("_left", "_start"))
    kinds = {**{f.name: f.dataType.simpleString() for f in req.schema}, "accepted": "boolean", "stock_after": "long"}
    known = rows.select(*OUTPUT[:4], "_q", "_left").mapInArrow(replay_partition, ", ".join(f"{c} {kinds[c]}" for c in OUTPUT))
    return known.unionByName(unknown.select(*OUTPUT))
