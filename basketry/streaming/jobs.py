"""Streaming jobs over orders, sessions and session-store puts.

Aggregates that need exact distinct counts keep two streams over one
source: every row (for sums) and the first arrival of each distinct key
(``dropDuplicates``, for counts).  Their union feeds one streaming
aggregation, whose state holds one row per group; the de-duplication state
holds the keys seen so far.  Results are written in ``complete`` mode through
``foreachBatch``, replacing the result table each batch, which is idempotent
when a batch is retried after a failure.

Jobs that append rows (validation) or merge cells (store puts) write each
micro-batch into its own ``batch=<id>`` folder with ``overwrite``, so a
retried batch replaces its own output instead of duplicating it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.money import mean_half_up, round_half_up, sum_exact
from basketry.functions.timeparse import month_text, parse_iso
from basketry.operators import commerce, quality, session_store
from basketry.schemas import TABLE_SCHEMAS
from basketry.sources.files import path_exists
from basketry.sources.versions import RangedTable


def table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Stream one table found in ``folder``, oldest files first.

    The table is ``<table>.<fmt>`` or ``<table>``, a file or a folder of part files, or
    numbered files like ``<table>-0.<fmt>``.  A batch takes all files that have arrived, unless
    ``files_per_batch`` limits it.
    """
    stream = spark.readStream.schema(TABLE_SCHEMAS[table]).format(fmt).option("latestFirst", "false")
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.load(f"{folder}/{table}{{,.{fmt},[-_][0-9]*}}")


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop.

    Progress is kept in ``checkpoint``; calling again resumes from there.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _overwrite(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


# --- monthly revenue ----------------------------------------------------------


def monthly_revenue_state(orders: DataFrame) -> DataFrame:
    """Streaming aggregate per month: distinct orders, exact revenue sum, non-null totals."""
    month = month_text(parse_iso("timestamp")).alias("revenue_month")
    firsts = orders.select(month, "transaction_id").dropDuplicates(["revenue_month", "transaction_id"])
    counted = firsts.select(
        "revenue_month",
        F.lit(1).alias("new_id"),
        F.lit(None).cast("double").alias("total"),
    )
    rows = orders.select(month, F.lit(0).alias("new_id"), "total")
    return counted.unionByName(rows).groupBy("revenue_month").agg(
        F.sum("new_id").alias("transaction_count"),
        sum_exact("total").alias("revenue_exact"),
        F.count("total").alias("n_totals"),
    )


def monthly_revenue_result(state: DataFrame) -> DataFrame:
    return state.select(
        "revenue_month",
        F.col("transaction_count").cast("long").alias("transaction_count"),
        round_half_up(F.col("revenue_exact")).alias("total_revenue"),
        mean_half_up(F.col("revenue_exact"), F.col("n_totals")).alias("average_transaction_value"),
    )


def stream_monthly_revenue(orders: DataFrame, result_path: str, checkpoint: str) -> None:
    """Keep ``result_path`` equal to the monthly revenue report of all orders seen."""

    def write(batch: DataFrame, batch_id: int) -> None:
        monthly_revenue_result(batch).write.mode("overwrite").parquet(result_path)

    run_until_caught_up(
        monthly_revenue_state(orders).writeStream.outputMode("complete").foreachBatch(write), checkpoint
    )


# --- product sales ------------------------------------------------------------


def product_sales_state(orders: DataFrame) -> DataFrame:
    """Streaming aggregate per product: units, exact line revenue, distinct orders."""
    lines = orders.select("transaction_id", F.explode("items").alias("item")).select(
        "transaction_id",
        F.col("item.product_id").alias("product_id"),
        F.col("item.quantity").alias("quantity"),
        F.col("item.subtotal").alias("subtotal"),
    )
    firsts = lines.select("product_id", "transaction_id").dropDuplicates(["product_id", "transaction_id"])
    counted = firsts.select(
        "product_id",
        F.lit(1).alias("new_id"),
        F.lit(None).cast("long").alias("quantity"),
        F.lit(None).cast("double").alias("subtotal"),
    )
    rows = lines.select("product_id", F.lit(0).alias("new_id"), "quantity", "subtotal")
    return counted.unionByName(rows).groupBy("product_id").agg(
        F.sum("quantity").alias("total_quantity_sold"),
        sum_exact("subtotal").alias("revenue_exact"),
        F.sum("new_id").alias("transaction_count"),
    )


def stream_product_sales(orders: DataFrame, result_path: str, checkpoint: str) -> None:
    """Keep ``result_path`` equal to units, line revenue and orders per product."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            "product_id",
            "total_quantity_sold",
            round_half_up(F.col("revenue_exact")).alias("total_item_revenue"),
            F.col("transaction_count").cast("long").alias("transaction_count"),
        ).write.mode("overwrite").parquet(result_path)

    run_until_caught_up(
        product_sales_state(orders).writeStream.outputMode("complete").foreachBatch(write), checkpoint
    )


# --- session conversion -------------------------------------------------------


def session_conversion_state(sessions: DataFrame) -> DataFrame:
    """Sessions per start date and status, each session id counted once."""
    return (
        sessions.select("session_id", "start_time", "conversion_status")
        .dropDuplicates(["session_id"])
        .groupBy(F.to_date(parse_iso("start_time")).alias("session_date"), "conversion_status")
        .agg(F.count("*").alias("sessions"))
    )


def stream_session_conversion(sessions: DataFrame, result_path: str, checkpoint: str) -> None:
    run_until_caught_up(
        session_conversion_state(sessions).writeStream.outputMode("complete").foreachBatch(
            _overwrite(result_path)
        ),
        checkpoint,
    )


# --- order validation ---------------------------------------------------------


def stream_order_validation(
    orders: DataFrame, users: DataFrame, products: DataFrame, out: str, checkpoint: str
) -> None:
    """Validate arriving orders into ``out/clean`` and ``out/quarantine``.

    Checks run per micro-batch against the static user and product tables.
    A row passing them is a repeat when its (order id, status) arrived in an
    earlier batch, or as an earlier copy in the same batch.  Earlier
    arrivals are known from streaming state, not by re-reading the output:
    the stream is unioned with its own ``dropDuplicates`` on that pair, so
    each batch also carries the first-ever arrival of every pair that is new
    in it, and the state holds one key per pair.  Copies are identical and
    the checks deterministic, so a pair that arrived earlier and passes was
    accepted then.
    """
    clean, quarantine = f"{out}/clean", f"{out}/quarantine"
    keys = ["transaction_id", "status"]
    firsts = orders.dropDuplicates(keys).withColumn("_first", F.lit(True))
    tagged = orders.withColumn("_first", F.lit(False)).unionByName(firsts)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(~F.col("_first")).drop("_first")
        new = batch.where(F.col("_first")).select(*keys).distinct().withColumn("_new", F.lit(True))
        reasons = (
            quality.validation_reasons(rows, users, products)
            .transform(quality.join_content, new, "left")
            .withColumn("seen", F.col("_new").isNull())
            .drop("_new")
            .cache()
        )
        quality.rejected_rows(reasons).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        quality.valid_rows(rows, reasons).write.mode("overwrite").parquet(f"{clean}/batch={batch_id}")
        reasons.unpersist()

    run_until_caught_up(tagged.writeStream.foreachBatch(process), checkpoint)


# --- sessions from the app's feed -----------------------------------------------


def session_feed_state(headers: DataFrame, page_views: DataFrame, cart_adds: DataFrame) -> DataFrame:
    """Everything seen so far of each session, whichever stream it came from.

    State holds a session's header, views and additions once each, so repeated rows
    change nothing, and a late one brings its whole session out again.
    """
    columns = {"header": ["user_id", "start_time", "duration_seconds", "paid"], "view": ["seq", "timestamp", "page_type", "product_id"], "addition": ["seq", "product_id", "quantity"]}
    kinds = zip(columns, (headers, page_views, cart_adds), strict=True)
    parts = [rows.select("session_id", F.struct(*columns[kind]).alias(kind)) for kind, rows in kinds]
    feed = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return feed.groupBy("session_id").agg(
        F.max("header").alias("header"), F.collect_set("view").alias("views"), F.collect_set("addition").alias("additions")
    )


def stream_session_build(
    headers: DataFrame, page_views: DataFrame, cart_adds: DataFrame, products: DataFrame, out: str, checkpoint: str
) -> None:
    """Write sessions and their orders while the feeds arrive, and amend them when more comes in.

    Each batch writes the sessions it changed, as they are then, to ``out/sessions/batch=<id>``
    and their orders to ``out/orders/batch=<id>``; :func:`latest_by_session` gives the current
    ones.  Events wait in state for their session's header, however late it is.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        known = batch.where("header IS NOT NULL").persist()
        part = lambda name: known.select("session_id", F.inline(name))
        built = commerce.build_sessions(known.select("session_id", "header.*"), part("views"), part("additions"), products)
        sessions = f"{out}/sessions/batch={batch_id}"
        built.write.mode("overwrite").parquet(sessions)
        orders = commerce.session_orders(batch.sparkSession.read.parquet(sessions))
        orders.write.mode("overwrite").parquet(f"{out}/orders/batch={batch_id}")
        known.unpersist()

    state = session_feed_state(headers, page_views, cart_adds)
    run_until_caught_up(state.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def latest_by_session(spark: SparkSession, folder: str) -> DataFrame:
    """Of what the batches wrote for each session, the newest."""
    rows = spark.read.parquet(folder)
    columns = [c for c in rows.columns if c != "batch"]
    return rows.groupBy("session_id").agg(F.max_by(F.struct(*columns), "batch").alias("r")).select("r.*")


# --- session store puts -------------------------------------------------------


def latest_puts_state(puts: DataFrame) -> DataFrame:
    """Per cell, the put with the highest version seen so far (ties: greater value)."""
    return puts.groupBy("row_key", "family", "qualifier").agg(
        F.max(F.struct("version", "value")).alias("w")
    ).select("row_key", "family", "qualifier", "w.value", "w.version")


def stream_session_store_puts(puts: DataFrame, deltas: str, checkpoint: str) -> None:
    """Write each batch's changed cells (highest version per cell) to ``deltas/batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{deltas}/batch={batch_id}")

    run_until_caught_up(latest_puts_state(puts).writeStream.outputMode("update").foreachBatch(write), checkpoint)


def store_with_deltas(spark: SparkSession, base_cells: DataFrame, deltas: str) -> DataFrame:
    """The store as of the written deltas: base cells merged with every delta by version."""
    if not path_exists(spark, deltas):
        return base_cells
    changed = spark.read.parquet(deltas).select("row_key", "family", "qualifier", "value", "version")
    return session_store.apply_puts(base_cells, changed)


def rows_with_deltas(spark: SparkSession, rows: DataFrame, deltas: str) -> DataFrame:
    """The same from whole store rows, which are split into cells only after their shuffle."""
    if not path_exists(spark, deltas):
        return session_store.session_cells(rows)
    return session_store.rows_with_puts(rows, spark.read.parquet(deltas)).select("row_key", F.inline("cells"))


def stream_into_store(puts: DataFrame, store: RangedTable, checkpoint: str) -> None:
    """Fold arriving puts into the stored session table, batch after batch.

    A batch that runs again after a failure changes no cell.
    """
    run_until_caught_up(
        puts.writeStream.foreachBatch(lambda batch, batch_id: session_store.fold_puts(store, batch, f"stream {batch_id}")), checkpoint
    )
