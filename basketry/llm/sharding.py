"""Shards cut from a Hilbert curve through several metadata dimensions.

Language, source and text size are quantised to a cell of a grid.  Sorting by
the cell's place on a Hilbert curve keeps cells that are near in all
dimensions near in the order, so each run cut from it covers a small box of
the grid and readers can skip the files whose box a filter misses.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.config import checkpoint_root, fresh_path
from basketry.llm.text import let, whole_text

BITS = 5


def hilbert_index(axes: list[Column], bits: int) -> Column:
    """The place on the Hilbert curve of a cell given by ``bits``-bit axes.

    Undoes the curve's rotations from the highest bit down, then reads the
    Gray code of the interleaved bits.
    """
    steps = F.array(*[F.struct(F.lit(1 << b).cast("long").alias("q"), F.lit(i).alias("i")) for b in range(bits - 1, 0, -1) for i in range(len(axes))])

    def turned(x: Column, step: Column) -> Column:
        q, i = step["q"], step["i"]
        low, axis = q - 1, F.get(x, i)
        is_set = axis.bitwiseAND(q) != 0
        swap = x[0].bitwiseXOR(axis).bitwiseAND(low)
        first = x[0].bitwiseXOR(F.when(is_set, low).otherwise(swap))
        return F.transform(
            x, lambda v, j: F.when(j == 0, first).when((j == i) & ~is_set, v.bitwiseXOR(swap)).otherwise(v)
        )

    def interleaved(x: Column) -> Column:
        xor = lambda values: reduce(lambda a, b: a.bitwiseXOR(b), values)
        gray = [xor([x[j] for j in range(i + 1)]) for i in range(len(axes))]
        flips = xor([F.shiftright(gray[-1], s) for s in range(1, bits)]) if bits > 1 else F.lit(0)
        places = [
            F.shiftleft(F.shiftright(g.bitwiseXOR(flips), b).bitwiseAND(F.lit(1)), b * len(axes) + len(axes) - 1 - i)
            for i, g in enumerate(gray)
            for b in range(bits)
        ]
        return reduce(lambda a, b: a + b, places)

    start = F.array(*[a.cast("long") for a in axes])
    return let(F.aggregate(steps, start, turned) if bits > 1 else start, interleaved)


def name_bounds(documents: DataFrame, column: str, cells: int) -> list[str]:
    """Names at which a new cell begins, at most ``cells - 1``; they part the different names about evenly."""
    names = documents.select(F.col(column).alias("name")).filter("name is not null").distinct()
    parts = names.repartitionByRange(cells, "name").groupBy(F.spark_partition_id()).agg(F.min("name").alias("first"))
    firsts = sorted((r["first"] for r in parts.select("first").collect()), key=str.encode)
    return [firsts[i] for i in sorted({c * len(firsts) // cells for c in range(1, cells)} - {0})]


def document_cell(documents: DataFrame, bits: int = BITS) -> Column:
    """Curve index of a document by language, source and text size.

    Names keep their order in the cells, spread over the whole axis, so that
    the runs cut from the curve hold few neighbouring names each.  Sizes fall
    into cells by half powers of two.  A null name lies with the first ones.
    """
    size = F.octet_length(whole_text(documents["text"])) + 1
    cells = 1 << bits

    def by_name(column: str) -> Column:
        bounds = name_bounds(documents, column, cells)
        at = reduce(lambda n, b: n + (documents[column] >= b).cast("int"), bounds, F.lit(0))
        return F.coalesce(F.floor(at * F.lit(cells) / (len(bounds) + 1)), F.lit(0))

    return hilbert_index([by_name("lang"), by_name("source"), F.least(F.floor(2 * F.log2(size)), F.lit(cells - 1))], bits)


def hilbert_shards(documents: DataFrame, shards: int = 8, path: str | None = None) -> DataFrame:
    """Write whole documents as shards along the curve: ``document, size, cell, shard, slot``.

    ``document`` has all columns as a struct.  Each shard is a folder
    ``shard=N`` of Parquet files below ``path``, by default a new folder, which
    form one sorted run in the order of their names.  Their footers hold the
    ranges of all columns, by which readers skip files.

    Row counts of the shards differ by one at most.  ``size`` is the text's
    UTF-8 bytes plus 1 and ``slot`` the place in the shard, from 0.  Equal
    cells are ordered by the text's checksum, then by id; repeated rows keep
    places of their own.  A null text is empty; an empty table gives no rows.
    The cuts come from narrow columns alone, so the texts are shuffled once.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    path = path or fresh_path(spark, "document-shards")
    text = whole_text(documents["text"])
    order = ["cell", "print", "id"]
    keys = [document_cell(documents).alias("cell"), F.crc32(text.cast("binary")).alias("print"), documents["doc_id"].alias("id")]

    def in_order(rows: DataFrame) -> DataFrame:
        """Sorted parts, with each row's number among those of its key and its place."""
        copy = F.row_number().over(Window.partitionBy(*order).orderBy(*order))
        parts = rows.repartitionByRange(*order).sortWithinPartitions(*order)
        return parts.withColumn("copy", copy).withColumn("place", F.monotonically_increasing_id())

    # The range boundaries come from a sample, so the parts are fixed by a
    # checkpoint before their rows are counted.
    narrow = in_order(documents.select(*keys)).checkpoint()
    part = F.shiftright("place", 33)
    counts = narrow.groupBy(part.alias("part")).count()
    # One row for each part, however many documents there are.
    before = counts.select(
        "part",
        (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before"),
        F.sum("count").over(Window.partitionBy()).alias("total"),
    )
    row = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    placed = narrow.withColumn("part", part).join(F.broadcast(before), "part").withColumn("row", row)
    shard_of = lambda row: F.expr(f"cast(({row}) * {shards} div total as int)")
    firsts = placed.withColumn("shard", shard_of("row")).filter((F.col("row") == 0) | (F.col("shard") != shard_of("row - 1")))
    key = [*order, "copy"]
    shard = F.lit(0)
    for first in sorted(firsts.select("shard", *key).collect(), key=lambda r: r["shard"]):
        start = F.struct(*[F.lit(first[c]).cast(narrow.schema[c].dataType).alias(c) for c in key])
        shard = F.when(F.struct(*key) >= start, F.lit(first["shard"])).otherwise(shard) if first["shard"] else shard
    size = (F.octet_length(text) + 1).cast("long").alias("size")
    whole = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("document"), size, *keys)
    sorted_run = in_order(whole).withColumn("shard", shard).sortWithinPartitions("shard", "place")
    sorted_run = sorted_run.select("document", "size", "cell", "place", "shard")
    sorted_run.write.partitionBy("shard").parquet(path)

    written = spark.read.schema(sorted_run.schema).parquet(path).withColumn("part", part)
    files = written.groupBy("shard", "part").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    earlier = F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")
    starts = files.select("shard", "part", (earlier - F.col("first")).alias("start"))
    return written.join(F.broadcast(starts), ["shard", "part"]).select(
        "document", "size", "cell", "shard", (F.col("start") + F.col("place")).alias("slot")
    )
