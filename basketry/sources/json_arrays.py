"""Files that each hold one JSON array of objects, read by many tasks.

Spark reads such a file whole in one task.  Here its text source deals out byte
ranges instead, cut after closing braces.  Whether a range begins inside a text
or an object depends on all the ranges before it, so a first pass sums up each
range: how many quotes it holds, and how its brackets change the depth if it
begins outside or inside a text.  Running totals over these few rows give every
range its true beginning.  A second pass cuts the objects out, and those that
lie across ranges are joined from their pieces.

A file that does not hold exactly one whole array is damaged and raises an error.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

QUOTE, BACKSLASH, OPENING, CLOSING = b'"\\{}'
BETWEEN = b" \t\r\n,[]"  # what may stand outside the objects


class DamagedFile(ValueError):
    """A file that is no JSON array of objects, or breaks off."""


def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], Iterator[np.ndarray]]]:
    """The bytes of each file range, in order, with the file and where the range begins.

    Each row is the text before a closing brace.  The last row of a file has none
    after it, so a whole file seems to close one more brace than it should.
    """

    def parts() -> Iterator[tuple[tuple[str, int], np.ndarray]]:
        for batch in filter(len, batches):
            files, blocks = batch.column(0).dictionary_encode(), batch.column(1).to_numpy()
            codes = files.indices.to_numpy()
            first = [0, *(np.flatnonzero((codes[1:] != codes[:-1]) | (blocks[1:] != blocks[:-1])) + 1).tolist()]
            rows = pa.ListArray.from_arrays(pa.array([*first, len(batch)], pa.int32()), batch.column(2))
            for i, text in zip(first, pc.binary_join(rows, "}"), strict=True):
                yield (files[i].as_py(), int(blocks[i])), np.frombuffer(text.as_buffer().to_pybytes() + b"}", np.uint8)

    for key, found in groupby(parts(), lambda part: part[0]):
        yield key, (data for _, data in found)


def escaped(data: np.ndarray, quotes: np.ndarray) -> np.ndarray:
    """Which of the quotes at the given places follow an odd number of backslashes."""
    slashes = np.flatnonzero(data == BACKSLASH)
    if not len(slashes):
        return np.zeros(len(quotes), bool)
    first = np.maximum.accumulate(np.where(np.diff(slashes, prepend=-2) > 1, slashes, 0))
    last = np.searchsorted(slashes, quotes) - 1
    return (last >= 0) & (slashes[last] == quotes - 1) & ((quotes - first[last]) % 2 == 1)


def brackets(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Places of all brackets, their change of depth and the text quotes before each; and the number of text quotes."""
    folded = data | 32  # square brackets become curly ones
    at = np.flatnonzero((data == QUOTE) | (folded == OPENING) | (folded == CLOSING))
    quotes = data[at] == QUOTE
    found = at[~quotes]
    marks = quotes.copy()
    marks[quotes] = ~escaped(data, at[quotes])
    before = np.cumsum(marks)
    return found, np.where(folded[found] == OPENING, 1, -1), before[~quotes], int(before[-1])


def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each range its number of text quotes and its depth change from either beginning."""
    for (file, block), parts in ranges(batches):
        quotes, outside, inside = 0, 0, 0
        for data in parts:
            _, change, before, n = brackets(data)
            quoted = (before + quotes) % 2 == 1
            outside += int(change[~quoted].sum())
            inside += int(change[quoted].sum())
            quotes += n
        yield pa.RecordBatch.from_pylist([{"file": file, "block": block, "quotes": quotes, "outside": outside, "inside": inside}])


def beginnings(fragments: DataFrame) -> dict[tuple[str, int], tuple[int, int]]:
    """Whether each range begins inside a text, and at which depth.

    One small row for each range of about 128 MB comes to the driver.
    """
    rows = fragments.mapInArrow(summaries, "file string, block long, quotes long, outside long, inside long").collect()
    states = {}
    for file, found in groupby(sorted(rows), lambda r: r["file"]):
        quoted, depth = 0, 0
        for r in found:
            states[file, r["block"]] = quoted, depth
            depth += r["inside"] if quoted else r["outside"]
            quoted = (quoted + r["quotes"]) % 2
        if (quoted, depth) != (0, -1):
            raise DamagedFile(f"{file} does not hold one whole JSON array")
    return states


def cut(parts: Iterator[np.ndarray], quoted: int, depth: int) -> Iterator[tuple[int | None, bytes]]:
    """The objects of a range that begins in the given state, as ``piece, text``.

    ``piece`` is null for a whole object, 0 for what ends or continues an object of
    an earlier range, and 1 for the beginning of one that goes on in the next.
    """
    piece, waiting = (0 if depth > 1 else None), []
    for data in parts:
        at, change, before, n = brackets(data)
        outside = (before + quoted) % 2 == 0
        at, change = at[outside], change[outside]
        depths = np.cumsum(change) + depth
        begins = at[(change == 1) & (depths == 2)].tolist()
        ends = (at[(change == -1) & (depths == 1)] + 1).tolist()
        if depth > 1:
            begins.insert(0, 0)
        quoted, depth = (quoted + n) % 2, int(depths[-1]) if len(depths) else depth
        text = data.tobytes()
        outer = b"".join(text[end:begin] for end, begin in zip([0, *ends], [*begins, len(text)], strict=False))
        if (outer[:-1] if depth < 0 else outer).translate(None, BETWEEN):
            raise DamagedFile("a JSON array holds something other than objects")
        for begin, end in zip(begins, [*ends, None], strict=False):
            waiting.append(text[begin:end])
            if end is not None:
                yield piece, b"".join(waiting)
                piece, waiting = None, []
    if waiting:
        yield (1 if piece is None else 0), b"".join(waiting)


def read_json_arrays(spark: SparkSession, paths: str | list[str], schema: StructType) -> DataFrame:
    """One row for each object in the arrays, with the declared schema.

    Raises :class:`DamagedFile` at once for a file that breaks off or is empty.  An
    object that does not fit the schema fails the job that reads it.
    """
    paths = [paths] if isinstance(paths, str) else paths
    source = spark.read.option("lineSep", "}").text(paths)
    fragments = source.select("_metadata.file_path", "_metadata.file_block_start", "value")
    found = beginnings(fragments)
    one_form = lambda name: re.sub(":/+", ":/", name, count=1)
    if empty := set(map(one_form, source.inputFiles())) - {one_form(file) for file, _ in found}:
        raise DamagedFile(f"{min(empty)} is empty")
    states = spark.sparkContext.broadcast(found)

    def objects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, parts in ranges(batches):
            texts = (text for piece, text in cut(parts, *states.value[key]) if piece is None)
            while chunk := list(islice(texts, 2000)):
                yield pa.record_batch([pa.array(chunk, pa.binary()).cast(pa.string())], ["text"])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, parts in ranges(batches):
            for piece, text in cut(parts, *states.value[key]):
                if piece is not None:
                    yield pa.RecordBatch.from_pylist([{"file": key[0], "block": key[1], "piece": piece, "text": text.decode()}])

    # At most two pieces for each range.  A piece 1 begins an object, and pieces 0 go on with it.
    in_file = Window.partitionBy("file").orderBy("block", "piece")
    joined = (
        fragments.mapInArrow(pieces, "file string, block long, piece long, text string")
        .withColumn("object", F.sum("piece").over(in_file))
        .groupBy("file", "object")
        .agg(F.array_sort(F.collect_list(F.struct("block", "piece", "text"))).alias("pieces"))
        .select(F.array_join("pieces.text", "").alias("text"))
    )
    texts = fragments.mapInArrow(objects, "text string").unionByName(joined)
    return texts.select(F.from_json("text", schema, {"mode": "FAILFAST"}).alias("r")).select("r.*")
