"""Documents in blocks of bounded size, and corpus-wide counts of hashed keys.

Counting every word run of a corpus as one row each would cost far more than
the texts.  Here each block sends its different keys with their counts as
packed arrays, one for each slice of the key space.  A task per slice adds
them up and answers every block with the totals of just its own keys.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.config import checkpoint_root
from basketry.llm.text import whole_text

BLOCK_BYTES = 12 << 20
KeysOf = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


def in_blocks(documents: DataFrame, columns: list[str]) -> tuple[DataFrame, int]:
    """The columns with a ``block`` number, and how many blocks there are.

    Blocks hold about :data:`BLOCK_BYTES` of text.  The number follows from a
    row's id and text, so a task that runs again finds the same rows.
    """
    text = whole_text("text")
    n_bytes = documents.agg(F.sum(F.octet_length(text) + 8)).first()[0] or 0
    n_blocks = n_bytes // BLOCK_BYTES + 1
    return documents.select(F.pmod(F.xxhash64("doc_id", text), F.lit(n_blocks)).alias("block"), *columns), n_blocks


def key_totals(blocks: DataFrame, n_blocks: int, keys_of: KeysOf, least: int = 2, width: type = np.uint64) -> DataFrame:
    """Corpus totals for each block's keys: ``block, piece, keys, totals, n_keys, n_counted``.

    ``keys_of`` gives the different keys of a block as unsigned 64-bit hashes,
    with their counts.  Only totals of at least ``least`` are answered.
    :func:`answers` reads them.  ``n_keys`` and ``n_counted``
    add up to the different keys with such totals and to the totals themselves,
    each key taken once.  With ``width``
    ``np.uint32`` keys are told apart by 32 bits within their slice, which
    halves what is sent and lets a few in a million share a total.
    """

    def send(table: pa.Table) -> pa.Table:
        keys, counts = keys_of(table)
        piece = keys % np.uint64(n_blocks)
        order = np.argsort(piece, kind="stable")
        ends = np.searchsorted(piece[order], np.arange(n_blocks + 1, dtype=np.uint64))
        filled = np.flatnonzero(np.diff(ends))
        part = lambda values: [values[order[ends[i] : ends[i + 1]]].tobytes() for i in filled]
        block = table["block"][0].as_py()
        return pa.table(
            {
                "piece": pa.array(filled, pa.int64()),
                "block": pa.array([block] * len(filled), pa.int64()),
                "keys": pa.array(part((keys // np.uint64(n_blocks)).astype(width)), pa.binary()),
                "counts": pa.array(part(counts.astype(np.uint64)), pa.binary()),
            }
        )

    def add(table: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(table["keys"].to_pylist()), width)
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint64)
        source = np.repeat(np.arange(len(table)), [len(k) // np.dtype(width).itemsize for k in table["keys"].to_pylist()])
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)[: len(keys)])
        sums = np.add.reduceat(counts[order], first)
        totals = np.empty(len(keys), np.uint64)
        totals[order] = np.repeat(sums, np.diff(np.append(first, len(keys))))
        keep = totals >= least
        keys, totals, ends = keys[keep], totals[keep], np.searchsorted(source[keep], np.arange(len(table) + 1))
        part = lambda values: [values[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
        once = lambda value: pa.array([int(value)] + [0] * (len(table) - 1), pa.int64())
        return pa.table(
            {
                "block": table["block"],
                "piece": table["piece"],
                "keys": pa.array(part(keys), pa.binary()),
                "totals": pa.array(part(totals), pa.binary()),
                "n_keys": once((sums >= least).sum()),
                "n_counted": once(sums[sums >= least].sum()),
            }
        )

    sent = blocks.groupBy("block").applyInArrow(send, "piece long, block long, keys binary, counts binary")
    return sent.groupBy("piece").applyInArrow(add, "block long, piece long, keys binary, totals binary, n_keys long, n_counted long")


def answers(table: pa.Table, n_blocks: int, width: type = np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """A block's keys, sorted, and their totals."""
    parts = table["keys"].to_pylist()
    piece = np.repeat(table["piece"].to_numpy(), [len(p) // np.dtype(width).itemsize for p in parts]).astype(np.uint64)
    keys = np.frombuffer(b"".join(parts), width).astype(np.uint64) * np.uint64(n_blocks) + piece
    order = np.argsort(keys)
    return keys[order], np.frombuffer(b"".join(table["totals"].to_pylist()), np.uint64)[order]


def sliced(keys: np.ndarray, n_blocks: int, width: type) -> np.ndarray:
    """Keys as :func:`key_totals` answers them, for keys sent in fewer bits."""
    n = np.uint64(n_blocks)
    return (keys // n).astype(width).astype(np.uint64) * n + keys % n


def looked_up(keys: np.ndarray, known: np.ndarray, values: np.ndarray, missing: int = 0) -> np.ndarray:
    """The value of each key among the sorted ``known`` ones."""
    if not len(known):
        return np.full(len(keys), missing, values.dtype)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, values[at], missing)


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of the links ``a, b`` reaches: ``node, component``.

    Every round links each node's neighbours to the smallest of them, first
    among the larger ones, then among the smaller ones, until nothing moves.
    Neighbourhoods are only ever reduced to their minimum, so none is gathered.
    """
    checkpoint_root(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct().checkpoint()
    previous = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = small.filter("a != b").distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == previous:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        previous = state
