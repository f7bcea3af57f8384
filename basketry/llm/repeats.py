"""Removal of passages that occur more than once, by merging Burrows-Wheeler transforms.

A passage counts from ``SIZE`` bytes on, and every byte of it goes wherever it
stands.  Sorting all suffixes of a corpus would move it many times over, so the
work is cut down exactly:

* Of the ``GRAM``-byte strings in a window of ``SIZE`` bytes, the one with the
  least hash is the window's anchor.  Equal windows have equal anchors, so a
  window whose anchor occurs once in the corpus is unique.  Windows next to
  each other mostly share an anchor; together they form a context.
* An anchor whose contexts are all equal settles its windows by their number.
* The other contexts are dealt out by anchor.  Every source block's contexts
  form a shard with a suffix order and Burrows-Wheeler transform of its own.
  The transforms are merged by refining how the shards interleave, one letter
  at a time; suffixes are never sorted across shards.  What stays together
  after ``SIZE`` bytes is a repeated interval.

The letters of the transform are strings of ``LETTER`` bytes, ordered by hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.config import checkpoint_root
from basketry.llm.blocks import answers, in_blocks, key_totals, looked_up
from basketry.llm.hashing import BASE, mixed, powers, text_chunks
from basketry.llm.text import whole_text

SIZE, GRAM, LETTER = 200, 32, 100
CHUNK_BYTES = 1 << 17  # so that the arrays of a chunk stay in the processor's cache
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
CODES = np.random.default_rng(2).integers(1, 2**64, 256, dtype=np.uint64)


_powers: dict[np.uint64, np.ndarray] = {}


def known_powers(n: int, base: np.uint64) -> np.ndarray:
    """:func:`powers`, kept for the next chunk of about the same length."""
    if len(_powers.get(base, ())) < n:
        _powers[base] = powers(n, base)
    return _powers[base][:n]


class ByteHashes:
    """Hashes of any strings of a byte array, from sums over its prefixes."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(CODES[data] * known_powers(len(data), BASE), out=self.sums[1:])
        self.shift = known_powers(len(data) + 1, INVERSE)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.shift[starts] + (ends - starts).astype(np.uint64))

    def every(self, size: int) -> np.ndarray:
        """The hash of the ``size`` bytes from each place on, mixed less than by :meth:`of`."""
        n = max(len(self.sums) - size, 0)
        values = (self.sums[size:] - self.sums[:n]) * self.shift[:n]
        return (values ^ (values >> np.uint64(32))) * BASE


def contexts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: first and last start, anchor hash and context hash."""
    n_starts = np.maximum(np.diff(offsets) - SIZE + 1, 0)
    if not n_starts.sum():
        none = np.empty(0, np.int64)
        return none, none, none.astype(np.uint64), none.astype(np.uint64)
    starts = np.arange(n_starts.sum()) + np.repeat(offsets[:-1] - np.cumsum(n_starts) + n_starts, n_starts)
    hashes = ByteHashes(data)
    grams = hashes.every(GRAM)
    # The place in the low bits makes the first of equal strings the anchor.
    least = grams >> np.uint64(32) << np.uint64(32) | np.arange(len(grams), dtype=np.uint64)
    span, width = 1, SIZE - GRAM + 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = width - span
    least = np.minimum(least[: len(least) - rest], least[rest:])
    anchor = (least[starts] & np.uint64(2**32 - 1)).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(starts) != 1)]))
    first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
    return first, last, grams[anchor[new]], hashes.of(first, last + SIZE)


class Shard:
    """A Burrows-Wheeler transform: the letter before each suffix, 0 at a string's start, in suffix order.

    The strings are windows, given as rows of letters.  Suffixes are numbered
    window by window, the empty one last.
    """

    def __init__(self, windows: np.ndarray) -> None:
        count, depth = windows.shape
        letters = np.zeros((count, depth + 1), np.uint64)
        letters[:, 1:] = windows | np.uint64(1)
        letters = letters.ravel()
        ended = np.arange(count) * (depth + 1) + depth
        order = ended
        for _ in range(depth):
            order = order[letters[order] != 0]
            order = np.concatenate([ended, order[np.argsort(letters[order], kind="stable")] - 1])
        self.n_windows, self.order, self.before = count, order, letters[order]


def merged_intervals(shards: list[Shard], depth: int) -> np.ndarray:
    """For all suffixes, shard by shard in order, the interval of those that share ``depth`` letters.

    ``source`` tells the shard of each place in the merged order.  Sorting it
    by the letter before each suffix, in place order, gives the merged order by
    one more letter.  Intervals split where letters or former intervals
    differ.  A suffix that ends earlier has an interval to itself.
    """
    sizes, ended = [len(s.before) for s in shards], [s.n_windows for s in shards]
    letters = np.concatenate([s.before for s in shards])
    source = np.repeat(np.arange(len(shards), dtype=np.uint32), sizes)
    first = np.repeat(np.arange(len(shards), dtype=np.uint32), ended)
    interval = np.zeros(len(source), np.int64)
    for _ in range(depth):
        before = np.empty_like(letters)
        before[np.argsort(source, kind="stable")] = letters
        on = np.flatnonzero(before)
        on = on[np.argsort(before[on], kind="stable")]
        split = np.append(True, (np.diff(before[on]) != 0) | (np.diff(interval[on]) != 0))[: len(on)]
        source = np.concatenate([first, source[on]])
        interval = np.concatenate([np.arange(len(first)), len(first) + np.cumsum(split)])
    return interval[np.argsort(source, kind="stable")]


def runs_of(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each run of true flags."""
    edges = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1


SENT = "piece long, block long, data binary, lengths binary, uses binary, spans binary"


def without_repeats(documents: DataFrame) -> DataFrame:
    """Every document without the passages that also start anywhere else.

    Columns: ``document`` (all columns but the text, as a struct), ``kept``
    (the remaining bytes), ``n_bytes, n_removed, n_spans``.  A byte goes if any ``SIZE``-byte string over it occurs twice or
    more in the given texts, taken as UTF-8; strings never cross documents.
    Null texts are empty and texts under ``SIZE`` bytes stay whole.  A repeated
    row is a copy, so both lose what they share.  An empty table gives no rows.
    """
    checkpoint_root(documents.sparkSession)
    key = F.xxhash64("doc_id", whole_text("text")).alias("key")
    others = F.struct(*[documents[c] for c in documents.columns if c != "text"]).alias("document")
    blocks, n_blocks = in_blocks(documents, [others, "text", key])

    def keys_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        found = [contexts(data, offsets)[2:] for _, data, offsets in text_chunks(table["text"].combine_chunks(), CHUNK_BYTES)]
        return np.unique(np.concatenate([x for pair in found for x in pair] or [np.empty(0, np.uint64)]), return_counts=True)

    def send(table: pa.Table, totals: pa.Table) -> pa.Table:
        """Contexts to compare, dealt out by anchor, and the windows already known to repeat."""
        known, keys = answers(totals, n_blocks), table["key"].to_numpy()
        spans, strings, uses, sent_before = [], [], [], np.empty(0, np.uint64)
        for first_row, data, offsets in text_chunks(table["text"].combine_chunks(), CHUNK_BYTES):
            first, last, anchor, context = contexts(data, offsets)
            of_anchor, of_context = looked_up(anchor, *known), looked_up(context, *known)
            row = np.searchsorted(offsets, first, "right") - 1
            place = first - offsets[row]
            use = np.stack([keys[first_row + row], place, place + last - first], axis=1)
            spans.append(use[(of_context > 1)])
            # A context met before is settled already; one of its kind is enough for others to match.
            open_ = np.flatnonzero(of_context < of_anchor)
            open_ = open_[np.unique(context[open_], return_index=True)[1]]
            open_ = open_[~np.isin(context[open_], sent_before)]
            sent_before = np.concatenate([sent_before, context[open_]])
            text = data.tobytes()
            strings += [text[a : b + SIZE] for a, b in zip(first[open_].tolist(), last[open_].tolist(), strict=True)]
            uses.append(np.column_stack([anchor[open_].view(np.int64), use[open_]]))
        block = table["block"][0].as_py()
        rows = [(block, block, b"", b"", b"", np.concatenate(spans).astype(np.int64).tobytes())]
        uses = np.concatenate([*uses, np.empty((0, 4), np.int64)]).astype(np.int64)
        piece = (uses[:, 0].view(np.uint64) % np.uint64(n_blocks)).astype(np.int64)
        order = np.argsort(piece, kind="stable")
        for at in np.split(order, np.flatnonzero(np.diff(piece[order])) + 1) if len(order) else []:
            chosen = [strings[i] for i in at]
            lengths = np.array([len(s) for s in chosen], np.int64)
            rows.append((int(piece[at[0]]), block, b"".join(chosen), lengths.tobytes(), uses[at, 1:].tobytes(), b""))
        return pa.Table.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["piece", "block", "data", "lengths", "uses", "spans"])

    def compare(table: pa.Table) -> pa.Table:
        """Repeated windows of each block's contexts, from the merged transforms."""
        rows = table.to_pylist()
        out = [(r["block"], r["spans"]) for r in rows if r["spans"]]
        open_ = [r for r in rows if r["data"]]
        shards, used = [], []
        for r in open_:
            use, lengths = np.frombuffer(r["uses"], np.int64).reshape(-1, 3), np.frombuffer(r["lengths"], np.int64)
            n = use[:, 2] - use[:, 1] + 1
            within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            at = np.repeat(np.cumsum(lengths) - lengths, n) + within
            letters = ByteHashes(np.frombuffer(r["data"], np.uint8)).every(LETTER)
            shards.append(Shard(letters[at[:, None] + np.arange(0, SIZE, LETTER)]))
            used.append((np.repeat(use[:, 0], n), np.repeat(use[:, 1], n) + within))
        if shards:
            interval = merged_intervals(shards, SIZE // LETTER)
            many = np.bincount(interval)[interval] > 1
            ends = np.cumsum([len(s.order) for s in shards])[:-1]
            for r, s, (key, place), flags in zip(open_, shards, used, np.split(many, ends), strict=True):
                by_suffix = np.zeros(len(s.order), bool)
                by_suffix[s.order] = flags
                again = by_suffix[:: SIZE // LETTER + 1]  # whole windows
                key, place = key[again], place[again]
                first = np.flatnonzero(np.append(True, (np.diff(key) != 0) | (np.diff(place) != 1))[: len(key)])
                last = np.append(first[1:], len(key))[: len(first)] - 1
                out.append((r["block"], np.column_stack([key[first], place[first], place[last]]).astype(np.int64).tobytes()))
        return pa.table({"block": pa.array([b for b, _ in out], pa.int64()), "spans": pa.array([s for _, s in out], pa.binary())})

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        spans = np.frombuffer(b"".join(found["spans"].to_pylist()), np.int64).reshape(-1, 3)
        spans = spans[np.argsort(spans[:, 0], kind="stable")]
        keys = table["key"].to_numpy()
        low, high = np.searchsorted(spans[:, 0], keys, "left"), np.searchsorted(spans[:, 0], keys, "right")
        kept, counts = [], []
        for text, a, b in zip(table["text"].to_pylist(), low.tolist(), high.tolist(), strict=True):
            data = np.frombuffer((text or "").encode(), np.uint8)
            edges = np.zeros(len(data) + 1, np.int64)
            np.add.at(edges, spans[a:b, 1], 1)
            np.add.at(edges, spans[a:b, 2] + SIZE, -1)
            gone = np.cumsum(edges[:-1]) > 0
            kept.append(data[~gone].tobytes())
            counts.append((len(data), int(gone.sum()), len(runs_of(gone)[0])))
        columns = [pa.array(c, pa.int64()) for c in np.array(counts, np.int64).reshape(-1, 3).T]
        return pa.table([table["document"], pa.array(kept, pa.binary()), *columns], ["document", "kept", "n_bytes", "n_removed", "n_spans"])

    by_block = blocks.groupBy("block")
    sent = by_block.cogroup(key_totals(blocks, n_blocks, keys_of).groupBy("block")).applyInArrow(send, SENT)
    found = sent.groupBy("piece").applyInArrow(compare, "block long, spans binary")
    return by_block.cogroup(found.groupBy("block")).applyInArrow(
        cut, f"document {blocks.schema['document'].dataType.simpleString()}, kept binary, n_bytes long, n_removed long, n_spans long"
    )
