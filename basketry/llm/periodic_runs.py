"""Stretches of text that repeat themselves: maximal runs of words with a period.

A run is a stretch of words in which words one period apart are the same, and
which no neighbouring word extends.  Two places of a text form a maximal pair
if the same words follow both for as long as possible and different words
precede them.  Where a pair's distance is no more than its common length, the
stretch from the first place to the end of the second copy repeats with that
distance, and nothing extends it: such pairs are exactly the runs.

Pairs come from the tree of common-prefix intervals over the sorted suffixes of
a text, built from the leaves up.  Each interval keeps its places in text order
with the class of the word on their left.  Where two intervals meet, the places
of the smaller one look up their neighbours in the larger one; places between
the two of a run would give it a smaller period, so neighbours suffice.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.llm.hashing import WHITE, text_chunks, word_bounds
from basketry.llm.text import whole_text

RUN = T.StructType([T.StructField(name, T.LongType(), False) for name in ("start", "length", "period")])


def word_numbers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number for each word, the same for the same bytes, from 1."""
    letters = data[~WHITE[data]]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)]
    )
    return words.dictionary_encode().indices.to_numpy().astype(np.int64) + 1


def group_starts(new: np.ndarray) -> np.ndarray:
    """For each item of a sorted list, where its group starts; ``new`` marks the first of each group."""
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def suffix_order(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """All places in the order of the words from there on, and their ranks.

    ``words`` holds the word numbers of each text and a 0 after it, ``text`` the number
    of the text at each place; texts come one after the other.  The k-th ranks are
    equal for places of one text that share their next ``2**k`` words.  Each round
    looks at twice as many words and sorts only the places still tied.
    """
    keys = text * (int(words.max(initial=0)) + 1) + words
    order = np.argsort(keys, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = group_starts(np.diff(keys[order], prepend=-1) != 0)
    ranks = [rank]
    while True:
        same = np.diff(rank[order]) == 0
        tied = np.flatnonzero(np.append(same, False) | np.append(False, same))
        if not len(tied):
            return order, ranks
        places = order[tied]
        group, following = rank[places], rank[places + (1 << len(ranks) - 1)]
        within = np.lexsort((following, group))
        order[tied] = places = places[within]
        new = (np.diff(group[within], prepend=-1) != 0) | (np.diff(following[within], prepend=-1) != 0)
        rank = rank.copy()
        rank[places] = tied[group_starts(new)]
        ranks.append(rank)


def shared_words(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words are the same from the places ``a`` and ``b`` on."""
    length = np.zeros(len(a), np.int64)
    for k in reversed(range(len(ranks))):
        length += (ranks[k][a + length] == ranks[k][b + length]) * (1 << k)
    return length


def close_pairs(places: list[int], shared: list[int], left: np.ndarray) -> list[tuple[int, int, int]]:
    """``start, length, distance`` of maximal pairs no further apart than their common length.

    ``places`` are in suffix order; ``shared`` tells how many words each shares
    with the next, 0 where that is too few to matter.  ``left`` is the class of
    the word before each place.
    """
    found, intervals = [], []

    def joined(large: list[int], small: list[int], length: int) -> list[int]:
        if len(large) < len(small):
            large, small = small, large
        for place in small:
            at = bisect(large, place)
            for other in large[max(at - 1, 0) : at + 1]:
                distance = abs(place - other)
                if distance <= length and left[place] != left[other]:
                    found.append((min(place, other), length + distance, distance))
        for place in small:
            insort(large, place)
        return large

    for place, following in zip(places, shared, strict=True):
        mine = [place]
        while intervals and intervals[-1][0] >= following:
            length, others = intervals.pop()
            mine = joined(others, mine, length)
        if following:
            intervals.append((following, mine))
    return found


def maximal_runs(words: np.ndarray, text: np.ndarray, least: int) -> np.ndarray:
    """Place, length and period of every run of at least ``least`` words, by place and period."""
    order, ranks = suffix_order(words, text)
    # A run's two copies share at least half of its words.
    level = min(len(ranks) - 1, (least // 2).bit_length() - 1)
    near = np.flatnonzero(np.diff(ranks[level][order]) == 0)
    shared = np.zeros(len(order), np.int64)
    shared[near] = shared_words(ranks, order[near], order[near + 1])
    shared[shared < (least + 1) // 2] = 0
    kept = np.flatnonzero((shared > 0) | np.append(False, shared[:-1] > 0)[: len(shared)])
    left = np.append(0, words[:-1])[: len(words)].tolist()
    found = np.array(close_pairs(order[kept].tolist(), shared[kept].tolist(), left), np.int64).reshape(-1, 3)
    found = found[found[:, 1] >= least]
    # A pair several periods apart gives the same stretch as the pair one period apart.
    found = found[np.lexsort(found.T[[2, 1, 0]])]
    first = np.append(True, (np.diff(found[:, :2], axis=0) != 0).any(axis=1))[: len(found)]
    found = found[first]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def chunk_runs(data: np.ndarray, offsets: np.ndarray, least: int) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Number of words, runs and remaining text of each text of a chunk."""
    starts, ends, before = word_bounds(data, offsets)
    n, n_words = len(offsets) - 1, np.diff(before)
    doc = np.repeat(np.arange(n), n_words)
    place = np.arange(len(starts)) + doc  # a 0 follows each text
    words = np.zeros(len(starts) + n, np.int64)
    words[place] = word_numbers(data, starts, ends)
    found = maximal_runs(words, np.repeat(np.arange(n), n_words + 1), least)
    first_place = before[:-1] + np.arange(n)
    owner = np.searchsorted(first_place, found[:, 0], "right") - 1
    columns = [pa.array(found[:, 0] - first_place[owner]), pa.array(found[:, 1]), pa.array(found[:, 2])]
    run_offsets = pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32())
    runs = pa.ListArray.from_arrays(run_offsets, pa.StructArray.from_arrays(columns, ["start", "length", "period"]))

    repeated = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeated, found[:, 0] + found[:, 2], 1)
    np.add.at(repeated, found[:, 0] + found[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(repeated)[place] == 0)
    # Each kept word brings the white space after it, but for the last of its text.
    more = np.append(np.diff(doc[kept]) == 0, False)[: len(kept)]
    inside = np.zeros(len(data) + 1, np.int64)
    np.add.at(inside, starts[kept], 1)
    np.add.at(inside, ends[kept] + more, -1)
    chosen = np.cumsum(inside[:-1]) > 0
    letters = np.where(WHITE[data], np.uint8(32), data)[chosen]
    text_offsets = np.concatenate([[0], np.cumsum(chosen)])[offsets].astype(np.int64)
    collapsed = pa.LargeStringArray.from_buffers(n, pa.py_buffer(text_offsets), pa.py_buffer(letters))
    return n_words, runs, collapsed.cast(pa.string())


def without_runs(documents: DataFrame, least: int = 12) -> DataFrame:
    """Find and collapse the runs of each document: ``document, n_words, runs, collapsed``.

    ``runs`` lists every run of at least ``least`` words and two periods as ``start``
    (word number from 0), ``length`` and smallest ``period``, by start and period.
    ``collapsed`` is the text without the words that lie in a run after its first
    period, words joined by one space.  Null and empty texts have no words and no
    runs.  Every row, repeated or not, has its own result.  ``document`` holds all
    other columns, whatever their names.  An empty table gives no rows.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"])
    rows = documents.select(others.alias("document"), whole_text("text").alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column("text")):
                n_words, runs, collapsed = chunk_runs(data, offsets, least)
                document = batch.column("document").slice(first, len(n_words))
                yield pa.record_batch([document, pa.array(n_words), runs, collapsed], ["document", "n_words", "runs", "collapsed"])

    schema = T.StructType([rows.schema["document"], T.StructField("n_words", T.LongType())])
    schema.add("runs", T.ArrayType(RUN, False)).add("collapsed", T.StringType())
    return rows.mapInArrow(find, schema)


def run_digest(found: DataFrame) -> DataFrame:
    """The longest run of each document of :func:`without_runs`, and digests of all runs and of the remaining text.

    Of runs of one length the first counts, then the one with the smallest period.
    """
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    listed = F.concat(F.array_join(F.transform("runs", line), "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    rank = lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))
    best = F.array_max(F.transform("runs", rank))
    length, start, period = best["length"], -best["start"], -best["period"]
    return found.select(
        "document.doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
