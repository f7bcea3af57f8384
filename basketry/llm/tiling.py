"""Benchmark passages in documents, found by greedy string tiling.

Runs of five words that a document shares with a benchmark item are the seeds.
Neighbouring seeds join into matches, and the longest match that touches no
marked word is marked, again and again, as in Karp-Rabin greedy string tiling.
The share of an item's words that end up marked tells a leak even where its
passages were reordered.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.hashing import run_hashes, text_chunks, word_hashes
from basketry.llm.text import whole_text

LEAKS = "doc_id long, item_id long, item_words long, covered_words long, n_tiles long"
BLOCK_BYTES = 16 << 20


def tiles(places: np.ndarray, item_places: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """Greedy tiles ``text place, item place, words`` from seeds of ``size`` words at these places."""
    order = np.lexsort((places, places - item_places))
    places, item_places = places[order], item_places[order]
    breaks = np.flatnonzero((np.diff(places) != 1) | (np.diff(item_places) != 1)) + 1
    firsts = np.concatenate([[0], breaks])
    lengths = np.diff(np.append(firsts, len(places))) + size - 1
    matches = [(-int(n), int(p), int(q)) for n, p, q in zip(lengths, places[firsts], item_places[firsts], strict=True)]
    heapq.heapify(matches)
    marked: tuple[set[int], set[int]] = (set(), set())
    found = []
    while matches:
        n, p, q = heapq.heappop(matches)
        free = [p + k not in marked[0] and q + k not in marked[1] for k in range(-n)]
        if all(free):
            found.append((p, q, -n))
            marked[0].update(range(p, p - n))
            marked[1].update(range(q, q - n))
            continue
        start = None
        for k, is_free in enumerate([*free, False]):
            if is_free and start is None:
                start = k
            elif not is_free and start is not None:
                if k - start >= size:
                    heapq.heappush(matches, (start - k, p + start, q + start))
                start = None
    return found


class ItemIndex:
    """The seeds of ``size`` words of a block of benchmark items, sorted by hash."""

    def __init__(self, item_ids: list[int | None], texts: list[str | None], size: int) -> None:
        self.item_ids, self.size = item_ids, size
        seeds, items, places, self.words = [], [], [], np.zeros(len(texts), np.int64)
        for first, data, offsets in text_chunks(pa.array(texts, pa.string())):
            hashes, before = word_hashes(data, offsets)
            found, runs_before = run_hashes(hashes, before, size)
            item = np.repeat(np.arange(len(offsets) - 1), np.diff(runs_before))
            self.words[first : first + len(offsets) - 1] = np.diff(before)
            seeds.append(found)
            items.append(item + first)
            places.append(np.arange(len(found)) - runs_before[item])
        seeds, items, places = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (seeds, items, places))
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.items, self.places = seeds[order], items[order], places[order]

    def leaks(self, hashes: np.ndarray, threshold: float) -> Iterator[tuple[int | None, int, int, int]]:
        """The items that a text with these seeds covers to the threshold."""
        low, high = np.searchsorted(self.seeds, hashes, "left"), np.searchsorted(self.seeds, hashes, "right")
        hits = np.flatnonzero(high > low)
        if not len(hits):
            return
        counts = (high - low)[hits]
        entry = np.arange(counts.sum()) + np.repeat(low[hits] - np.cumsum(counts) + counts, counts)
        place, item, item_place = np.repeat(hits, counts), self.items[entry], self.places[entry]
        # Many items may share an opening; only those whose seeds could cover enough are tiled.
        seeds = np.unique(item * (int(self.words.max()) + 1) + item_place) // (int(self.words.max()) + 1)
        possible = np.bincount(seeds, minlength=len(self.words)) * self.size >= threshold * self.words
        chosen = np.flatnonzero(possible[item])
        chosen = chosen[np.argsort(item[chosen], kind="stable")]
        place, item, item_place = place[chosen], item[chosen], item_place[chosen]
        for mine in np.split(np.arange(len(item)), np.flatnonzero(np.diff(item)) + 1):
            if not len(mine):
                continue
            i = int(item[mine[0]])
            found = tiles(place[mine], item_place[mine], self.size)
            covered = sum(n for _, _, n in found)
            if covered >= threshold * self.words[i]:
                yield self.item_ids[i], int(self.words[i]), covered, len(found)


def item_indexes(item_ids: list[int | None], texts: list[str | None], size: int) -> list[ItemIndex]:
    """An index of the items with ``size`` words or more, and one for each smaller number of words.

    An item of fewer words is a seed of its own.
    """
    words = np.zeros(len(texts), np.int64)
    for first, data, offsets in text_chunks(pa.array(texts, pa.string())):
        words[first : first + len(offsets) - 1] = np.diff(word_hashes(data, offsets)[1])
    groups = {n: np.flatnonzero(np.minimum(words, size) == n).tolist() for n in range(1, size + 1)}
    return [ItemIndex([item_ids[i] for i in rows], [texts[i] for i in rows], n) for n, rows in groups.items() if rows]


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.5, size: int = 5) -> DataFrame:
    """Documents that hold at least ``threshold`` of a benchmark item's words.

    One row for each pair: ``doc_id, item_id, item_words, covered_words,
    n_tiles``.  Only runs of ``size`` words or more count, in any order; case
    does not matter.  An item of fewer words is found where all of them follow each
    other.  Null and empty texts match nothing, repeated rows are
    all reported, and an empty table on either side gives no rows.  The
    benchmark is taken in blocks of bounded size, each against all documents.
    """
    spark = documents.sparkSession
    items = benchmark.select("item_id", "text")
    n_bytes = items.agg(F.sum(F.octet_length(whole_text("text")) + 16)).first()[0] or 0
    n_blocks = n_bytes // BLOCK_BYTES + 1
    block_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))

    def against(block: int) -> DataFrame:
        rows = items.filter(block_of == block).collect()
        shared = spark.sparkContext.broadcast(([r["item_id"] for r in rows], [r["text"] for r in rows]))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            indexes = item_indexes(*shared.value, size)
            for batch in batches:
                found = []
                for first, data, offsets in text_chunks(batch.column(1)):
                    words = word_hashes(data, offsets)
                    for index in indexes:
                        seeds, before = run_hashes(*words, index.size)
                        shared_seed = np.isin(seeds, index.seeds)
                        hits = np.concatenate([[0], np.cumsum(shared_seed)])
                        for i in np.flatnonzero(np.diff(hits[before])).tolist():
                            doc_id = batch.column(0)[first + i].as_py()
                            found += [(doc_id, *x) for x in index.leaks(seeds[before[i] : before[i + 1]], threshold)]
                columns = list(zip(*found, strict=True)) or [[]] * 5
                names = ["doc_id", "item_id", "item_words", "covered_words", "n_tiles"]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names)

        return documents.select("doc_id", "text").mapInArrow(search, LEAKS)

    return reduce(DataFrame.unionByName, map(against, range(n_blocks)))
