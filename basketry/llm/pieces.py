"""Word-piece counts by a linear longest-match automaton.

Greedy word pieces take the longest vocabulary entry at each place.  The
automaton is a trie of the vocabulary.  Where a node has no arc for the next
byte, its failure link leads to the node for what remains after the pieces
that are then certain, and the number of those popped pieces is stored with
the node.  A word is thus read once, and no piece is ever built.  Each chunk's
different words are read side by side, one byte of each at a time.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketry.llm.hashing import text_chunks, word_bounds

ROOT, NONE = 0, -1
FEW_WORDS = 8


class PieceCounter:
    """Counts the greedy pieces of words; ``start`` comes before each word.

    A word that the vocabulary cannot cover counts as one unknown piece.
    """

    def __init__(self, vocabulary: Iterable[bytes], start: bytes = b"") -> None:
        self.start = start
        arcs: dict[tuple[int, int], int] = {}
        parents, ends = [(NONE, 0)], [False]
        for piece in vocabulary:
            node = ROOT
            for byte in piece:
                if (node, byte) not in arcs:
                    arcs[node, byte] = len(ends)
                    parents.append((node, byte))
                    ends.append(False)
                node = arcs[node, byte]
            ends[node] = node != ROOT
        depth = np.zeros(len(ends), np.int64)
        for node, (parent, _) in enumerate(parents[1:], 1):
            depth[node] = depth[parent] + 1
        link, popped = np.full(len(ends), NONE), np.zeros(len(ends), np.int64)
        for node in np.argsort(depth, kind="stable")[1:].tolist():
            if ends[node]:
                link[node], popped[node] = ROOT, 1
                continue
            parent, byte = parents[node]
            at, count = int(link[parent]), int(popped[parent])
            while at != NONE and (at, byte) not in arcs:
                at, count = int(link[at]), count + int(popped[at])
            if at != NONE:
                link[node], popped[node] = arcs[at, byte], count
        keys = np.array([node * 256 + byte for node, byte in arcs], np.int64)
        order = np.argsort(keys)
        self.keys, self.targets = keys[order], np.array(list(arcs.values()))[order]
        self.arcs = dict(zip(self.keys.tolist(), self.targets.tolist(), strict=True))
        self.link, self.popped = link, popped
        self.failures = link.tolist(), popped.tolist()

    def child(self, nodes: np.ndarray, bytes_: np.ndarray) -> np.ndarray:
        keys = nodes * 256 + bytes_
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.targets[at], NONE)

    def walk(self, node: int, word: bytes) -> tuple[int, int]:
        """Where a word leads from a node, and the pieces popped on the way."""
        arcs, (link, popped), pieces = self.arcs, self.failures, 0
        for byte in word:
            while (following := arcs.get(node * 256 + byte, NONE)) == NONE:
                pieces, node = pieces + popped[node], link[node]
                if node == NONE:
                    return NONE, pieces
            node = following
        return node, pieces

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of pieces of each word ``data[start:end]``."""
        pieces, nodes = np.zeros(len(starts), np.int64), np.full(len(starts), ROOT)
        if not len(self.keys):
            return np.ones(len(starts), np.int64)

        def step(lanes: np.ndarray, bytes_: np.ndarray) -> None:
            while len(lanes):
                found = self.child(nodes[lanes], bytes_)
                nodes[lanes[found != NONE]] = found[found != NONE]
                lanes, bytes_ = lanes[found == NONE], bytes_[found == NONE]
                pieces[lanes] += self.popped[nodes[lanes]]
                nodes[lanes] = self.link[nodes[lanes]]
                lanes, bytes_ = lanes[nodes[lanes] != NONE], bytes_[nodes[lanes] != NONE]

        for byte in self.start:
            step(np.flatnonzero(nodes != NONE), np.full(int((nodes != NONE).sum()), byte))
        order = np.argsort(starts - ends, kind="stable")  # longest first, so those still read come first
        lengths = (ends - starts)[order]
        for place in range(int(lengths.max(initial=0))):
            lanes = order[: np.searchsorted(-lengths, -place, "left")]
            lanes = lanes[nodes[lanes] != NONE]
            if len(lanes) <= FEW_WORDS:
                # Long words are rare; side by side each step would cost as much as for many.
                for lane in lanes.tolist():
                    nodes[lane], more = self.walk(int(nodes[lane]), data[starts[lane] + place : ends[lane]].tobytes())
                    pieces[lane] += more
                break
            step(lanes, data[starts[lanes] + place].astype(np.int64))
        while len(lanes := np.flatnonzero((nodes != NONE) & (nodes != ROOT))):
            pieces[lanes] += self.popped[nodes[lanes]]
            nodes[lanes] = self.link[nodes[lanes]]
        return np.where(nodes == NONE, 1, pieces)


def byte_vocabulary(path: str | None = None) -> list[bytes]:
    """The pieces of a byte-level tokenizer file, by default the one in ``TOKENIZER_DIR``.

    Such files write each byte as a printable character; a piece at a word's
    start begins with a space.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"] for t in definition["added_tokens"]}
    return [bytes(byte_of[c] for c in piece) for piece in definition["model"]["vocab"] if piece not in special]


@cache
def counter(vocabulary: tuple[bytes, ...], start: bytes) -> PieceCounter:
    """One automaton for each Python worker."""
    return PieceCounter(vocabulary, start)


def piece_counts(documents: DataFrame, vocabulary: list[bytes], start: bytes = b" ") -> DataFrame:
    """Words and word pieces of each document: ``doc_id, n_words, n_pieces``.

    Null and empty texts have none; every row, repeated or not, has its own
    result; an empty table gives no rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = counter(shared.value, start)
        for batch in batches:
            n_words, n_pieces = np.zeros((2, batch.num_rows), np.int64)
            for first, data, offsets in text_chunks(batch.column(1)):
                starts, ends, before = word_bounds(data, offsets)
                text = data.tobytes()
                words = [text[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                place = {w: i for i, w in enumerate(dict.fromkeys(words))}
                which = np.fromiter(map(place.__getitem__, words), np.int64, len(words))
                one = np.zeros(len(place), np.int64)
                one[which] = np.arange(len(words))
                pieces = np.concatenate([[0], np.cumsum(automaton.count(data, starts[one], ends[one])[which])])
                rows = slice(first, first + len(offsets) - 1)
                n_words[rows], n_pieces[rows] = np.diff(before), np.diff(pieces[before])
            yield pa.record_batch([batch.column(0), pa.array(n_words), pa.array(n_pieces)], ["doc_id", "n_words", "n_pieces"])

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, n_words long, n_pieces long")
