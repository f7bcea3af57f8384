"""An exact Jaccard join of documents on their word shingles.

Jaccard distance is a metric, so documents can be joined by region.  Documents
without a common rare shingle are further apart than the join radius; shared
rare shingles therefore part the corpus into neighbourhoods first.  Within a
neighbourhood some documents serve as pivots, every document belongs to the
region of its nearest pivot, and by the triangle inequality it can have a
partner in another region only if that pivot is at most two radii further
away.  Those boundary documents are replicated, and regions are split again
until they are small.  Every link between different shingle sets is found or
implied by others; documents of equal sets are joined beforehand.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.config import checkpoint_root
from basketry.llm.blocks import answers, components, in_blocks, key_totals, looked_up, sliced
from basketry.llm.hashing import mixed, run_hashes, text_chunks, word_hashes

KEY_BITS = np.uint32
SMALL_REGION = 64
GROUP_MEMBERS = 2048


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of each text, sorted, and the number before each text."""
    sets, counts = [], [np.zeros(1, np.int64)]
    for _, data, offsets in text_chunks(texts):
        runs, before = run_hashes(*word_hashes(data, offsets), size)
        doc = np.repeat(np.arange(len(before) - 1), np.diff(before))
        order = np.lexsort((runs, doc))
        runs, doc = runs[order], doc[order]
        new = np.append(True, (np.diff(runs) != 0) | (np.diff(doc) != 0))[: len(runs)]
        sets.append(runs[new])
        counts.append(np.bincount(doc[new], minlength=len(before) - 1))
    return np.concatenate([*sets, np.empty(0, np.uint64)]), np.cumsum(np.concatenate(counts))


class Region:
    """Documents of one neighbourhood, with the links found among them."""

    def __init__(self, sizes: np.ndarray, sets: list[np.ndarray], percent: int) -> None:
        self.sizes, self.percent, self.radius = sizes, percent, 1 - percent / 100
        self.before = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
        keys = np.concatenate([*sets, np.empty(0, np.uint64)])
        _, self.key = np.unique(keys, return_inverse=True)
        order = np.argsort(self.key, kind="stable")
        self.holders = np.repeat(np.arange(len(sets)), np.diff(self.before))[order]
        self.held = np.concatenate([[0], np.cumsum(np.bincount(self.key))]).astype(np.int64)
        self.root = np.arange(len(sets))
        self.links: list[tuple[int, int]] = []

    def shared(self, one: int) -> np.ndarray:
        """How many shingles every document shares with this one."""
        keys = self.key[self.before[one] : self.before[one + 1]]
        starts, counts = self.held[keys], self.held[keys + 1] - self.held[keys]
        at = np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)
        return np.bincount(self.holders[at], minlength=len(self.root))

    def distance(self, one: int, others: np.ndarray) -> np.ndarray:
        """Distances to the others; links to those within the radius are noted."""
        both = self.shared(one)[others]
        union = self.sizes[one] + self.sizes[others] - both
        near = others[100 * both >= self.percent * union]
        for root in np.setdiff1d(self.root[near], self.root[one]).tolist():
            self.links.append((one, int(near[self.root[near] == root][0])))
            self.root[self.root == root] = self.root[one]
        return 1 - both / union

    def join(self, members: np.ndarray) -> None:
        """Link all partners among the members, directly or through others."""
        if len(members) <= SMALL_REGION:
            return self.compare(members)
        pivots = members[:: len(members) // 8][:8]
        distances = np.stack([self.distance(int(p), members) for p in pivots])
        nearest = distances.min(axis=0)
        for row in distances:
            region = members[row <= nearest + 2 * self.radius + 1e-9]
            if len(region) > 0.7 * len(members):  # too dense to part: one comparison with all reaches most
                return self.compare(members)
            self.join(region)

    def compare(self, members: np.ndarray) -> None:
        """Compare each member with those that are not linked to it yet."""
        for place, one in enumerate(members.tolist()):
            others = members[place + 1 :]
            others = others[self.root[others] != self.root[one]]
            if len(others):
                self.distance(one, others)


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The group of each document: ``doc_id, n_shingles, component_id``.

    Documents are linked if they share at least ``percent`` of all different
    runs of ``size`` words that either has; case does not matter, and a text
    of fewer words is one run.  ``component_id`` is the smallest id that links
    lead to.  Null texts and texts without words are linked with nothing.
    Repeated rows each keep a row; a null id links with nothing; an empty
    table gives no rows.
    """
    checkpoint_root(documents.sparkSession)
    blocks, n_blocks = in_blocks(documents, ["doc_id", "text"])

    def different_keys(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(shingle_sets(table["text"].combine_chunks(), size)[0], return_counts=True)

    def find(table: pa.Table, totals: pa.Table) -> pa.Table:
        """Each document's size, set fingerprint, shared shingles and rare pivots."""
        keys, before = shingle_sets(table["text"].combine_chunks(), size)
        counts = np.diff(before)
        total = looked_up(sliced(keys, n_blocks, KEY_BITS), *answers(totals, n_blocks, KEY_BITS))
        doc = np.repeat(np.arange(len(counts)), counts)
        # A partner misses at most this share of a document's shingles, so one
        # of that many and one more, rarest first, is common to both.
        order = np.lexsort((keys, total, doc))
        place = np.arange(len(keys)) - np.repeat(before[:-1], counts)
        allowed = counts - (counts * percent + 99) // 100 + 1
        pivot = np.zeros(len(keys), bool)
        pivot[order] = (place < np.repeat(allowed, counts)) & (total[order] > 0)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(keys), dtype=np.uint64)])

        def parts(chosen: np.ndarray) -> pa.Array:
            ends, values = np.concatenate([[0], np.cumsum(chosen)])[before], keys[chosen].view(np.int64)
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))

        near = np.add.reduceat(np.append(pivot, False), np.minimum(before[:-1], len(keys))) * (counts > 0) > 0
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "n_shingles": pa.array(counts, pa.int64()),
                "print": pa.array((sums[before[1:]] - sums[before[:-1]]).view(np.int64)),
                "pivots": parts(pivot),
                "shared": parts((total > 0) & np.repeat(near, counts)),
            }
        )

    found = (
        blocks.groupBy("block")
        .cogroup(key_totals(blocks, n_blocks, different_keys, width=KEY_BITS).groupBy("block"))
        .applyInArrow(find, "doc_id long, n_shingles long, print long, pivots array<long>, shared array<long>")
        .filter("doc_id is not null or n_shingles is not null")
        .checkpoint()
    )
    able = found.filter("n_shingles > 0 and doc_id is not null")
    same = ["n_shingles", "print"]
    firsts = able.groupBy(*same).agg(F.min("doc_id").alias("first"))
    # One row for each different shingle set that may have partners.
    sets = able.filter(F.size("pivots") > 0).groupBy(*same).agg(F.min_by(F.struct("pivots", "shared"), "doc_id").alias("s"), F.min("doc_id").alias("doc")).select("doc", "n_shingles", "s.*").checkpoint()
    by_pivot = sets.select("doc", F.explode("pivots").alias("pivot"))
    lowest = by_pivot.groupBy("pivot").agg(F.min("doc").alias("a"), F.count("*").alias("n")).filter("n > 1")
    near = components(by_pivot.join(lowest, "pivot").select("a", F.col("doc").alias("b")))
    grouped = sets.join(near.select(F.col("node").alias("doc"), "component"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    links = region_links(grouped, near, percent)
    joined = components(links).select(F.col("node").alias("first"), "component")
    classes = firsts.join(joined, "first", "left").select(*same, F.coalesce("component", "first").alias("component_id"))
    return found.join(classes, same, "left").select(
        "doc_id", "n_shingles", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def region_links(grouped: DataFrame, near: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that join all partners of every neighbourhood.

    A neighbourhood of many documents is dealt into parts, and a task joins
    each pair of parts, so no task holds more than two of them.
    """
    sizes = near.groupBy("component").agg((F.count("*") / GROUP_MEMBERS).cast("int").alias("last"))
    part = F.pmod(F.xxhash64("doc"), F.col("last") + 1).cast("int")
    others = F.sequence(F.lit(0), F.col("last"))
    dealt = (
        grouped.join(sizes, "component")
        .withColumn("part", part)
        .withColumn("other", F.explode(others))
        .select("component", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "doc", "n_shingles", "shared")
    )

    def join(table: pa.Table) -> pa.Table:
        docs = table["doc"].to_numpy()
        shared = table["shared"].combine_chunks()
        ends, values = shared.offsets.to_numpy(), shared.values.to_numpy().view(np.uint64)
        region = Region(table["n_shingles"].to_numpy(), [values[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)], percent)
        region.join(np.argsort(docs))
        a, b = np.array(region.links, np.int64).reshape(-1, 2).T
        return pa.table({"a": docs[a], "b": docs[b]})

    return dealt.groupBy("component", "low", "high").applyInArrow(join, "a long, b long")
