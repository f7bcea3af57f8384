"""Log probabilities of documents from a weighted backoff automaton.

The model's states are the empty context and every word of the training texts.
A word state has an arc for each word that ever followed it.  For any other
word its failure arc leads to the empty state, which knows all words.  Each arc
gives up a part of its count; what a state's arcs leave over is the weight of
its failure arc and is spread over all words, so the weights of every state add
up to 1.  A traversal reads a text from left to right, carries the state along
and adds up the logarithms of the weights it meets.

The model grows with the corpus and is never held in one place: each block of
documents gets the counts of just its own words and word pairs.  They come back
in the order in which the block sent its keys, so no key is sent twice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.config import checkpoint_root
from basketry.llm.blocks import in_blocks, sliced
from basketry.llm.hashing import mixed, text_chunks, word_hashes
from basketry.llm.text import fold_of

START, END = np.uint64(1), np.uint64(2)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text with an end behind them, the token before each, and the number before each text."""
    hashes, before = word_hashes(data, offsets)
    before = before + np.arange(len(before))
    current = np.full(before[-1], END)
    is_word = np.ones(before[-1], bool)
    is_word[before[1:] - 1] = False
    current[is_word] = hashes
    previous = np.concatenate([[START], current[:-1]])
    previous[before[:-1]] = START
    return current, previous, before


def pair(previous: np.ndarray, current: np.ndarray) -> np.ndarray:
    return mixed(previous * np.uint64(0xD6E8FEB86659FD93) + current)


PAIR_BITS = np.uint32
DISCOUNT = 0.75  # taken from each arc's count and given to the failure arc


def packed(values: np.ndarray) -> bytes:
    """Numbers with their lowest bytes first, then the next ones, so small numbers compress well."""
    return values.astype("<u8").reshape(-1, 1).view(np.uint8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


class Keys:
    """The different keys of a block, ordered by the piece of the key space that counts them.

    ``which`` has the place of every given key among them, ``first`` where each occurs first.
    """

    def __init__(self, keys: np.ndarray, n_blocks: int) -> None:
        different, first, which = np.unique(keys, return_index=True, return_inverse=True)
        piece = different % np.uint64(n_blocks)
        order = np.argsort(piece, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.keys, self.first, self.which, self.n_blocks = different[order], first[order], place[which], n_blocks
        self.ends = np.searchsorted(piece[order], np.arange(n_blocks + 1, dtype=np.uint64))

    def sent(self, block: int, width: type, counts: np.ndarray, followers: np.ndarray) -> pa.Table:
        """A row for each piece with its keys and their numbers in this block."""
        pieces = np.flatnonzero(np.diff(self.ends))
        short = (self.keys // np.uint64(self.n_blocks)).astype(width)
        part = lambda values, form: pa.array([form(values[self.ends[i] : self.ends[i + 1]]) for i in pieces], pa.binary())
        columns = [part(short, np.ndarray.tobytes), part(counts, packed), part(followers, packed)]
        return pa.table([pa.array(pieces, pa.int64()), pa.array([block] * len(pieces), pa.int64()), *columns], SENT)


SENT = ["piece", "block", "keys", "counts", "followers"]
SENT_TYPES = "piece long, block long, keys binary, counts binary, followers binary"
TOTAL_TYPES = "block long, piece long, n long, counts binary, followers binary, own binary, n_keys long, n_counted long"


def totals(sent: DataFrame, width: type) -> DataFrame:
    """Corpus totals for the keys of each row that :meth:`Keys.sent` gave, in their order.

    ``own`` has a bit for each key, set in one block only if the key occurs in
    training texts.  ``n_keys`` and ``n_counted`` add up to the different keys
    that do and to their counts.
    """

    def add(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(k, width) for k in table["keys"].to_pylist()]
        keys, ends = np.concatenate(parts), np.cumsum([0, *map(len, parts)])
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
        spans = np.diff(np.append(first, len(keys)))

        def summed(name: str) -> tuple[np.ndarray, np.ndarray]:
            sums = np.add.reduceat(np.concatenate([unpacked(x) for x in table[name].to_pylist()])[order], first)
            total = np.empty(len(keys), np.uint64)
            total[order] = np.repeat(sums, spans)
            return sums, total

        (sums, counts), (_, followers) = summed("counts"), summed("followers")
        own = np.zeros(len(keys), bool)
        own[order[first]] = sums > 0
        part = lambda values, form: pa.array([form(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())
        once = lambda value: pa.array([int(value)] + [0] * (len(table) - 1), pa.int64())
        columns = [part(counts, packed), part(followers, packed), part(own, lambda x: np.packbits(x).tobytes())]
        names = [c.split()[0] for c in TOTAL_TYPES.split(", ")]
        return pa.table([table["block"], table["piece"], pa.array(np.diff(ends)), *columns, once((sums > 0).sum()), once(sums.sum())], names)

    return sent.groupBy("piece").applyInArrow(add, TOTAL_TYPES)


def received(table: pa.Table, name: str) -> np.ndarray:
    """A column of the totals for all keys of a block."""
    return np.concatenate([unpacked(x) for x in table.sort_by("piece")[name].to_pylist()])


def block_tokens(table: pa.Table, n_blocks: int) -> tuple[np.ndarray, np.ndarray, Keys]:
    """Tokens of all texts of a block, how many each text has, and the block's word pairs."""
    parts = [tokens(data, offsets) for _, data, offsets in text_chunks(table["text"].combine_chunks())]
    current, previous = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
    lengths = np.concatenate([np.diff(p[2]) for p in parts])
    return current, lengths, Keys(sliced(pair(previous, current), n_blocks, PAIR_BITS), n_blocks)


def states(current: np.ndarray, lengths: np.ndarray, n_blocks: int) -> tuple[Keys, np.ndarray, np.ndarray]:
    """The block's words and the start, and the place among them of each token and of the state before it."""
    words = Keys(np.append(current, START), n_blocks)
    before = np.concatenate([words.which[-1:], words.which[:-2]])
    before[np.cumsum(lengths) - lengths] = words.which[-1]
    return words, words.which[:-1], before


def text_scores(documents: DataFrame) -> DataFrame:
    """Score all texts with a model learned from four of five folds.

    Columns: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``.  ``base_score`` adds up smoothed word frequencies, ``score`` the
    automaton's weights; both are log10 probabilities and count the end of the
    text as a token.  Fold 1 (``held_out``) is never learned from.  Null and
    empty texts consist of their end; repeated rows count and are scored each;
    an empty table gives no rows.
    """
    checkpoint_root(documents.sparkSession)
    held_out = fold_of(F.col("doc_id")) == 1
    blocks, n_blocks = in_blocks(documents.select("doc_id", "text", held_out.alias("held_out")), ["doc_id", "text", "held_out"])
    by_block = blocks.groupBy("block")

    def send_pairs(table: pa.Table) -> pa.Table:
        _, lengths, pairs = block_tokens(table, n_blocks)
        trained = np.repeat(~table["held_out"].to_numpy(), lengths)
        counts = np.bincount(pairs.which, trained, len(pairs.keys))
        return pairs.sent(table["block"][0].as_py(), PAIR_BITS, counts, np.zeros(len(counts)))

    def send_words(table: pa.Table, own: pa.Table) -> pa.Table:
        """Words with their counts and with the different words that follow them, each pair counted in one block."""
        current, lengths, pairs = block_tokens(table, n_blocks)
        words, word, before = states(current, lengths, n_blocks)
        own = own.sort_by("piece")
        bits = [np.unpackbits(np.frombuffer(x, np.uint8), count=n) for x, n in zip(own["own"].to_pylist(), own["n"].to_pylist(), strict=True)]
        trained = np.repeat(~table["held_out"].to_numpy(), lengths)
        counts = np.bincount(word, trained, len(words.keys))
        followers = np.bincount(before[pairs.first], np.concatenate(bits), len(words.keys))
        return words.sent(table["block"][0].as_py(), np.uint64, counts, followers)

    def score(table: pa.Table, found: pa.Table) -> pa.Table:
        current, lengths, pairs = block_tokens(table, n_blocks)
        words, word, before = states(current, lengths, n_blocks)
        of_words, of_pairs = found.filter(pa.compute.is_valid(found["followers"])), found.filter(pa.compute.is_null(found["followers"]))
        n_tokens, n_different = of_words["all_counted"][0].as_py(), of_words["all_keys"][0].as_py()
        counts, followers = received(of_words, "counts"), received(of_words, "followers")
        starts = np.cumsum(lengths) - lengths
        count, state = counts[word], counts[before]
        state[starts] = count[starts + lengths - 1]  # texts begin as often as they end
        arc = np.minimum(received(of_pairs, "counts")[pairs.which], state)
        alone = (count + 0.5) / (n_tokens + 0.5 * (n_different + 1))
        # Two pairs may share a key, but every state has an arc.
        left = DISCOUNT * np.maximum(followers[before], 1)
        weight = np.where(state > 0, (np.maximum(arc - DISCOUNT, 0) + left * alone) / np.maximum(state, 1), alone)
        by_text = [np.add.reduceat(x, starts) for x in ((count > 0).astype(np.int64), np.log10(alone), np.log10(weight))]
        train_tokens = np.full(len(table), n_tokens, np.int64)
        columns = [pa.array(x) for x in (lengths, by_text[0], train_tokens, *by_text[1:])]
        names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
        return pa.table([table["doc_id"], table["held_out"], *columns], names)

    pairs = totals(by_block.applyInArrow(send_pairs, SENT_TYPES), PAIR_BITS)
    own = pairs.select("block", "piece", "n", "own").groupBy("block")
    words = totals(by_block.cogroup(own).applyInArrow(send_words, SENT_TYPES), np.uint64)
    shared = words.agg(F.sum("n_keys").alias("all_keys"), F.sum("n_counted").alias("all_counted"))
    of_words = words.select("block", "piece", "counts", "followers").crossJoin(F.broadcast(shared))
    found = of_words.unionByName(pairs.select("block", "piece", "counts"), allowMissingColumns=True)
    return by_block.cogroup(found.groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
