"""Vectorised word hashes over Arrow text columns.

Texts are taken as UTF-8 bytes.  Words are runs of bytes other than the space
and the bytes 9 to 13, and A to Z count as lower case.  A 64-bit hash stands
for a word or a run of words.  Texts are handled in chunks of half a megabyte,
so working memory follows the longest text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19
WHITE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
LOWER = np.arange(256) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90))
_random = np.random.default_rng(1)
# A random number for each byte value; white space adds nothing to a hash.
BYTE_CODES = _random.integers(1, 2**64, 256, dtype=np.uint64)[LOWER] * ~WHITE
BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with every bit spread over all others (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(n: int, base: np.uint64 = BASE) -> np.ndarray:
    """``base`` to the powers 0 to ``n - 1``, modulo 2**64."""
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts as ``first row, bytes, offsets``; null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the number of words before each text and after the last."""
    inside = ~WHITE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    opens[first], closes[last] = inside[first], inside[last]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and the number of words before each text and after the last."""
    starts, ends, before = word_bounds(data, offsets)
    if not len(starts):
        return np.empty(0, np.uint64), before
    spans = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    codes = BYTE_CODES[data[starts[0] :]] * powers(int(spans.max()))[place]
    return mixed(np.add.reduceat(codes, starts - starts[0])), before


def run_hashes(hashes: np.ndarray, before: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every run of ``size`` words, and the number of runs before each text.

    A text of fewer words gives one run of all its words, a text without words none.
    """
    counts = np.diff(before)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    runs_before = np.concatenate([[0], np.cumsum(runs)])
    starts = np.arange(runs_before[-1]) - np.repeat(runs_before[:-1] - before[:-1], runs)
    length = np.repeat(np.minimum(counts, size), runs)
    padded = np.append(hashes, np.zeros(size, np.uint64))
    total = length.astype(np.uint64)
    for k, factor in enumerate(mixed(powers(size + 1)[1:])):
        total = total + np.where(k < length, padded[starts + k], np.uint64(0)) * (factor | np.uint64(1))
    return mixed(total), runs_before
