"""Fixed-length training sequences, packed online in bounded space.

Each task keeps a fixed number of open windows.  A document's full windows
leave at once; what remains of it goes into the open window where it leaves
the least room.  If it fits in none, the fullest one is filled up with its
first ids and emitted.  At the end the windows still open are merged.  Only
that last remainder is shorter than a window; it is cut into sequences whose
lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
END_ID = (1).to_bytes(4, "little")
KNOWN_WORDS = 1_000_000
LAST_SIMPLE = 0x12F  # letters up to here are their own normal form


class WordTokenizer:
    """Token ids of texts, computed once for each word.

    For tokenizer files that split at white space, lower-case the text and
    take runs of letters as units, as the default one does.  The words known
    are forgotten when they reach a fixed number.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        as_characters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {c: as_characters(chr(c))[0][0] for c in range(ord("a"), LAST_SIMPLE + 1) if chr(c).isalpha()}
        self.marks = {c: self.general([c])[0] for c in ".,:;!?"}
        self.known: dict[bytes, bytes] = {}

    def general(self, words: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch(words, add_special_tokens=False)]

    def of_letters(self, word: str) -> bytes:
        return array("I", [t.id for t in self.tokenizer.model.tokenize(word.translate(self.letters))]).tobytes()

    def learn(self, words: list[bytes]) -> None:
        """Find the ids of new words, without the general text pipeline where they are letters and a mark."""
        others = []
        for word in words:
            text = word.decode()
            mark = self.marks.get(text[-1], b"")
            letters = text[:-1] if mark else text
            if letters.isalpha() and letters.islower() and ord(max(letters)) <= LAST_SIMPLE:
                self.known[word] = ((mark and self.known.get(word[:-1])) or self.of_letters(letters)) + mark
            else:
                others.append(word)
        self.known.update(zip(others, self.general([w.decode() for w in others]), strict=True))

    def lower(self, text: str) -> str:
        """The text in lower case, or as it is where a letter's neighbours, added letters or special tokens matter."""
        return text if "\u03a3" in text or "\u0130" in text or "<|" in text else text.lower()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text, with the end mark behind them."""
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        split = [self.lower(text or "").encode().split() for text in texts]
        if new := list({w for words in split for w in words} - self.known.keys()):
            self.learn(new)
        return [np.frombuffer(b"".join([*map(self.known.__getitem__, words), END_ID]), "<u4") for words in split]


@cache
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for each Python worker, whose words later tasks know too."""
    return WordTokenizer(definition)


Piece = tuple[int | None, int, np.ndarray, int]  # document, place of its first id, ids, ids in the document


def packed(documents: Iterable[tuple[int | None, np.ndarray]], size: int = 2048, open_windows: int = 16) -> Iterator[list[Piece]]:
    """Sequences of at most ``size`` ids, as lists of pieces, from documents in any order."""
    windows: list[tuple[int, list[Piece]]] = []  # ids held, pieces

    def cut(piece: Piece, at: int) -> tuple[Piece, Piece]:
        doc, start, ids, total = piece
        return (doc, start, ids[:at], total), (doc, start + at, ids[at:], total)

    for doc_id, ids in documents:
        whole = len(ids) - len(ids) % size
        for at in range(0, whole, size):
            yield [(doc_id, at, ids[at : at + size], len(ids))]
        rest: Piece = (doc_id, whole, ids[whole:], len(ids))
        while n := len(rest[2]):
            fitting = [i for i, (held, _) in enumerate(windows) if held + n <= size]
            if fitting:
                best = max(fitting, key=lambda i: windows[i][0])
                held, pieces = windows.pop(best)
                if held + n == size:
                    yield [*pieces, rest]
                else:
                    windows.append((held + n, [*pieces, rest]))
                break
            if len(windows) < open_windows:
                windows.append((n, [rest]))
                break
            held, pieces = windows.pop(max(range(len(windows)), key=lambda i: windows[i][0]))
            first, rest = cut(rest, size - held)
            yield [*pieces, first]

    held, merged = 0, []
    for piece in (p for _, pieces in sorted(windows, key=lambda w: -w[0]) for p in pieces):
        if held + len(piece[2]) >= size:
            first, piece = cut(piece, size - held)
            yield [*merged, first]
            held, merged = 0, []
        if len(piece[2]):
            held, merged = held + len(piece[2]), [*merged, piece]
    while held:
        length = room = 1 << (held.bit_length() - 1)
        sequence = []
        while room:
            first, rest = cut(merged[0], min(room, len(merged[0][2])))
            sequence.append(first)
            room -= len(first[2])
            merged = [rest, *merged[1:]] if len(rest[2]) else merged[1:]
        yield sequence
        held -= length


def tokenizer_definition(path: str | None = None) -> str:
    """The tokenizer file's content, by default of the word-level one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def pack_documents(documents: DataFrame, definition: str, size: int = 2048, open_windows: int = 16) -> DataFrame:
    """Pack all documents; one row for each piece of a document in a sequence.

    ``definition`` is the content of a tokenizer file.  ``start`` is the place
    of the piece in its document of ``doc_tokens`` ids, ``offset`` its place in
    the sequence, and ``ids`` holds the ids as little-endian 32-bit integers.
    Every document ends with id 1, so a null or empty text still gives one
    piece; repeated rows are documents of their own; an empty table gives no
    rows.  Sequences are cut within Spark's input partitions.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(shared.value)

        def tokenized() -> Iterator[tuple[int | None, np.ndarray]]:
            for batch in batches:
                for at in range(0, batch.num_rows, 256):
                    part = batch.slice(at, 256)
                    yield from zip(part.column(0).to_pylist(), tokenizer.encode(part.column(1).to_pylist()), strict=True)

        sequence_id = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        for sequence in packed(tokenized(), size, open_windows):
            offset = 0
            for doc_id, start, ids, total in sequence:
                rows.append((doc_id, start, len(ids), total, sequence_id, offset, ids.tobytes()))
                offset += len(ids)
            sequence_id += 1
            if len(rows) >= 1000:
                yield as_batch(rows)
                rows = []
        yield as_batch(rows)

    return documents.select("doc_id", "text").mapInArrow(pack, PIECES)


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = re.findall(r"(\w+) (?:long|binary)", PIECES)
    columns = list(zip(*rows, strict=True)) or [[] for _ in names]
    return pa.record_batch([pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, columns, strict=True)], names)
