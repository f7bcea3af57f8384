"""Fill-in-the-middle examples: a text's middle moves to its end, behind markers.

A text is cut into units, each a word with the white space before it, and
split at two of them into prefix, middle and suffix.  A model trained on the
rearranged text learns to fill the gap.  Everything runs on whole columns of
an Arrow batch: units are split into lists, flattened with the number of
their text, chosen by their place in it and joined again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.llm.text import whole_text

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# A word with the white space before it, or what white space ends the text.
UNIT = rb"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
END = b"\xff"  # occurs in no UTF-8 text
CHUNK_BYTES = 4 << 20


def units(texts: pa.Array) -> pa.Array:
    """Each text's units as a list, with one empty unit after the last."""
    ended = pc.replace_substring_regex(texts.cast(pa.large_binary()), pattern=UNIT, replacement=rb"\0" + END)
    return pc.split_pattern(ended, pattern=END)


def rearranged(texts: pa.Array, first: pa.Array, second: pa.Array, spm: pa.Array, plain: pa.Array) -> list[pa.Array]:
    """``n_units, prefix_chars, middle_chars, output`` of each text.

    ``first`` and ``second`` are random numbers that give the two cuts.  ``spm``
    tells which texts start with their suffix, ``plain`` which stay as they are.
    """
    split = units(texts)
    n_units = pc.subtract(pc.list_value_length(split), 1).cast(pa.int64())
    places = pc.add(n_units, 1)
    cut = [pc.subtract(x, pc.multiply(pc.divide(x, places), places)) for x in (first, second)]
    cuts = pc.min_element_wise(*cut), pc.max_element_wise(*cut)
    flat, parent = pc.list_flatten(split), pc.list_parent_indices(split)
    ordinal = pc.subtract(pa.array(np.arange(len(flat))), pc.take(split.offsets.cast(pa.int64()), parent))
    in_prefix, before_suffix = (pc.less(ordinal, pc.take(at, parent)) for at in cuts)

    def joined(role: pa.Array) -> pa.Array:
        """The units with this role, joined for each text."""
        sizes = np.bincount(pc.filter(parent, role).to_numpy(), minlength=len(texts))
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        lists = pa.ListArray.from_arrays(offsets, pc.filter(flat, role))
        return pc.binary_join(lists, pa.scalar(b"", pa.large_binary())).cast(pa.large_string())

    prefix, middle, suffix = map(joined, (in_prefix, pc.and_not(before_suffix, in_prefix), pc.invert(before_suffix)))
    mark = {name: pa.scalar(name, pa.large_string()) for name in (PREFIX, SUFFIX, MIDDLE, "")}
    suffix_first = pc.binary_join_element_wise(mark[SUFFIX], suffix, mark[PREFIX], prefix, mark[MIDDLE], middle, mark[""])
    prefix_first = pc.binary_join_element_wise(mark[PREFIX], prefix, mark[SUFFIX], suffix, mark[MIDDLE], middle, mark[""])
    chars = [pc.if_else(plain, None, pc.utf8_length(part)).cast(pa.int64()) for part in (prefix, middle)]
    return [n_units, *chars, pc.if_else(plain, texts, pc.if_else(spm, suffix_first, prefix_first))]


def chunks(batch: pa.RecordBatch, texts: pa.Array) -> Iterator[slice]:
    """Runs of rows with a few megabytes of text, so working memory follows the longest text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    first = 0
    while first < batch.num_rows:
        start = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, start + CHUNK_BYTES, "right")))
        yield slice(first, last)
        first = last


def fill_in_middle(documents: DataFrame, seed: int = 42, rate: float = 0.5, suffix_first: float = 0.8) -> DataFrame:
    """Rearrange about ``rate`` of the documents: ``document, n_units, form, prefix_chars, middle_chars, output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first; the
    share ``suffix_first`` of those rearranged) or ``plain`` (the text as it is).
    All choices follow from ``seed`` and the document's id, so rows that repeat
    an id and text give the same output.  Null texts count as empty; empty ones
    and those that hold a marker stay plain, with null lengths.  ``document``
    holds all other columns, whatever their names.  An empty table gives no rows.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    number = lambda k: F.conv(F.substring("_digest", 8 * k + 1, 8), 16, 10).cast("long")
    text = whole_text("text")
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | text.contains(marker)
    form = (
        F.when((text == "") | marked | (number(2) % 100 >= round(100 * rate)), "plain")
        .when(number(3) % 100 < round(100 * suffix_first), "spm")
        .otherwise("psm")
    )
    others = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"])
    rows = documents.withColumn("_digest", digest).select(
        others.alias("document"), text.alias("text"), form.alias("form"), number(0).alias("first"), number(1).alias("second")
    )

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_string())
            for rows in chunks(batch, texts):
                part = batch.slice(rows.start, rows.stop - rows.start)
                form = part.column("form")
                n_units, prefix, middle, output = rearranged(
                    texts[rows], part.column("first"), part.column("second"), pc.equal(form, "spm"), pc.equal(form, "plain")
                )
                yield pa.record_batch(
                    [part.column("document"), n_units, form, prefix, middle, output.cast(pa.string())],
                    ["document", "n_units", "form", "prefix_chars", "middle_chars", "output"],
                )

    schema = T.StructType([rows.schema["document"]])
    for name, kind in [("n_units", T.LongType()), ("form", T.StringType()), ("prefix_chars", T.LongType()), ("middle_chars", T.LongType()), ("output", T.StringType())]:
        schema.add(name, kind)
    return rows.mapInArrow(transform, schema)


def original_text(form: Column, output: Column) -> Column:
    """The text that an output of :func:`fill_in_middle` was made from."""
    part = F.split(output, "<[PSM]>")
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )
