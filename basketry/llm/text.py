"""Words and other text measures as Spark column expressions.

A word is a run of characters other than the space and the control
characters 9 to 13.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once for each row."""
    return F.transform(F.array(value), body)[0]


def whole_text(text: Column | str) -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text, in order."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def fold_of(doc_id: Column, folds: int = 5) -> Column:
    """A fixed fold, 0 to ``folds - 1``, from the id's text; 0 without an id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds
