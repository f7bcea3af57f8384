"""Small documents that hold what real ones may: nulls, empty and long texts, copies, clashing columns."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, block long, key string, shard int, label int"


def made_up_texts() -> list[str | None]:
    """Texts made up for these tests, with shared passages, near copies, junk and odd characters."""
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdeéß", k=pick.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(pick.choices(words, k=n))
    passage = prose(80)
    texts: list[str | None] = [None, "", " \t\n", "one", "ONE", "two words", "x" * 5000, prose(20000)]
    texts += [f"{prose(30)} {passage} {prose(30)}" for _ in range(6)]
    for _ in range(4):
        base = prose(120).split(" ")
        texts += [" ".join(base)] * 2
        for edits in (1, 3, 12):
            changed = list(base)
            for at in pick.sample(range(len(base)), edits):
                changed[at] = "new"
            texts.append(" ".join(changed))
    texts += ["ab " * 300, "a b c d e f " * 60, "x *** y ### " * 40, "line one\nline one\n\nother \x0b line\r\n" * 3]
    return texts


@pytest.fixture(scope="session")
def documents(spark):
    rows = [(i, t, "en" if i % 3 else None, "hot", None, i, "k", 1, 0) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="session")
def odd_documents(spark, documents):
    """The documents with every row twice and some without an id."""
    nameless = spark.createDataFrame([(None, t, None, None, None, None, None, None, None) for t in ("some text", None)], COLUMNS)
    return documents.unionByName(documents).unionByName(nameless)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)
