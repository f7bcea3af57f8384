"""The corpus pipeline's stages on documents made up for these tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

BENCHMARK = "item_id long, text string"


def prose(seed: int, n: int = 150) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(3, 8))) for _ in range(n))


@pytest.fixture
def benchmark(spark, tmp_path):
    """A folder with one benchmark item."""
    spark.createDataFrame([(1, prose(100, 40)), (2, None)], BENCHMARK).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_stages_keep_columns_of_odd_and_no_documents(spark, odd_documents, no_documents, benchmark):
    for docs in (odd_documents, no_documents):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            found = stage(spark, docs, benchmark)
            assert found.dtypes == docs.dtypes
            assert found.count() <= docs.count()
    assert corpus_pipeline.packed_sequences(spark, no_documents, benchmark).count() == 0


def test_one_of_all_copies_stays_whole(spark, benchmark):
    columns = "doc_id long, text string, n_chars long"
    copied, nameless, other = prose(1), prose(2), prose(3) + " �"
    rows = [(1, copied), (1, copied), (2, copied + " end"), (None, nameless), (None, nameless), (3, other), (4, None), (4, None)]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], columns)
    different = corpus_pipeline.different_documents(spark, docs, benchmark)
    expected = [(1, copied), (None, nameless), (3, other), (4, None)]
    assert sorted(((r.doc_id, r.text) for r in different.collect()), key=str) == sorted(expected, key=str)
    unrepeated = corpus_pipeline.unrepeated_text(spark, different, benchmark)
    assert {r.doc_id: r.text for r in unrepeated.collect()} == {i: t or "" for i, t in expected}


def test_documents_with_null_and_shared_ids_are_judged_on_their_own(spark, benchmark):
    leak = prose(7) + " " + prose(100, 40)
    rows = [(None, leak), (None, prose(8)), (1, prose(9)), (1, prose(9) + " end"), (1, prose(10)), (None, prose(9) + " tail"), (2, leak + " x"), (2, prose(11))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    different = corpus_pipeline.different_documents(spark, docs, benchmark).collect()
    ids = {(r.doc_id, r.text) for r in different}
    assert {(None, prose(8)), (1, prose(10)), (2, prose(11))} < ids
    assert len(ids) == len(different) == 5 and sum(i == 1 and t != prose(10) for i, t in ids) == 1
    clean = {(r.doc_id, r.text) for r in corpus_pipeline.unleaked_documents(spark, docs, benchmark).collect()}
    assert clean == {r for r in rows if prose(100, 40) not in r[1]}


def test_whole_pipeline(spark, benchmark):
    texts = {1: prose(1), 2: prose(1) + " end", 3: "#### $$$$ " * 40, 4: prose(4) + " " + prose(100, 40), 5: prose(5), 6: ""}
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{benchmark}/documents.parquet")
    packed = corpus_pipeline.run(spark, benchmark)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {1, 5}
