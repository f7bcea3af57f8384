"""Fill-in-the-middle examples against a plain version, and back to their texts."""

from __future__ import annotations

import hashlib
import re

import pytest

from basketry.llm import infilling


def plainly(doc_id, text):
    """Form, output, units and lengths of one document, worked out unit by unit."""
    text = text or ""
    parts = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(parts), "plain", None, None, text
    a, b = sorted(x % (len(parts) + 1) for x in h[:2])
    p, m, s = ("".join(x) for x in (parts[:a], parts[a:b], parts[b:]))
    if h[3] % 100 < 80:
        return len(parts), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(parts), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.fixture
def texts(documents):
    kept = [r["text"] for r in documents.collect()]
    return kept + ["a <P> b", "<S>", "half <P", "\x00 nul \x00", "tail \n", " lead", "é ü x y"] * 9


def test_equals_the_plain_version_and_goes_back(spark, texts, monkeypatch):
    monkeypatch.setattr(infilling, "CHUNK_BYTES", 20000)
    columns = "doc_id long, text string, form string, output int, _digest string"
    rows = spark.createDataFrame([(i, t, "x", 1, "y") for i, t in enumerate(texts)], columns)
    found = infilling.fill_in_middle(rows)
    restored = found.withColumn("restored", infilling.original_text(found["form"], found["output"]))
    forms = set()
    for r in restored.collect():
        i = r["document"]["doc_id"]
        assert tuple(r)[1:6] == plainly(i, texts[i])
        assert r["restored"] == (texts[i] or "") and r["document"]["form"] == "x"
        forms.add(r["form"])
    assert forms == {"plain", "psm", "spm"}


def test_odd_and_no_documents(odd_documents, no_documents):
    found = infilling.fill_in_middle(odd_documents)
    assert found.count() == odd_documents.count()
    assert found.distinct().count() == odd_documents.distinct().count()
    assert infilling.fill_in_middle(no_documents).count() == 0
