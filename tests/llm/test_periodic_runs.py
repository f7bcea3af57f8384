"""Runs of words against a search over all periods."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from basketry.llm import periodic_runs


def all_runs(words, least):
    """Every run by brute force: for each period, the stretches that keep it."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            if words[i] != words[i + q]:
                i += 1
                continue
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - i + q
            if length >= max(least, 2 * q):
                found.setdefault((i, length), q)
            i = end
    return sorted((i, length, q) for (i, length), q in found.items())


def test_random_words_match_brute_force():
    pick = random.Random(4)
    texts = []
    for _ in range(300):
        words = pick.choices(range(1, pick.randint(2, 5)), k=pick.randint(0, 60))
        at, q = pick.randint(0, len(words)), pick.randint(1, 9)
        texts.append(words[:at] + (words[at : at + q] * pick.randint(1, 6)) + words[at + q :])
    places = np.concatenate([[*t, 0] for t in texts]).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    first = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    for least in (2, 5, 12):
        found = periodic_runs.maximal_runs(places, text, least)
        owner = np.searchsorted(first, found[:, 0], "right") - 1
        for i, words in enumerate(texts):
            mine = found[owner == i] - [first[i], 0, 0]
            assert list(map(tuple, mine.tolist())) == all_runs(words, least)


def test_documents_match_brute_force(spark, documents, odd_documents, no_documents):
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    texts |= {1000: "Say it say it " * 10, 1001: "é\x0bé  é " * 9, 1002: "a b c d e f " * 3 + "x " + "d e f " * 5}
    rows = spark.createDataFrame([(i, t, "x", 5) for i, t in texts.items()], "doc_id long, text string, runs string, n_words int")
    found = {r["doc_id"]: r for r in periodic_runs.run_digest(periodic_runs.without_runs(rows)).collect()}
    assert len(found) == len(texts)
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = all_runs(words, 12) if len(set(words)) < len(words) and len(words) < 5000 else []
        gone = {k for i, length, q in runs for k in range(i + q, i + length)}
        digest = lambda value: hashlib.sha256(value.encode()).hexdigest()
        r = found[doc_id]
        assert r["n_runs"] == len(runs)
        assert r["runs_sha256"] == digest("".join(f"{i},{length},{q}\n" for i, length, q in runs))
        assert r["collapsed_sha256"] == digest(" ".join(w for k, w in enumerate(words) if k not in gone))
        best = min(runs, key=lambda x: (-x[1], x[0], x[2]), default=(None,) * 3)
        assert (r["start"], r["length"], r["period"]) == best
        assert r["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
    assert periodic_runs.without_runs(odd_documents).count() == odd_documents.count()
    assert periodic_runs.without_runs(no_documents).count() == 0


def test_one_word_repeated_very_often():
    words = np.append(np.ones(200_000, np.int64), 0)
    assert periodic_runs.maximal_runs(words, np.zeros(len(words), np.int64), 12).tolist() == [[0, 200_000, 1]]
