"""Secrets by rules against a plain search, and by the network on findings kept apart.

All credentials here are random or made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import string

import numpy as np
import pytest

from basketry.llm import secrets

KEY = "4f9d1c77a0b2e6583d1f0a9c"
# Made-up texts around a made-up key.
TEXTS = [
    f'password = "{KEY}" and', f"API-KEY: x api_key:{KEY}", f"\u017fecret={KEY}", "token=secret=abcdefghijkl secret: abcdefghijklmn",
    "token=short secret:alsoshort! AKIA123", "AKIA" + "B7" * 8 + "x", "é" * 9 + KEY, "AKIAAKIA" + "Q" * 12, f"Passwd'  :  '{KEY}{KEY}'",
]


def plain_spans(text):
    found = []
    named = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for kind, (name, pattern, group, least) in enumerate(
        [("assign", re.compile(named, re.I | re.A), 2, 12), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18), ("hex", re.compile("[0-9a-f]+"), 0, 16)]
    ):
        found += [(m.start(), kind, m.end(), name) for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return [f"{name}:{a}:{b}" for a, _, b, name in sorted(found)]


def test_rules_match_a_plain_search(spark, documents, odd_documents, no_documents):
    texts = [r["text"] for r in documents.collect()] + TEXTS
    rows = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, spans string, kind string")
    found = {r["doc_id"]: r for r in secrets.span_digest(secrets.secret_spans(rows)).collect()}
    for i, text in enumerate(texts):
        spans = plain_spans(text)
        assert found[i]["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [s for s in found[i]["spans"].split(",") if s and not s.startswith("learned")] == spans
        assert found[i]["n_assign"] == sum(s.startswith("assign") for s in spans)
    assert secrets.secret_spans(odd_documents).count() == odd_documents.count()
    assert secrets.secret_spans(no_documents).count() == 0


@pytest.fixture(scope="module")
def network(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/../sf0.1/documents.parquet")
    return secrets.trained(secrets.labelled_findings(documents.filter("doc_id % 2 = 0")))


def test_network_knows_findings_of_other_documents(spark, small_dir, network):
    documents = spark.read.parquet(f"{small_dir}/../sf0.1/documents.parquet")
    found = secrets.labelled_findings(documents.filter("doc_id % 2 = 1")).collect()
    truth = np.array([r["secret"] for r in found])
    p = network.probability(secrets.Windows.of([tuple(r)[:3] for r in found]))
    said = p >= np.array([network.thresholds[secrets.style(r["value"])] for r in found])
    assert said[truth == 1].mean() > 0.9 and said[truth == 0].mean() < 0.01


def test_network_finds_keys_that_no_rule_knows(spark, network):
    pick = random.Random(7)
    keys = ["".join(pick.choices(string.ascii_letters + string.digits, k=40)) for _ in range(200)]
    texts = [f"the deploy uses {k} since monday" for k in keys]
    known = [[] for _ in texts]
    secrets.learned_spans(texts, known, network)
    assert sum(spans == [(16, 3, 56)] for spans in known) > 180


def test_long_candidates_are_read_whole(network):
    key = "q7Zp0Lx9Vb3Kd8Wm2Rt6" * 3
    whole = [("", "x" * 70_000 + key + "x" * 70_000, ""), ("", "x" * 140_060, "")]
    a, b = network.features(secrets.Windows.of(whole))[:, : secrets.FILTERS]
    alone = network.features(secrets.Windows.of([("", "x" * 20 + key + "x" * 20, "")]))[0, : secrets.FILTERS]
    assert (a >= b - 1e-9).all() and np.allclose(a, np.maximum(alone, b))
