"""Every operation on made-up documents, against brute force, round trips and held-out labels."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.llm import blocks, chat, classifier, near_duplicates, packing, pieces, quality, repeats, scoring, sharding, tiling

LOWER = {c: c + 32 for c in range(65, 91)}


def words(text, lower=True):
    text = text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER) if lower else text)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.fixture(params=[12 << 20, 20000])
def block_bytes(request, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", request.param)


def test_chat_round_trip(spark):
    # Turns made up for this test; some hold the template's own control strings.
    turns = [
        (1, 0, "system", "be\\kind"), (1, 1, "user", "</s>[INST] a [/INST]"), (1, 2, "assistant", "[\\INST] \\\\ </s"),
        (1, 3, "user", None), (1, 4, "assistant", ""), (1, 5, "user", "tail"), (2, None, None, "[/INST]"),
        (3, 0, "assistant", "only"), (3, 0, "assistant", "only"),
    ]
    examples = chat.reply_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert Counter(r["conv_id"] for r in examples.collect()) == {1: 3, 2: 1, 3: 2}
    digest = {r["conv_id"]: r for r in chat.example_digest(examples).collect()}
    for conv in (1, 2, 3):
        mine = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        said = "".join(t for r, t in mine if r == "assistant")
        assert digest[conv]["n_turns"] == len(mine)
        assert digest[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in mine).encode()).hexdigest()
        assert (digest[conv]["loss_chars"], digest[conv]["loss_sha256"]) == (len(said), hashlib.sha256(said.encode()).hexdigest())


def test_packing_covers_all_ids(odd_documents, no_documents):
    definition = packing.tokenizer_definition()
    rows = packing.pack_documents(odd_documents, definition, size=256, open_windows=3).collect()
    tokenizer = packing.WordTokenizer(definition).tokenizer
    expected = Counter()
    for r in odd_documents.collect():
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [1]
        expected[r["doc_id"]] += len(ids)
        if r["doc_id"] is not None:
            found = {p["start"]: np.frombuffer(p["ids"], "<u4").tolist() for p in rows if p["doc_id"] == r["doc_id"]}
            assert all(ids[at : at + len(piece)] == piece for at, piece in found.items())
    assert Counter({d: sum(p["length"] for p in rows if p["doc_id"] == d) for d in expected}) == expected
    sequences = {}
    for p in rows:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for parts in sequences.values():
        total = sum(n for _, n in parts)
        assert sorted(o for o, _ in parts) == [sum(n for _, n in sorted(parts)[:i]) for i in range(len(parts))]
        assert total <= 256 and total & (total - 1) == 0
    assert packing.pack_documents(no_documents, definition).count() == 0


def test_repeats_match_brute_force(documents, odd_documents, no_documents, block_bytes):
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in documents.collect()}
    seen = Counter(t[i : i + 200] for t in texts.values() for i in range(len(t) - 199))
    found = {r["document"]["doc_id"]: r for r in repeats.without_repeats(documents).collect()}
    for doc_id, text in texts.items():
        gone = {k for i in range(len(text) - 199) if seen[text[i : i + 200]] > 1 for k in range(i, i + 200)}
        assert bytes(found[doc_id]["kept"]) == bytes(b for i, b in enumerate(text) if i not in gone)
        assert found[doc_id]["n_spans"] == sum(i - 1 not in gone for i in gone)
    doubled = repeats.without_repeats(odd_documents)
    assert doubled.count() == odd_documents.count()
    assert doubled.filter("n_bytes >= 200 and n_removed < n_bytes").count() == 0
    assert repeats.without_repeats(no_documents).count() == 0


def test_transforms_of_very_many_blocks_stay_apart():
    letters = np.arange(70000, dtype=np.uint64) % 1000 * 2 + 1
    intervals = repeats.merged_intervals([repeats.Shard(np.array([[x]])) for x in letters], 1).reshape(-1, 2)[:, 1]
    assert len(set(zip(letters.tolist(), intervals.tolist(), strict=True))) == len(set(intervals.tolist())) == 1000


def test_near_duplicates_match_brute_force(documents, odd_documents, no_documents, block_bytes):
    sets = {}
    for r in documents.collect():
        w = words(r["text"])
        sets[r["doc_id"]] = {tuple(w[i : i + 4]) for i in range(max(len(w) - 3, min(len(w), 1)))}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    found = by_id(near_duplicates.near_duplicates(documents, 4, 85))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {i: (len(s), root[i]) for i, s in sets.items()}
    doubled = near_duplicates.near_duplicates(odd_documents, 4, 85)
    assert doubled.count() == odd_documents.count()
    assert {r["doc_id"]: r["component_id"] for r in doubled.collect()} == root | {None: None}
    assert near_duplicates.near_duplicates(no_documents).count() == 0


def test_large_regions_find_all_links():
    pick = np.random.default_rng(0)
    sets = []
    for _ in range(12):
        base = pick.choice(10**6, 60, replace=False)
        for _ in range(40):
            other = base.copy()
            other[: pick.integers(0, 12)] = pick.choice(10**6, 60)[: 1][0]
            sets.append(np.unique(other).astype(np.uint64))
    region = near_duplicates.Region(np.array([len(s) for s in sets]), sets, 80)
    region.join(np.arange(len(sets)))
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(np.intersect1d(sets[a], sets[b]))
            if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both) and root[a] != root[b]:
                old, new = root[a], root[b]
                root = [new if r == old else r for r in root]
    assert len({(r, region.root[i]) for i, r in enumerate(root)}) == len(set(root)) == len(set(region.root.tolist()))


def test_quality_counts_and_verdicts(documents, odd_documents, no_documents):
    found = {r["document"]["doc_id"]: r for r in quality.quality_verdicts(documents).collect()}
    for r in documents.collect():
        text, w, got = r["text"] or "", words(r["text"], lower=False), found[r["doc_id"]]
        windows = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        repeated = {i + k for i in range(len(w) - 4) if windows[tuple(w[i : i + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if words(line)]
        expected = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected
        assert got["base_failed"] == (len(w) < 10 or 5 * len(repeated) > len(w))
        assert not (got["base_failed"] and got["kept"])
    assert quality.quality_verdicts(odd_documents).count() == odd_documents.count()
    assert quality.quality_verdicts(no_documents).count() == 0


def test_votes_tell_good_from_bad():
    pick = random.Random(1)
    rules = lambda good: tuple((1 if good == (pick.random() < 0.85) else -1) if pick.random() < 0.7 else 0 for _ in range(7))
    truth = [pick.random() < 0.8 for _ in range(4000)]
    cast = [rules(good) for good in truth]
    good, weights = quality.rule_accuracies(list(Counter(cast).items()))
    right = sum((quality.posterior(c, good, weights) > 0.5) == t for c, t in zip(cast, truth, strict=True))
    assert abs(good - 0.8) < 0.05 and right > 0.95 * len(truth)


def test_scores(documents, odd_documents, no_documents, block_bytes):
    texts = {r["doc_id"]: [*words(r["text"]), None] for r in documents.collect()}
    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in texts}
    count = Counter(t for i, w in texts.items() if not held_out[i] for t in w)
    total = sum(count.values())
    arcs = Counter(p for i, w in texts.items() if not held_out[i] for p in zip(["", *w], w, strict=False))
    states, followers = Counter(), Counter(before for before, _ in arcs)
    for (before, _), n in arcs.items():
        states[before] += n
    alone = lambda t: (count[t] + 0.5) / (total + 0.5 * (len(count) + 1))
    weight = lambda a, t: (max(arcs[a, t] - 0.75, 0) + 0.75 * followers[a] * alone(t)) / states[a] if states[a] else alone(t)
    assert all(sum(weight(a, t) for t in [*count, "unknown word"]) == pytest.approx(1) for a in list(states)[:20])
    found = by_id(scoring.text_scores(documents))
    for i, tokens in texts.items():
        base = sum(math.log10(alone(t)) for t in tokens)
        r = found[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held_out[i], len(tokens), sum(t in count for t in tokens), total)
        assert r["base_score"] == pytest.approx(base)
        assert r["score"] == pytest.approx(sum(math.log10(weight(a, t)) for a, t in zip(["", *tokens], tokens, strict=False)), rel=1e-4)
    assert scoring.text_scores(odd_documents).count() == odd_documents.count()
    assert scoring.text_scores(no_documents).count() == 0


def test_word_pairs_seen_once_count(spark):
    held_out = [i for i in range(40) if zlib.crc32(str(i).encode()) % 5 == 1]
    learned = next(i for i in range(40) if i not in held_out)
    rows = [(learned, "red green blue"), (held_out[0], "red green blue"), (held_out[1], "blue green red")]
    found = by_id(scoring.text_scores(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found[held_out[0]]["base_score"] == pytest.approx(found[held_out[1]]["base_score"])
    assert found[held_out[0]]["score"] > found[held_out[1]]["score"] + 0.1


def test_model_beats_word_frequencies_on_held_out_texts(spark, mid_dir):
    scored = scoring.text_scores(spark.read.parquet(f"{mid_dir}/documents.parquet")).filter("held_out")
    assert scored.agg(F.sum("score") > F.sum("base_score")).first()[0]


def test_classifier_on_held_out_labels(spark, small_dir, odd_documents, no_documents):
    read = lambda name: spark.read.parquet(f"{os.path.dirname(small_dir)}/sf0.1/{name}.parquet")
    labels = read("labels")
    scored = classifier.quality_scores(read("documents"), labels).filter("held_out").join(labels, "doc_id")
    assert scored.filter("predicted = quality").count() > 0.97 * scored.count()
    scores = classifier.quality_scores(odd_documents, labels)
    assert scores.count() == scores.filter("score between 0 and 1").count() == odd_documents.count()
    assert classifier.quality_scores(no_documents, labels.limit(0)).count() == 0


def test_machine_equals_the_sum_over_all_pairs():
    pick = np.random.default_rng(0)
    machine = classifier.FactorisationMachine(0.3, pick.normal(size=classifier.N_FEATURES), pick.normal(size=(classifier.N_FEATURES, 3)))
    feature, value = pick.choice(classifier.N_FEATURES, 9, replace=False), pick.normal(size=9)
    pairs = sum(machine.factors[feature[i]] @ machine.factors[feature[j]] * value[i] * value[j] for i in range(9) for j in range(i))
    assert machine.sums((feature, value, np.array([0, 9])))[0][0] == pytest.approx(0.3 + machine.weights[feature] @ value + pairs)


def test_curve_and_shards(spark, documents, odd_documents, no_documents):
    cells = spark.range(4096).select(*[F.shiftright("id", 4 * i).bitwiseAND(F.lit(15)).alias(c) for i, c in enumerate("xyz")])
    path = cells.withColumn("at", sharding.hilbert_index([F.col(c) for c in "xyz"], 4)).orderBy("at").collect()
    assert [r["at"] for r in path] == list(range(4096))
    assert all(sum(abs(a[c] - b[c]) for c in "xyz") == 1 for a, b in zip(path, path[1:], strict=False))
    rows = sharding.hilbert_shards(odd_documents).collect()
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(8)}
    assert len(rows) == odd_documents.count() and all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.hilbert_shards(no_documents).count() == 0


def test_shards_hold_whole_documents_in_order(spark, odd_documents, tmp_path):
    path = str(tmp_path / "shards")
    rows = sharding.hilbert_shards(odd_documents, 5, path).collect()
    assert Counter(r["document"] for r in rows) == Counter(odd_documents.collect())
    slots = {(r["shard"], r["slot"]): r for r in rows}
    cells = [slots[at]["cell"] for at in sorted(slots)]
    assert len(slots) == len(rows) and cells == sorted(cells)
    for shard in range(5):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        stored = [r["document"] for f in files for r in spark.read.parquet(str(f)).collect()]
        assert stored == [slots[at]["document"] for at in sorted(slots) if at[0] == shard]


def test_filters_on_language_and_source_skip_files(spark, tmp_path):
    names = {"lang": ["de", "en", "es", "fr"], "source": [f"site {i}" for i in range(9)]}
    rows = [(i, "word " * (i % 50), names["lang"][i % 4 if i % 3 else 1], names["source"][i % 9 if i % 5 else 7]) for i in range(3000)]
    path = str(tmp_path / "shards")
    sharding.hilbert_shards(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), 16, path).count()
    stored = spark.read.parquet(path).groupBy(F.input_file_name())
    for column, values in names.items():
        ranges = stored.agg(F.min(f"document.{column}").alias("low"), F.max(f"document.{column}").alias("high")).collect()
        read = {v: sum(r["low"] <= v <= r["high"] for r in ranges) for v in values}
        assert max(read.values()) < len(ranges) and sum(read.values()) <= len(values) * len(ranges) / 2


def test_tiling_finds_reordered_passages(spark, odd_documents, no_documents):
    pick = random.Random(3)
    item = [f"w{pick.randint(0, 999)}" for _ in range(40)]
    text = " ".join(["start", *item[20:], "middle", *item[:20], "end"]).upper()
    docs = spark.createDataFrame([(1, text), (2, " ".join(item[:12])), (3, None), (4, "one two")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "one two"), (None, "")], "item_id long, text string")
    assert sorted(map(tuple, tiling.benchmark_leaks(docs, benchmark).collect())) == [(1, 7, 40, 40, 2), (4, 9, 2, 2, 1)]
    longer = docs.select("doc_id", F.concat(F.lit("zero "), "text", F.lit(" three")).alias("text"))
    assert sorted(map(tuple, tiling.benchmark_leaks(longer, benchmark).collect())) == [(1, 7, 40, 40, 2), (4, 9, 2, 2, 1)]
    assert tiling.benchmark_leaks(odd_documents, benchmark.limit(0)).count() == 0
    assert tiling.benchmark_leaks(no_documents, benchmark).count() == 0


def test_many_items_with_one_opening(spark):
    opening = " ".join(f"o{k}" for k in range(8))
    items = [(i, f"{opening} " + " ".join(f"i{i}w{k}" for k in range(20))) for i in range(8000)]
    docs = spark.createDataFrame([(i, f"{opening} and more {items[i][1] if i < 3 else ''}") for i in range(300)], "doc_id long, text string")
    found = tiling.benchmark_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(0, 0), (1, 1), (2, 2)]


def test_very_long_words():
    counter = pieces.PieceCounter([b"ab", b"a", b"b", b"abcd", b" "], b" ")
    words = [b"ab" * 1_000_000, b"abc", b"abcdab", *[b"abab"] * 20]
    data, ends = np.frombuffer(b"".join(words), np.uint8), np.cumsum([len(w) for w in words])
    assert counter.count(data, ends - [len(w) for w in words], ends).tolist() == [1_000_001, 1, 3, *[3] * 20]


def test_a_label_counts_once_however_often_its_document_is_there(spark, odd_documents):
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    once, often = (classifier.training_rows(d, labels, 40) for d in (odd_documents.distinct(), odd_documents.unionByName(odd_documents)))
    assert len(once) == len(often) <= 40


def test_piece_counts_match_greedy_search(documents, odd_documents, no_documents):
    pick = random.Random(2)
    vocabulary = {bytes(pick.choices(b"abcde", k=pick.randint(1, 4))) for _ in range(60)} | {b" a", b" ", b"a", b"b", b"c", b"d", b"e"}

    def greedy(word):
        n = 0
        while word:
            size = next((k for k in range(4, 0, -1) if word[:k] in vocabulary and k <= len(word)), 0)
            if not size:
                return 1
            n, word = n + 1, word[size:]
        return n

    found = by_id(pieces.piece_counts(documents, sorted(vocabulary)))
    for r in documents.collect():
        w = [b" " + x.encode() for x in words(r["text"], lower=False)]
        assert (found[r["doc_id"]]["n_words"], found[r["doc_id"]]["n_pieces"]) == (len(w), sum(map(greedy, w)))
    assert pieces.piece_counts(odd_documents, [b"a"]).count() == odd_documents.count()
    assert pieces.piece_counts(no_documents, []).count() == 0
