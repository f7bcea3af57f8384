"""Secrets in text: rules for known forms, and a character network for the rest.

Three rules find values behind a name like ``password``, access keys and long
hexadecimal strings.  A convolutional network reads every other candidate, a
long unbroken string of key characters, together with the text around it.

The network looks at all characters of a candidate, however long it is: each
filter sums a weight for each of a few adjacent characters, and the highest sum
and the mean over the string are what counts.  It learns from findings that are
labelled by the rules in a bounded sample of documents.  As these often share
one style, random keys of other styles take their places in copies of them, and
the findings' values also stand in the surroundings of ordinary words.  Its
scores are calibrated on findings kept apart, and each kind of candidate has the
highest threshold that still recalls nearly all secrets among those.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.llm.text import whole_text

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
KINDS = ["assign", "access", "hex", "learned"]
AROUND = 16  # characters read on each side of a candidate

Span = tuple[int, int, int]  # start, place in KINDS, end


def rule_spans(text: str) -> list[Span]:
    """Matches of the three rules, each kind on its own."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    return spans + [(m.start(), 2, m.end()) for m in HEXADECIMAL.finditer(text)]


# --- the network ----------------------------------------------------------------

SYMBOLS = 129  # ASCII characters and one for all others
WIDTH, FILTERS = 5, 24
BLOCK = 1 << 16  # symbols whose filter values are held at once


@dataclass
class Windows:
    """Candidates with their surroundings, as one long row of symbols."""

    symbols: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, found: list[tuple[str, str, str]]) -> Windows:
        """Windows of ``before, value, after``; characters of the value have symbols of their own."""
        parts = [f"{b[-AROUND:].rjust(AROUND)}{v}{a[:AROUND].ljust(AROUND)}" for b, v, a in found]
        codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
        sizes = np.array([len(p) for p in parts], np.int64)
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
        place = np.arange(len(codes)) - np.repeat(starts, sizes)
        inside = (place >= AROUND) & (place < np.repeat(sizes, sizes) - AROUND)
        return cls(sizes=sizes, starts=starts, symbols=np.minimum(codes, SYMBOLS - 1).astype(np.int64) + SYMBOLS * inside)


@dataclass
class Network:
    """Filters over adjacent characters, pooled over the window and weighed."""

    filters: np.ndarray  # WIDTH x symbols x FILTERS
    offsets: np.ndarray
    weights: np.ndarray  # for the highest value and the mean of each filter
    bias: float
    slope: float = 1.0  # calibration: probability = logistic(slope * raw + shift)
    shift: float = 0.0
    thresholds: tuple[float, ...] = (1.0, 1.0)

    def values(self, symbols: np.ndarray) -> np.ndarray:
        """The filters' values at all places but the last few, where the filters do not fit."""
        n = len(symbols) - WIDTH + 1
        return np.maximum(sum(self.filters[k][symbols[k : k + n]] for k in range(WIDTH)) + self.offsets, 0)

    def features(self, w: Windows) -> np.ndarray:
        """Each filter's highest value and mean over every window."""
        highest, total = np.zeros((2, len(w.starts), FILTERS))
        padded = np.append(w.symbols, np.zeros(WIDTH - 1, np.int64))
        for low in range(0, len(w.symbols), BLOCK):
            values = self.values(padded[low : low + BLOCK + WIDTH - 1])
            first, last = np.searchsorted(w.starts, low, "right") - 1, np.searchsorted(w.starts, low + BLOCK)
            inner = np.maximum(w.starts[first:last] - low, 0)
            highest[first:last] = np.maximum(highest[first:last], np.maximum.reduceat(values, inner))
            total[first:last] += np.add.reduceat(values, inner)
        return np.hstack([highest, total / w.sizes[:, None]])

    def raw(self, w: Windows) -> np.ndarray:
        return self.features(w) @ self.weights + self.bias

    def probability(self, w: Windows) -> np.ndarray:
        return logistic(self.slope * self.raw(w) + self.shift)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fitted(found: list[tuple[str, str, str]], secret: np.ndarray, epochs: int = 8, batch: int = 64, rate: float = 0.02) -> Network:
    """Train on labelled ``before, value, after`` by adaptive gradient steps."""
    random = np.random.default_rng(0)
    net = Network(
        random.normal(0, 0.1, (WIDTH, 2 * SYMBOLS, FILTERS)), np.zeros(FILTERS), random.normal(0, 0.1, 2 * FILTERS), 0.0
    )
    parts = {"filters": net.filters, "offsets": net.offsets, "weights": net.weights}
    seen = {name: np.full(value.shape, 1e-6) for name, value in parts.items()}
    for _ in range(epochs):
        order = random.permutation(len(found))
        for chosen in np.split(order, range(batch, len(order), batch)):
            w = Windows.of([found[i] for i in chosen])
            features = net.features(w)
            values = net.values(np.append(w.symbols, np.zeros(WIDTH - 1, np.int64)))
            error = (logistic(features @ net.weights + net.bias) - secret[chosen]) / len(chosen)
            back = error[:, None] * net.weights
            owner = np.repeat(np.arange(len(chosen)), w.sizes)
            # The highest value passes its error to one place, the mean to all.
            is_highest = values == features[owner, :FILTERS]
            shares = np.add.reduceat(is_highest, w.starts)
            slope = back[owner, :FILTERS] * is_highest / shares[owner] + back[owner, FILTERS:] / w.sizes[owner, None]
            slope *= values > 0
            steps = {"filters": np.zeros_like(net.filters), "offsets": slope.sum(axis=0), "weights": error @ features}
            for k in range(WIDTH):
                np.add.at(steps["filters"][k], w.symbols[k:], slope[: len(slope) - k])
            for name, step in steps.items():
                seen[name] += 0.05 * (step**2 - seen[name])
                parts[name] -= rate * step / np.sqrt(seen[name] + 1e-8)
            net.bias -= rate * float(error.sum())
    return net


def style(value: str) -> int:
    """0 for strings with digits, 1 for those without; each has a threshold of its own."""
    return int(not any(c.isdigit() for c in value))


def calibrated(net: Network, found: list[tuple[str, str, str]], secret: np.ndarray, recall: float) -> Network:
    """Fit probabilities to labelled findings the network has not seen, and set its thresholds.

    Each threshold is the highest that recalls the share ``recall`` of the secrets of its
    style, and one half at least.  A style without secrets is never reported.
    """
    raw = net.raw(Windows.of(found))
    scale = float(np.std(raw)) or 1.0
    x, y = raw / scale, secret * (1 - 2e-3) + 1e-3
    slope, shift = 1.0, 0.0
    for _ in range(50):  # Newton's method for the two parameters
        p = logistic(slope * x + shift)
        w = p * (1 - p) + 1e-9
        gradient = np.array([((p - y) * x).sum(), (p - y).sum()])
        curve = np.array([[(w * x * x).sum(), (w * x).sum()], [(w * x).sum(), w.sum()]]) + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, gradient)
        slope, shift = slope - float(np.clip(step[0], -2, 2)), shift - float(np.clip(step[1], -2, 2))
    net.slope, net.shift = slope / scale, shift
    p, kind = logistic(slope * x + shift), np.array([style(v) for _, v, _ in found])
    limits = []
    for k in (0, 1):
        mine = np.sort(p[(kind == k) & (secret == 1)])
        limits.append(max(0.5, float(mine[int((1 - recall) * len(mine))])) if len(mine) else 2.0)
    net.thresholds = tuple(limits)
    return net


# --- labelled findings ------------------------------------------------------------

LABELLED = "before string, value string, after string, secret int"
ALPHABETS = ["0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"]


def candidates(text: str, taken: list[Span]) -> Iterator[tuple[int, int]]:
    """Long unbroken strings that share no character with a rule's match."""
    taken, at = sorted(taken), 0
    reached = 0
    for m in CANDIDATE.finditer(text):
        while at < len(taken) and taken[at][0] < m.end():
            reached, at = max(reached, taken[at][2]), at + 1
        if reached <= m.start():
            yield m.start(), m.end()


def labelled_findings(documents: DataFrame, sample: int = 20_000, findings: int = 4_000) -> DataFrame:
    """Strings that rules call secret or that no rule knows, with their surroundings: ``before, value, after, secret``.

    They come from about ``sample`` documents, chosen by a hash of id and text.  At
    most ``findings`` different ones of each label are returned, none longer than 1,000
    characters.
    """
    share = sample / max(documents.count(), sample)
    chosen = documents.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) < share * (1 << 20))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0).to_pylist():
                spans = rule_spans(text)
                named = [(m.start(2), m.end(2), 1) for m in ASSIGNED.finditer(text) if len(m[2]) >= 12]
                named += [(start, end, 1) for start, kind, end in spans if kind == 1]
                for a, b, secret in named + [(a, b, 0) for a, b in candidates(text, spans)]:
                    rows.append((text[max(a - AROUND, 0) : a], text[a:b], text[b : b + AROUND], secret))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            kinds = [pa.string()] * 3 + [pa.int32()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["before", "value", "after", "secret"])

    found = chosen.select(whole_text("text")).mapInArrow(find, LABELLED).filter(F.length("value") <= 1000).distinct()
    first = lambda label: found.filter(F.col("secret") == label).orderBy(F.xxhash64("before", "value", "after")).limit(findings)
    return first(0).unionByName(first(1))


def varied(found: list[tuple[str, str, str, int]]) -> tuple[list[tuple[str, str, str]], np.ndarray]:
    """The findings, and strings of other styles in their places.

    Random strings over the alphabets that keys are written in are secrets.  Ordinary
    words joined by signs, groups of digits and one character many times are not.
    """
    random = np.random.default_rng(1)
    rows = [((b, v, a), s) for b, v, a, s in found]
    ordinary = [x for x, s in rows if not s]
    secrets = [x for x, s in rows if s]
    places = ordinary + secrets
    for i in range(len(places)):
        before, _, after = places[int(random.integers(len(places)))]
        if secrets and i % 4 == 0:
            value = secrets[int(random.integers(len(secrets)))][1]
        else:
            value = "".join(random.choice(list(ALPHABETS[i % 3]), int(random.integers(16, 65))))
        rows.append(((before, value, after), 1))
        if i % 4 == 0:
            words = [ordinary[int(random.integers(len(ordinary)))][1][:9] if ordinary else "word" for _ in range(3)]
            groups = [str(random.integers(10, 2100)) for _ in range(6)]
            sign = random.choice(list("-_/="))
            plain = [sign.join(words), sign.join(groups), str(random.choice(list("=-_x0aA"))) * int(random.integers(16, 80))]
            rows.append(((before, plain[i // 4 % 3], after), 0))
    return [x for x, _ in rows], np.array([s for _, s in rows], float)


def trained(findings: DataFrame, recall: float = 0.98) -> Network | None:
    """A network from at most a few thousand labelled findings; none without findings."""
    rows = sorted(map(tuple, findings.collect()))
    if not rows:
        return None
    found, secret = varied(rows)
    apart = np.arange(len(found)) % 4 == 3
    pick = lambda mask: ([found[i] for i in np.flatnonzero(mask)], secret[mask])
    if not apart.any():
        return None
    return calibrated(fitted(*pick(~apart)), *pick(apart), recall)


# --- scanning ----------------------------------------------------------------------


def learned_spans(texts: list[str], known: list[list[Span]], net: Network, batch: int = 2048) -> None:
    """Add to each text's spans the candidates that the network takes for secrets."""
    waiting: list[tuple[int, int, int]] = []

    def judge() -> None:
        found = [(texts[i][max(a - AROUND, 0) : a], texts[i][a:b], texts[i][b : b + AROUND]) for i, a, b in waiting]
        for (i, a, b), (_, value, _), p in zip(waiting, found, net.probability(Windows.of(found)), strict=True):
            if p >= net.thresholds[style(value)]:
                known[i].append((a, 3, b))
        waiting.clear()

    for i, text in enumerate(texts):
        for a, b in candidates(text, known[i]):
            waiting.append((i, a, b))
            if len(waiting) == batch:
                judge()
    if waiting:
        judge()


def secret_spans(documents: DataFrame, findings: DataFrame | None = None, recall: float = 0.98) -> DataFrame:
    """Secrets of each document: ``document, spans``.

    ``spans`` lists ``kind, start, end`` (characters, end exclusive) by start and
    kind.  Kinds are ``assign``, ``access`` and ``hex`` for the rules and ``learned`` for
    the network, which adds candidates that no rule's match touches.  It learns
    from ``findings`` (``before, value, after, secret``), by default those of
    :func:`labelled_findings`.  Null and empty texts have no secrets.  Every row,
    repeated or not, has its own result.  ``document`` holds all other columns,
    whatever their names.  An empty table gives no rows.
    """
    net = trained(labelled_findings(documents) if findings is None else findings, recall)
    shared = documents.sparkSession.sparkContext.broadcast(net)
    others = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"])
    rows = documents.select(others.alias("document"), whole_text("text").alias("text"))
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    arrow_span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found = [rule_spans(text) for text in texts]
            if shared.value:
                learned_spans(texts, found, shared.value)
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(each)] for each in found]
            yield pa.record_batch([batch.column("document"), pa.array(spans, arrow_span)], ["document", "spans"])

    return rows.mapInArrow(scan, T.StructType([rows.schema["document"]]).add("spans", T.ArrayType(span, False)))


def span_digest(found: DataFrame) -> DataFrame:
    """Counts of each document's rule matches, a digest of them, and all spans as text."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "document.doc_id",
        *map(count, KINDS[:3]),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != KINDS[3])), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
