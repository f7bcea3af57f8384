"""Document quality from rules that vote, weighed by how accurate each proves.

Every rule votes for a document, against it or abstains.  No labels are
needed: expectation-maximisation finds the rule accuracies under which the
votes of all documents are likeliest, and each document gets the posterior
probability of being good.  One doubtful measure then no longer rejects a
document that all other rules support.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.text import WHITE_SPACE, let, whole_text, words

SYMBOLS = "#*$%&|<>"
WINDOW = 5


def window_hashes(found: Column) -> Column:
    """A hash of every window of five words, from hashes of two and of four."""
    after = lambda values, n: F.slice(values, F.lit(n + 1), F.greatest(F.size(values) - n, F.lit(0)))
    join = lambda a, b: F.zip_with(a, b, lambda x, y: F.xxhash64(x, y))
    fours = let(join(found, after(found, 1)), lambda pairs: join(pairs, after(pairs, 2)))
    return F.slice(join(fours, after(found, 4)), F.lit(1), F.size(found) - WINDOW + 1)


def repeated_words(found: Column) -> Column:
    """Words inside a window of five that the text holds at least twice."""

    def covered(hashes: Column) -> Column:
        by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
        starts = let(by_hash, lambda s: F.filter(s, lambda x, k: same(x, F.get(s, k + 1)) | ((k > 0) & same(x, F.get(s, k - 1)))))
        new = lambda s: F.transform(s, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - x, F.lit(WINDOW))))
        return F.aggregate(let(F.sort_array(F.transform(starts, lambda x: x["i"])), new), F.lit(0), lambda a, b: a + b)

    some = let(window_hashes(found), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(F.size(found) <= WINDOW, 0).otherwise(some)


def measures(documents: DataFrame) -> DataFrame:
    """Each ``document`` as a struct, with counts over its whole text, all 0 for a null text."""
    text = whole_text(documents["text"])
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, WHITE_SPACE, "")) > 0)
    by_words = lambda w: F.struct(
        F.size(w).alias("n_words"),
        F.length(F.array_join(w, "")).alias("word_chars"),
        repeated_words(w).alias("n_repeat_words"),
        F.size(F.array_distinct(w)).alias("n_distinct_words"),
    )
    return documents.select(
        F.struct(*[documents[c] for c in documents.columns]).alias("document"),
        let(words(text), by_words).alias("w"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))).alias("l"),
    ).select("document", "w.*", "n_symbols", "l.*")


def votes() -> dict[str, Column]:
    """Each rule's vote on the measures: 1 for, -1 against, 0 to abstain.

    A rule that looks for a fault abstains where it finds none, as freedom
    from one fault says little about the others.  The limits are common ones
    for web text.
    """
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    vote = lambda against, favour=F.lit(False): F.when(against, -1).when(favour, 1).otherwise(0)
    length, distinct = share("word_chars", "n_words"), share("n_distinct_words", "n_words")
    return {
        "symbols_in_text": vote(share("n_symbols", "word_chars") > 0.05),
        "symbols_by_word": vote(share("n_symbols", "n_words") > 0.2),
        "repeated_passages": vote(share("n_repeat_words", "n_words") > 0.2),
        "repeated_lines": vote(share("n_dup_lines", "n_lines") > 0.5),
        "word_variety": vote(distinct < 0.2, distinct > 0.5),
        "word_length": vote((length < 3) | (length > 10), (length > 4) & (length < 7)),
        "text_length": vote(F.col("n_words") < 10, F.col("n_words") >= 50),
    }


VOTES = (-1, 0, 1)
# Chances of each vote before any is counted: rules are taken to be right
# more often than wrong.
FIRST_GOOD, FIRST_BAD = (0.05, 0.35, 0.6), (0.5, 0.25, 0.25)


def rule_accuracies(patterns: list[tuple[tuple[int, ...], int]], steps: int = 200) -> tuple[float, list[dict[int, float]]]:
    """Fit the rules to all votes: the share of good documents, and what votes tell.

    ``patterns`` are the distinct vote patterns with their document counts.
    Expectation-maximisation estimates how often each rule votes each way on
    good and on bad documents.  A vote then adds the logarithm of the ratio of
    the two to the odds that a document is good; these are returned by rule.
    The first chances count as one document of each kind.
    """
    n_rules = len(patterns[0][0]) if patterns else 0
    total = sum(n for _, n in patterns)
    tells = lambda on_good, on_bad: {v: math.log(g / b) for v, g, b in zip(VOTES, on_good, on_bad, strict=True)}
    good, weights = 0.8, [tells(FIRST_GOOD, FIRST_BAD)] * n_rules
    for _ in range(steps if total else 0):
        shared = [(cast, n * (p := posterior(cast, good, weights)), n * (1 - p)) for cast, n in patterns]
        n_good = sum(g for _, g, _ in shared)
        good = (n_good + 1) / (total + 2)
        chances = lambda j, kind, first, size: [
            (sum(x[kind] for x in shared if x[0][j] == v) + p) / (size + 1) for v, p in zip(VOTES, first, strict=True)
        ]
        weights = [
            tells(chances(j, 1, FIRST_GOOD, n_good), chances(j, 2, FIRST_BAD, total - n_good)) for j in range(n_rules)
        ]
    return good, weights


def posterior(cast: tuple[int, ...], good: float, weights: list[dict[int, float]]) -> float:
    """The probability that a document with these votes is good."""
    odds = math.log(good / (1 - good)) + sum(w[v] for v, w in zip(cast, weights, strict=True))
    return 1 / (1 + math.exp(-max(-700.0, min(700.0, odds))))


def quality_verdicts(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Measures, probability and verdict for every document.

    Columns: ``document`` (its columns as a struct), the measures, ``base_failed``, ``p_good`` and
    ``kept``.  A text of under ten words, or with more than a fifth of its
    words in repeated passages, fails outright, so null and empty texts are
    not kept; of the others, those with ``p_good`` of at least ``threshold``
    are.  Every row is judged on its own text: repeated rows stay, and an
    empty table gives no rows.  The vote patterns that reach Spark's driver
    are at most three to the number of rules.
    """
    rules = votes()
    measured = measures(documents)
    counted = measured.groupBy(*[v.cast("int").alias(name) for name, v in rules.items()]).count().collect()
    good, weights = rule_accuracies([(tuple(row)[:-1], row["count"]) for row in counted])
    tell = lambda vote, w: F.when(vote == 1, w[1]).when(vote == -1, w[-1]).otherwise(w[0])
    odds = reduce(
        lambda a, b: a + b, map(tell, rules.values(), weights), F.lit(math.log(good / (1 - good)))
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.withColumns({"base_failed": failed, "p_good": 1 / (1 + F.exp(-odds))}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("p_good") >= threshold)
    )
