"""Frequent page paths: the unbroken sequences of pages that many sessions take.

Every part of a frequent path is frequent too.  So paths grow by one page at a time,
and a longer one is only counted where its beginning and its end were frequent.
Sessions that went through the same pages in the same order are counted as one row.
"""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.config import checkpoint_root
from basketry.operators.clickstream import sorted_views
from basketry.operators.normalize import distinct_copies


def page_sequences(sessions: DataFrame) -> DataFrame:
    """``pages, sessions, converted``: the different page sequences and how many sessions had each.

    Views are in order of time, those without a valid one last, then of their place in the list.
    """
    pages = F.coalesce(F.transform(sorted_views(), lambda v: v["page_type"]), F.array().cast("array<string>"))
    each = distinct_copies(sessions.select("session_id", pages.alias("pages"), "conversion_status"))
    bought = F.count_if(F.col("conversion_status") == "converted")
    return each.groupBy("pages").agg(F.count("*").alias("sessions"), bought.alias("converted"))


def with_known_parts(found: DataFrame, known: DataFrame, length: int) -> DataFrame:
    """The paths whose beginning and end of ``length`` pages are among the ``known`` ones.

    These are few, and each is part of very many paths, so every task gets them all.
    """
    known = F.broadcast(known.select(F.col("path").alias("part")))
    for part in (F.slice("path", 1, length), F.slice("path", 2, length)):
        found = found.join(known, part == F.col("part"), "left_semi")
    return found


def frequent_page_paths(sessions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """All paths of at least ``min_share`` of the sessions: ``path, length, sessions, converted, conversion_rate``.

    A path is one or more pages that directly follow each other.  It counts once for
    each session in which it occurs.  A view without a page type belongs to no path.
    There are at most (longest session / ``min_share``) paths of each length, so the
    ones found so far are few however many sessions there are.
    """
    checkpoint_root(sessions.sparkSession)
    sequences = page_sequences(sessions).checkpoint()
    n_sessions = sequences.agg(F.coalesce(F.sum("sessions"), F.lit(0))).first()[0]
    least = (Decimal(str(min_share)) * n_sessions).to_integral_value(ROUND_CEILING)
    levels: list[DataFrame] = []
    while not levels or not levels[-1].isEmpty():
        length = len(levels) + 1
        starts = F.sequence(F.lit(1), F.size("pages") - length + 1)
        parts = F.array_distinct(F.transform(starts, lambda i: F.slice("pages", i, length)))
        found = (
            sequences.where(F.size("pages") >= length)
            .select(F.explode(parts).alias("path"), "sessions", "converted")
            .where(~F.exists("path", lambda page: page.isNull()))
        )
        if levels:
            found = with_known_parts(found, levels[-1], length - 1)
        counted = found.groupBy("path").agg(F.sum("sessions").alias("sessions"), F.sum("converted").alias("converted"))
        levels.append(counted.where(F.col("sessions") >= F.lit(least)).checkpoint())
    return reduce(DataFrame.unionByName, levels).select(
        "path", F.size("path").alias("length"), "sessions", "converted", (F.col("converted") / F.col("sessions")).alias("conversion_rate")
    )
