"""Wide rows are shuffled once, however large their tables are."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from test_plans import plan_text

from basketry import schemas
from basketry.operators import erasure, normalize, page_paths
from basketry.operators.normalize import placed_copies
from basketry.plans import jobs


@pytest.fixture
def large(spark):
    """Joins are planned as for tables of which none is small."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def sessions(spark):
    """Made-up sessions, each delivered twice."""
    ids = spark.range(20).select((F.col("id") % 10).cast("string").alias("id"))
    known = {"session_id": F.col("id"), "user_id": F.concat(F.lit("u"), F.col("id"))}
    return ids.select(*[known.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in schemas.SESSIONS])


def last_exchange(df) -> str:
    return re.search(r"Exchange .*", plan_text(df).split("== Physical Plan ==")[1])[0]


def test_sessions_with_maps_are_placed_once(sessions):
    placed = placed_copies(sessions, "user_id", "session_id", ranges=True)
    assert "rangepartitioning" in last_exchange(placed) and placed.count() == 10


def test_exported_files_are_compressed(spark, sessions, tmp_path):
    jobs.write_json_chunks(sessions, str(tmp_path / "out"), 5)
    names = [f.name for f in (tmp_path / "out").glob("part-*")]
    assert names and all(name.endswith(".json.gz") for name in names)
    assert spark.read.schema(schemas.SESSIONS).json(str(tmp_path / "out")).count() == 20


def test_erasing_users_leaves_other_sessions_in_place(sessions, large):
    kept = erasure.without_ids(sessions, "session_id", sessions.where("user_id = 'u1'").select("session_id"), ["u1"])
    assert "SortMergeJoin" not in plan_text(kept) and kept.count() == 18


def test_paths_are_not_dealt_by_their_few_parts(spark, large):
    paths = lambda *rows: spark.createDataFrame([(list(r),) for r in rows], "path array<string>")
    found = page_paths.with_known_parts(paths("ab", "bc", "ba"), paths("a", "b"), 1)
    assert "SortMergeJoin" not in plan_text(found) and sorted(r.path for r in found.collect()) == [["a", "b"], ["b", "a"]]


def added(a, b):
    return a.unionByName(b).groupBy("step", "key").agg(F.sum("n").alias("n"))


@pytest.mark.parametrize("ranges", [False, True])
def test_large_tables_are_sorted_in_more_parts(spark, monkeypatch, ranges):
    monkeypatch.setattr(normalize, "SORTED_ROWS", 10)
    rows = spark.range(400).select((F.col("id") % 200).cast("string").alias("id"), F.lit("x").alias("text"))
    placed = placed_copies(rows, "id", ranges=ranges)
    assert placed.rdd.getNumPartitions() == 40 and placed.count() == 200
