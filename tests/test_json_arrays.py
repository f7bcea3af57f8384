"""JSON arrays read in many ranges give the rows that a plain reader gives, or an error."""

from __future__ import annotations

import json
import tracemalloc

import pyarrow as pa
import pytest

from basketry.sources.json_arrays import DamagedFile, read_json_arrays, summaries
from basketry.sources.tables import ShopTables

SCHEMA = "id long, text string, tags array<struct<n:long,t:string>>, more map<string,struct<q:long>>"
# Texts made up to hold what a reader may take for structure.
TEXTS = ['}, {"id": 9}', '\\', '\\"', '"\\\\"', "[]]}{", "é\n ", "", None, 'x}' * 50, '"' * 7]


@pytest.fixture
def records():
    return [
        {"id": i, "text": TEXTS[i % len(TEXTS)], "tags": [{"n": k, "t": TEXTS[k]} for k in range(i % 7)], "more": {"a}": {"q": i}}}
        for i in range(400)
    ]


@pytest.fixture
def small_ranges(spark):
    """Ranges of a few kilobytes, so that objects and texts lie across them."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = [spark.conf.get(n) for n in names]
    spark.conf.set(names[0], "4000")
    spark.conf.set(names[1], "1")
    yield
    for name, value in zip(names, before, strict=True):
        spark.conf.set(name, value)


@pytest.mark.parametrize("indent", [None, 2])
def test_ranges_give_all_records(spark, tmp_path, records, small_ranges, indent):
    for name, part in (("a", records[:250]), ("b", records[250:]), ("c", [])):
        (tmp_path / f"{name} é.json").write_text(json.dumps(part, indent=indent, ensure_ascii=bool(indent)), encoding="utf-8")
    found = read_json_arrays(spark, f"{tmp_path}/*.json", spark.createDataFrame([], SCHEMA).schema)
    assert found.rdd.getNumPartitions() > 5
    rows = sorted((r.asDict(recursive=True) for r in found.collect()), key=lambda r: r["id"])
    assert rows == records


@pytest.mark.parametrize("damage", ["cut", "inside a text", "empty", "no objects", "two arrays"])
def test_damaged_files_raise_an_error(spark, tmp_path, records, damage):
    text = json.dumps(records)
    damaged = {"cut": text[:-1], "inside a text": text[: text.index("[]]") + 1], "empty": "", "no objects": "[1, 2]", "two arrays": text + "\n7"}
    (tmp_path / "a.json").write_text(damaged[damage])
    with pytest.raises(Exception, match="DamagedFile|whole JSON array|is empty|other than objects"):
        read_json_arrays(spark, f"{tmp_path}/a.json", spark.createDataFrame([], SCHEMA).schema).collect()


def test_long_texts_are_summed_up_in_a_few_times_their_size():
    texts = pa.array(['{"text": "' + "x" * 100_000 + '"'] * 100)
    rows = pa.record_batch([pa.array(["a.json"] * 100), pa.array([0] * 100), texts], ["file", "block", "value"])
    tracemalloc.start()
    found = list(summaries(iter([rows])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found[0].to_pylist() == [{"file": "a.json", "block": 0, "quotes": 400, "outside": 0, "inside": 0}]
    assert peak < 10 * rows.nbytes, peak / rows.nbytes


def test_other_tables_with_a_similar_name_are_left_out(spark, tmp_path):
    user = lambda i: json.dumps([{"user_id": i}])
    for name in ("users", "users_0", "users_12", "users_old", "users2"):
        (tmp_path / f"{name}.json").write_text(user(name))
    found = ShopTables(spark, str(tmp_path), "json-array").users
    assert {r["user_id"] for r in found.collect()} == {"users", "users_0", "users_12"}
