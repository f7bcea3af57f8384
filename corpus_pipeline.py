"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and works on everything the stage
before it kept.  :func:`run` writes what a stage returns as a Parquet table in
the shared checkpoint folder and reads it again for the next one, so a lost
executor never sets the pipeline back by more than a stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.config import checkpoint_root
from basketry.llm import near_duplicates, packing, quality, repeats, tiling


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the voting quality rules keep; each row, repeated or not, has its own verdict.

    Null and empty texts have no words and go.
    """
    return quality.quality_verdicts(docs).filter("kept").select("document.*")


def with_row_keys(docs: DataFrame) -> DataFrame:
    """The documents with a key of their own as ``doc_id``, so that null and shared ids stay apart.

    Only rows that repeat an id and text share a key.  ``id`` holds the documents' ids.
    """
    return docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text", F.col("doc_id").alias("id"))


def without_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents but for those with these keys, given as ``doc_id``."""
    return docs.join(keys.select(F.col("doc_id").alias("_key")), F.xxhash64("doc_id", "text") == F.col("_key"), "left_anti")


def different_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Documents without an id come after all others.  Of rows that repeat an id and text, one stays.
    """
    keyed = with_row_keys(docs)
    classes = near_duplicates.near_duplicates(keyed).select("doc_id", "component_id").checkpoint()
    groups = classes.filter("doc_id != component_id").select("component_id").distinct()
    members = classes.join(groups, "component_id", "left_semi").join(keyed.select("doc_id", "id"), "doc_id").distinct()
    kept = members.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "doc_id")).alias("first")).select("first.doc_id")
    different = without_rows(docs, members.join(kept, "doc_id", "left_anti"))
    print_of = F.xxhash64("text")
    repeated = docs.groupBy(F.col("doc_id").alias("id"), print_of.alias("print")).count().filter("count > 1")
    if repeated.isEmpty():
        return different
    # Only rows that may repeat another are compared as a whole.
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (print_of == F.col("print"))
    single, several = different.join(repeated, same, "left_anti"), different.join(repeated, same, "left_semi")
    return single.unionByName(several.dropDuplicates(["doc_id", "text"]))


def unrepeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without the passages that occur in several places.

    A character of which only some bytes belong to such a passage goes too, and
    with it any replacement characters of that text.
    """
    kept = F.col("kept").cast("string")
    text = F.when(F.is_valid_utf8(kept), kept).otherwise(F.translate(F.make_valid_utf8(kept), "\ufffd", ""))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return repeats.without_repeats(docs).select(*[new.get(c, F.col(f"document.`{c}`") if c != "text" else text).alias(c) for c in docs.columns])


def unleaked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    leaks = tiling.benchmark_leaks(with_row_keys(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return without_rows(docs, leaks)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of fixed length, one row for each document piece.

    Null texts are packed as empty ones, and repeated rows each on their own.
    """
    return packing.pack_documents(docs, packing.tokenizer_definition())


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", different_documents),
    ("repeated passages", unrepeated_text),
    ("benchmark passages", unleaked_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
