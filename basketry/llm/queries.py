"""The operations applied to the whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import classifier, infilling, near_duplicates, packing, pieces, quality, repeats, scoring, secrets, sharding, tiling
from basketry.llm.text import whole_text


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    packed = packing.pack_documents(table(spark, sf_dir, "documents"), packing.tokenizer_definition())
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def voted_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures, probability and verdict of every document."""
    count = lambda name: F.col(name).cast("long").alias(name)
    return quality.quality_verdicts(table(spark, sf_dir, "documents")).select(
        "document.doc_id",
        *map(count, ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]),
        "base_failed",
        "kept",
        "p_good",
    )


def learned_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of every document, learned from the labels."""
    return classifier.quality_scores(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))


def curve_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's place in eight shards of equal row counts along the curve."""
    text = whole_text(F.col("document.text"))
    return sharding.hilbert_shards(table(spark, sf_dir, "documents")).select(
        "document.doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def leaked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold most of a benchmark item, with the item."""
    return tiling.benchmark_leaks(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def word_piece_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return pieces.piece_counts(table(spark, sf_dir, "documents"), pieces.byte_vocabulary())


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classes of documents that share 85% of their four-word shingles."""
    return near_duplicates.near_duplicates(table(spark, sf_dir, "documents"), size=4, percent=85)


def unrepeated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every document without repeated passages, as counts and a digest."""
    return repeats.without_repeats(table(spark, sf_dir, "documents")).select(
        "document.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probabilities of all documents under a model of four in five of them."""
    return scoring.text_scores(table(spark, sf_dir, "documents"))


def infilling_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with digests of the output and of the text rebuilt from it."""
    found = infilling.fill_in_middle(table(spark, sf_dir, "documents"))
    return found.select(
        "document.doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.original_text(F.col("form"), F.col("output")), 256).alias("restored_sha256"),
    )


def found_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document, found by rules and by a network trained on the rules' findings."""
    return secrets.span_digest(secrets.secret_spans(table(spark, sf_dir, "documents")))
