"""The corpus operators applied to whole tables of a corpus folder.

Every function takes ``(spark, root)``, reads ``{root}/<table>.parquet`` and
returns one result table.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import (decontamination, near_duplicates, page_text, piece_encoding, quality_model,
                           quality_rules, repeated_passages, secret_scan, sharding, source_mixing,
                           training_order)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Per document: text counts, the basic checks and the verdict of the quality rules."""
    rated = quality_rules.rate_texts(_table(spark, root, "documents").select("doc_id", "text", "lang"))
    return rated.select(
        "doc_id", *[F.col(f"quality.{c}").alias(c) for c in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            "kept", "failed_rules")])


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Each document's place in 24 shards of near-equal bytes that keep equal texts together."""
    placed = sharding.shard_directory(_table(spark, root, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources, weighing 1, 2 and 3 in turn, takes of each document."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "source")
    return source_mixing.draw_mix(docs).select("doc_id", "mix.*")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, by two-word shingles that overlap by 80%."""
    docs = _table(spark, root, "documents")
    return near_duplicates.near_duplicates(docs, shingle_words=2, percent=80).drop("text_key")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain an item of the benchmark, with the share of its shingles found."""
    leaks = decontamination.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return leaks.drop("text_key").withColumn("containment", F.col("n_found") / F.col("n_shingles"))


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 50 words that earlier documents have."""
    marked, trimmed = repeated_passages.repeated_passages(_table(spark, root, "documents"))
    cut = trimmed.select("row", "n_removed", F.sha2("kept_text", 256).alias("kept_digest"))
    rows = marked.join(cut, "row", "left")
    return rows.select(
        "doc_id", "n_words",
        F.when(F.col("copied"), F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(F.col("copied"), F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_digest", "digest"))
        .alias("kept_sha256"))


def credential_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts, digest and places of the credentials in every document."""
    found = secret_scan.scan_secrets(_table(spark, root, "documents"))
    orders = F.transform("base", lambda s: s["order"])
    count = [F.size(F.filter(orders, lambda x: x == secret_scan.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
             for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *count, F.sha2(secret_scan.spans_text(F.col("base")), 256)
                        .alias("base_sha256"), secret_scan.spans_text(F.col("spans")).alias("spans"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A learned quality score for every document."""
    return quality_model.score_quality(_table(spark, root, "documents"), _table(spark, root, "labels"))


def training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token sequences in training order.

    The vocabulary is the file ``byte_bpe_50k.tiktoken`` in the folder named by TOKENIZER_DIR.
    """
    ranks = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()
    return training_order.training_shards(_table(spark, root, "documents"), ranks, end=50_256)


def main_page_text(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page."""
    return page_text.extract_text(_table(spark, root, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def piece_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded as pieces and decoded again: the number of ids, and digests of ids and text.

    The model is the file ``piece_bpe_32k.model`` in the folder named by TOKENIZER_DIR.
    """
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    encoded = piece_encoding.encode_texts(_table(spark, root, "documents"), model)
    return piece_encoding.decode_ids(encoded, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
