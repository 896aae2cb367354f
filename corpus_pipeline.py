"""A corpus pipeline: from raw documents to balanced shards of a clean, weighted mix.

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame. The result is
written as Parquet and read again as the next stage's ``docs``, so a lost executor or a
restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import decontamination, near_duplicates, quality_rules, sharding, source_mixing
from patronage.llm.staging import NO_ID, split_rows, staged, text_key


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents that ``rejected`` (doc_id, text_key) doesn't name."""
    keyed = docs.withColumn("_text_key", text_key(docs.text))
    gone = rejected.select(F.col("doc_id").alias("gone_id"), F.col("text_key").alias("_text_key")).distinct()
    near, rest = split_rows(keyed, gone, "_text_key")
    left = near.join(gone, near.doc_id.eqNullSafe(gone.gone_id) & (near._text_key == gone._text_key), "left_anti")
    return rest.unionByName(left).drop("_text_key")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good_texts(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates.

    Rows are told apart by numbers of their own, as ids may be missing or shared by different texts. Of repeated rows
    one stays; a row without an id stays only if no row of its group has one. Rows without words are in no group and stay.
    """
    rows = staged(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    members = staged(groups.select(F.col("doc_id").alias("_row"), "component_id")
                     .join(rows.select("_row", "doc_id"), "_row"), "groups")
    first = F.min(F.struct(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "_row")).alias("first")
    kept = members.groupBy("component_id").agg(first).select("first._row")
    gone = staged(members.select("_row").join(kept, "_row", "left_anti"), "duplicates")
    near, rest = split_rows(rows, gone, "_row")
    return rest.unionByName(near.join(gone, "_row", "left_anti")).drop("_row")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    items = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return _without(docs, staged(decontamination.find_leaks(docs, items), "leaks"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of all sources in the shares that their weights set, repeated where needed.

    They aren't put in order here, as the next stage deals them to shards.
    """
    return source_mixing.mixed_documents(docs, in_order=False)


def shard_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its shard, out of 24 of near-equal size."""
    return sharding.assign_shards(docs, shards=24)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, from the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
