"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.session import fresh_path

# Placed last in ascending order, so that rows without an id never come first.
NO_ID = 2**63 - 1


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage at a table that every executor can read, so a lost
    executor costs no recomputation before it. Spark also knows the size of
    what it reads, and broadcasts it only under its own threshold.
    """
    path = fresh_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: Column | str = "text") -> Column:
    """A 64-bit fingerprint of a text; NULL counts as empty."""
    return F.xxhash64(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def only(df: DataFrame, *columns: str) -> DataFrame:
    """The named columns alone, so that others can't clash with columns made here."""
    return df.select(*[F.col(f"`{c}`") for c in columns])


BUCKETS = 2**20


def split_rows(rows: DataFrame, keys: DataFrame, on: str) -> tuple[DataFrame, DataFrame]:
    """Part ``rows`` into those that may have a key ``on`` of ``keys``, and those that have none.

    Keys are hashed to at most ``BUCKETS`` buckets, and only the numbers of used buckets are
    broadcast, so their size is bounded. While keys are few, most rows thus escape the shuffle of a
    later join.
    """
    def bucket() -> Column:
        return F.pmod(F.xxhash64(on), F.lit(BUCKETS))

    used = keys.select(bucket().alias("_bucket")).distinct()
    met = rows.withColumn("_bucket", bucket())
    return (met.join(F.broadcast(used), "_bucket", "left_semi").drop("_bucket"),
            met.join(F.broadcast(used), "_bucket", "left_anti").drop("_bucket"))
