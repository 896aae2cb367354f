"""Loading raw feeds into clean, month-partitioned tables, and merging by key.

Writes replace only the affected month partitions (dynamic partition
overwrite), so a rerun of the same input leaves the table as it was and other
months are never touched. Spark writes the new files to a staging folder of
its own and swaps them in at the end, so a merge may read the very partitions
that it replaces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.functions.dates import month_start
from patronage.sources.schemas import PURCHASE_LINE, REQUIRED

# Columns a receipt line cannot do without, and the channel codes it may carry.
LINE_NOT_NULL: tuple[str, ...] = ("customer_id", "sale_date", "store_id", "till_no", "receipt_no",
                                  "line_no", "item_id", "amount")
CHANNELS: tuple[str, ...] = ("1", "2")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def line_check_failures(df: DataFrame, not_null: Sequence[str] = LINE_NOT_NULL,
                        channels: Sequence[str] = CHANNELS) -> Column:
    """Text naming the first failed check of a line, or NULL when it passes."""
    expr = None
    for c in not_null:
        cond = F.col(c).isNull()
        reason = F.lit(f"null {c}")
        expr = F.when(cond, reason) if expr is None else expr.when(cond, reason)
    bad_channel = ~F.coalesce(F.col("channel").isin(list(channels)), F.lit(False))
    return expr.when(bad_channel, F.lit("bad channel"))


def partition_values(df: DataFrame, partition_col: str = "month") -> list:
    """The partitions that ``df`` has rows for; as many as there are months in it."""
    return [row[0] for row in df.select(partition_col).distinct().collect()]


def read_partitions(spark: SparkSession, table_path: str, schema: StructType, values: Sequence,
                    partition_col: str = "month") -> DataFrame:
    """Rows of the given partitions of a table; other partitions are not read."""
    wanted = F.col(partition_col).isin([v for v in values if v is not None])
    if None in values:
        wanted = wanted | F.col(partition_col).isNull()
    return spark.read.schema(schema).parquet(table_path).filter(wanted)


def replace_partitions(df: DataFrame, table_path: str, partition_col: str = "month", arranged: bool = False) -> None:
    """Write ``df`` over the partitions that it has rows for.

    Rows are rebalanced by partition: Spark splits a large month over as many
    tasks as its size needs and puts small ones together. Rows that are ``arranged``
    in ranges of the partition column are written as they lie.
    """
    rows = df if arranged else df.hint("rebalance", partition_col)
    (rows.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(table_path))


def merge_into_partitions(spark: SparkSession, updates: DataFrame, table_path: str,
                          key: Sequence[str] | None, partition_col: str = "month") -> None:
    """Merge ``updates`` into a partitioned Parquet table.

    Within each partition that ``updates`` touches, existing rows whose key
    appears in ``updates`` are replaced, and rows of ``updates`` with equal keys
    count once. When ``key`` is None, all existing rows are kept and exact copies
    collapse. Other partitions are neither read nor rewritten.

    To find exact copies, whole rows are dealt out in ranges that start with the partition column. Equal rows
    then lie together and in the order in which they are written, so each row is shuffled once.
    """
    merged = updates
    if path_exists(spark, table_path):
        existing = read_partitions(spark, table_path, updates.schema,
                                   partition_values(updates, partition_col), partition_col)
        if key is not None:
            existing = existing.join(updates.select(*key), list(key), "left_anti")
        merged = existing.unionByName(updates)
    if key is None:
        order = [partition_col, *[c for c in merged.columns if c != partition_col]]
        replace_partitions(merged.repartitionByRange(*order).distinct(), table_path, partition_col, arranged=True)
    else:
        replace_partitions(merged.dropDuplicates(list(key)), table_path, partition_col)


def ingest_purchase_lines(spark: SparkSession, raw_path: str, table_path: str,
                          quarantine_path: str) -> DataFrame:
    """Load raw receipt lines into a clean table partitioned by sale month.

    Reads with the declared schema; rows failing a check go to the
    quarantine table with the reason, the others to the clean table. Both keep
    every row once and are merged by month, so loading the same input again
    changes neither. Returns the clean table.
    """
    raw = spark.read.schema(PURCHASE_LINE).parquet(raw_path)
    checked = (raw.withColumn("failure", line_check_failures(raw))
               .withColumn("month", month_start("sale_date")))
    merge_into_partitions(spark, checked.filter(F.col("failure").isNotNull()), quarantine_path, key=None)
    good = checked.filter(F.col("failure").isNull()).drop("failure")
    merge_into_partitions(spark, good, table_path, key=None)
    return spark.read.schema(good.schema).parquet(table_path)


def upsert_snapshots(spark: SparkSession, updates: DataFrame, table_path: str,
                     key: Sequence[str] = ("customer_id", "month")) -> None:
    """Merge monthly snapshot rows into the snapshot table keyed by ``key``.

    Rows with equal keys in ``updates`` are copies, so one is kept. Applying
    a month again, or months in any order, leaves the table unchanged.
    """
    missing = [c for c in REQUIRED["customer_month"] if c not in updates.columns]
    if missing:
        raise ValueError(f"snapshot updates lack {missing}")
    merge_into_partitions(spark, updates, table_path, key=key)
