"""Streaming sales: deduplicated ingest and running daily store totals.

Lines may arrive in any order and at any time after their sale, backfills of
old months included. So nothing is remembered between batches but the sales
table itself: each batch is checked against the lines already stored in the
months that it touches. Other months are not read, no state grows with the
history, and no line is ever too late. Each query keeps its progress in a
checkpoint folder; restarting with the same folder resumes where it stopped.
A batch repeated after a failure finds its own lines stored and adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronage.functions.dates import month_start
from patronage.sources.ingest import (
    partition_values,
    path_exists,
    read_partitions,
    replace_partitions,
)
from patronage.sources.schemas import LINE_KEY


def append_new_lines(batch: DataFrame, table_path: str) -> DataFrame:
    """Append the lines of ``batch`` that the table lacks, by line key.

    The table is partitioned by sale month. Returns all stored lines of the months in ``batch``.

    The keys of stored lines are stacked with the batch and dealt out in ranges of month and line key. Of equal keys
    one row is kept, a stored one if there is any. Rows then lie as they are written, so each is shuffled once.
    """
    spark = batch.sparkSession
    lines = batch.withColumn("month", month_start("sale_date"))
    months = partition_values(lines)
    rows = lines.withColumn("_stored", F.lit(False))
    if path_exists(spark, table_path):
        stored = read_partitions(spark, table_path, lines.schema, months).select("month", *LINE_KEY)
        rows = rows.unionByName(stored.withColumn("_stored", F.lit(True)), allowMissingColumns=True)
    same_line = Window.partitionBy("month", *LINE_KEY).orderBy(F.desc("_stored"))
    new = (rows.repartitionByRange("month", *LINE_KEY).withColumn("_copy", F.row_number().over(same_line))
           .where("_copy = 1 and not _stored").drop("_copy", "_stored"))
    new.write.mode("append").partitionBy("month").parquet(table_path)
    return read_partitions(spark, table_path, lines.schema, months)


def daily_store_sales(lines: DataFrame) -> DataFrame:
    """Totals per store and sale day of distinct ``lines``: lines, distinct customers,
    gross (positive amounts), returns (negative amounts, or 0) and net.

    Lines are first added up per customer, so each customer is one row to count.
    """
    def total(cond):
        return F.sum(F.when(cond, F.col("amount")).otherwise(0))

    customers = lines.groupBy("sale_date", "store_id", "customer_id").agg(
        F.count(F.lit(1)).alias("lines"), total(F.col("amount") > 0).alias("gross"),
        total(F.col("amount") < 0).alias("returns"))
    return customers.groupBy("sale_date", "store_id").agg(
        F.sum("lines").alias("lines"), F.count("customer_id").alias("customers"),
        F.sum("gross").alias("gross"), F.sum("returns").alias("returns")).withColumn(
        "net", F.col("gross") + F.col("returns"))


def start_batches(stream: DataFrame, update: Callable[[DataFrame, int], None], checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Call ``update`` with each batch of ``stream``, which is read once and kept for the call.

    With ``available_now`` the query ends when all that has arrived is processed.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            update(batch, batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_sales_stream(stream: DataFrame, table_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Append each new distinct line to a table partitioned by month, once whatever the restarts."""
    def update(batch: DataFrame, batch_id: int) -> None:
        append_new_lines(batch, table_path)

    return start_batches(stream, update, checkpoint, available_now)


def run_daily_store_sales(stream: DataFrame, lines_path: str, totals_path: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep the tables of distinct lines and of their :func:`daily_store_sales` current.

    Each batch adds its lines and computes the totals of the months that it touches anew, so late
    lines update their own day.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        totals = daily_store_sales(append_new_lines(batch, lines_path))
        replace_partitions(totals.withColumn("month", month_start("sale_date")), totals_path)

    return start_batches(stream, update, checkpoint, available_now)
