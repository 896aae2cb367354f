"""Campaign funnel kept current from two streams: detections and purchases.

A purchase and the detection that earns its credit may arrive in any order and
any time apart. So both streams feed one query that stores their rows by
month, and every batch joins the stored detections and purchases of the months
that it touches anew. No row is ever too late, no join state is held in memory,
and the result is that of the batch report over the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronage.functions.dates import month_start
from patronage.operators import campaigns as ops
from patronage.sources.ingest import partition_values, read_partitions, replace_partitions
from patronage.streaming.sales import start_batches


def campaign_events(targets: DataFrame, responses: DataFrame) -> DataFrame:
    """Detections (with detected_at) and positive purchases (with sold_at) in one stream."""
    detected = ops.detections(targets).select(*ops.KEYS, "day", "detected_at", "sent")
    bought = responses.filter(F.col("amount") > 0).select(
        *ops.KEYS, F.to_date("sold_at").alias("day"), "sold_at", "amount")
    return detected.unionByName(bought, allowMissingColumns=True).withColumn("month", month_start("day"))


def run_campaign_funnel(targets: DataFrame, responses: DataFrame, events_path: str, funnel_path: str,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the table of :func:`~patronage.operators.campaigns.campaign_funnel` current.

    Equal purchases count separately, so stored rows carry the number of their batch: one
    repeated after a failure replaces what it wrote before.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        events = batch.withColumn("batch", F.lit(batch_id))
        (events.hint("rebalance", "month").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("month", "batch").parquet(events_path))
        stored = read_partitions(batch.sparkSession, events_path, events.schema, partition_values(batch))
        funnel = ops.campaign_funnel(stored.filter(F.col("detected_at").isNotNull()),
                                     stored.filter(F.col("sold_at").isNotNull()))
        replace_partitions(funnel.withColumn("month", month_start("day")), funnel_path)

    return start_batches(campaign_events(targets, responses), update, checkpoint, available_now)
