"""The customer profile table, from which campaign targets are chosen."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import profiles as ops
from patronage.operators.lines import in_dates
from patronage.sources.catalog import new_database, write_bucketed
from patronage.sources.tables import Warehouse

START, END = dt.date(2022, 1, 1), dt.date(2022, 12, 31)
SNAPSHOT = dt.date(2022, 12, 1)


def write_profiles(spark: SparkSession, root: str, database: str, buckets: int) -> DataFrame:
    """Write the profiles of 2022 as the table ``customer_profile`` of a catalog database, bucketed by customer."""
    wh = Warehouse(spark, root)
    profiles = ops.customer_profiles(
        wh.customer_month, SNAPSHOT, ops.purchase_profile(in_dates(wh.purchase_line, START, END), wh.store_item),
        ops.allowance_left(wh.allowance_limit, wh.allowance_use, wh.allowance_cancel, START, END),
        ops.campaigns_received(wh.campaign_target, START, END))
    return write_bucketed(profiles, database, "customer_profile", "customer_id", buckets)


def customer_profile_mart(spark: SparkSession, root: str) -> DataFrame:
    """Tier, home store, purchases, favourite division, allowance left and campaigns of every current customer."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return write_profiles(spark, root, new_database(spark, "profiles"), buckets)
