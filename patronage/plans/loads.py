"""Loading and export jobs: clean ingest, snapshot upserts, CSV round trip and
month-by-month cohort counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.incremental import IncrementalCohorts
from patronage.session import fresh_path
from patronage.sources import csv as csv_io
from patronage.sources import ingest
from patronage.sources.schemas import CUSTOMER_MONTH
from patronage.sources.tables import Warehouse

EXPORT_MONTH = dt.date(2022, 12, 1)
INCREMENTAL_MONTHS = (dt.date(2020, 7, 1), dt.date(2022, 12, 1))
INCREMENTAL_STOP = dt.date(2021, 12, 1)


def purchase_line_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Validate and load the raw sales lines into a month-partitioned table, then load them again.

    Failing rows go to a quarantine table. The second load, as after a rerun of
    the job, leaves both tables unchanged.
    """
    table, quarantine = fresh_path(spark, "sales"), fresh_path(spark, "sales_quarantine")
    raw = f"{root.rstrip('/')}/purchase_line.parquet"
    ingest.ingest_purchase_lines(spark, raw, table, quarantine)
    return ingest.ingest_purchase_lines(spark, raw, table, quarantine)


def customer_month_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the snapshot feed month by month into an empty table, then reload its last month."""
    table = fresh_path(spark, "customer_month")
    feed = Warehouse(spark, root).customer_month
    months = sorted(ingest.partition_values(feed))
    for month in months + months[-1:]:
        ingest.upsert_snapshots(spark, feed.filter(F.col("month") == F.lit(month)), table)
    return spark.read.parquet(table).select(*CUSTOMER_MONTH.fieldNames())


def export_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Export December 2022 snapshots as CSV and read them back with the declared schema."""
    snap = (Warehouse(spark, root).customer_month
            .filter(F.col("month") == F.lit(EXPORT_MONTH)).distinct())
    path = fresh_path(spark, "customer_month_csv")
    csv_io.export_csv(snap, path, overwrite=True)
    return csv_io.read_csv(spark, path, CUSTOMER_MONTH)


def cohort_counts_incremental(spark: SparkSession, root: str) -> DataFrame:
    """In-store cohort counts kept current one month of sales at a time.

    The job stops at the end of 2021; a new one resumes after its last completed month.
    """
    wh, state = Warehouse(spark, root), fresh_path(spark, "cohort_state")
    first, last = INCREMENTAL_MONTHS
    IncrementalCohorts(spark, state).run(wh.purchase_line, wh.customer_month, first, INCREMENTAL_STOP)
    return IncrementalCohorts(spark, state).run(wh.purchase_line, wh.customer_month, first, last)
