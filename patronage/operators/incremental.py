"""Cohort counts maintained one month of sales at a time, with restart.

State is one Parquet table under a state folder, partitioned by the kind of
row and the processed month, so that looking up first purchases opens no
activity files. It holds two kinds of rows:

* ``first``: a customer whose first qualifying day fell in that month;
* ``active``: a distinct (cohort, period_index, customer_id) seen that month.

Processing month M replaces exactly the partitions of M in one write, so redoing a
month changes nothing, and the partitions present record progress: a
restarted run resumes after the last completed month. Months must arrive in
order, so a customer's cohort never changes once set.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from patronage import presets
from patronage.functions.dates import _add_months, yyyymm
from patronage.operators.cohorts import active_days
from patronage.operators.lines import in_dates, line_filter, with_snapshot
from patronage.sources.ingest import path_exists

FIRST, ACTIVE = "first", "active"
STATE_SCHEMA = StructType([
    StructField("kind", StringType()), StructField("customer_id", StringType()),
    StructField("first_date", DateType()), StructField("cohort", StringType()),
    StructField("period_index", IntegerType()), StructField("month", DateType())])


class IncrementalCohorts:
    """Month-by-month cohort counts over in-store lines with a snapshot."""

    def __init__(self, spark: SparkSession, state_path: str, period_days: int = 30,
                 channel: str | None = presets.IN_STORE_CHANNEL):
        self.spark = spark
        self.state_path = state_path
        self.period_days = period_days
        self.channel = channel

    def _state(self) -> DataFrame | None:
        if not path_exists(self.spark, self.state_path):
            return None
        return self.spark.read.schema(STATE_SCHEMA).parquet(self.state_path)

    def completed_months(self) -> list[dt.date]:
        state = self._state()
        if state is None:
            return []
        return sorted(r.month for r in state.select("month").distinct().collect())

    def process_month(self, lines: DataFrame, customer_month: DataFrame, month: dt.date) -> None:
        """Fold one month of sales into the state (idempotent for that month)."""
        end = _add_months(month, 1) - dt.timedelta(days=1)
        sel = in_dates(lines, month, end).filter(line_filter(channel=self.channel))
        days = with_snapshot(active_days(sel), customer_month, start=month, end=end)
        state = self._state()
        if state is None:
            days = days.withColumn("known", F.lit(None).cast("date"))
        else:
            known = (state.filter((F.col("kind") == FIRST) & (F.col("month") < F.lit(month)))
                     .select("customer_id", F.col("first_date").alias("known")))
            days = days.join(known, "customer_id", "left")
        # One month of customer-days is small and is read twice below.
        days = days.withColumn("first_date", F.coalesce(
            "known", F.min("sale_date").over(Window.partitionBy("customer_id")))).persist()
        new_firsts = days.filter(F.col("known").isNull()).select("customer_id", "first_date").distinct()
        period = F.floor(F.datediff("sale_date", "first_date") / self.period_days).cast("int")
        act = days.select(yyyymm("first_date").alias("cohort"), period.alias("period_index"), "customer_id").distinct()
        rows = (new_firsts.select(F.lit(FIRST).alias("kind"), "customer_id", "first_date",
                                  F.lit(None).cast("string").alias("cohort"),
                                  F.lit(None).cast("int").alias("period_index"))
                .unionByName(act.select(F.lit(ACTIVE).alias("kind"), "customer_id",
                                        F.lit(None).cast("date").alias("first_date"),
                                        "cohort", "period_index"))
                .withColumn("month", F.lit(month)))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("kind", "month").parquet(self.state_path))
        days.unpersist()

    def counts(self) -> DataFrame:
        """Current counts: distinct customers per cohort and period."""
        act = self._state().filter(F.col("kind") == ACTIVE)
        return (act.groupBy("cohort", "period_index")
                .agg(F.count_distinct("customer_id").alias("customers")))

    def run(self, lines: DataFrame, customer_month: DataFrame, first_month: dt.date,
            last_month: dt.date) -> DataFrame:
        """Process every month from the one after the last completed, up to ``last_month``."""
        done = self.completed_months()
        month = _add_months(done[-1], 1) if done else first_month
        while month <= last_month:
            self.process_month(lines, customer_month, month)
            month = _add_months(month, 1)
        return self.counts()
