"""Tier reports: premium populations, this year against the year before,
monthly tier trends, regrade transitions, spend quantiles and a retention model."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.codes import is_premium
from patronage.functions.dates import month_window_bounds
from patronage.operators import tiers as ops
from patronage.operators.lines import distinct_lines, in_dates
from patronage.sources.catalog import new_database, write_bucketed
from patronage.sources.tables import Warehouse

# Snapshot months 13 months apart, and two 13-month purchase windows.
SNAPSHOTS = {"current": dt.date(2022, 11, 1), "compared": dt.date(2021, 10, 1)}
WINDOWS = {"current": (dt.date(2021, 11, 1), dt.date(2022, 11, 30)),
           "compared": (dt.date(2020, 10, 1), dt.date(2021, 10, 31))}
SPAN = (dt.date(2020, 10, 1), dt.date(2022, 11, 30))
REGRADE_BEFORE, REGRADE_AFTER = dt.date(2021, 12, 1), dt.date(2022, 1, 1)
REPORT_DATE = dt.date(2022, 12, 31)
SPEND_MONTH, SPEND_YEAR = dt.date(2022, 12, 1), (dt.date(2022, 1, 1), dt.date(2022, 12, 31))


def _days(wh: Warehouse) -> DataFrame:
    return ops.purchase_days(wh.purchase_line, wh.customer_month, *SPAN)


def tier_population(spark: SparkSession, root: str) -> DataFrame:
    """Premium primary holders at 2022-11 (current) and 2021-10 (compared)."""
    return ops.tier_population(Warehouse(spark, root).customer_month, SNAPSHOTS)


def overdue_premium_customers(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Premium customers away for longer than their own purchase cycle of the last 13 months."""
    wh = Warehouse(spark, root)
    start, end = month_window_bounds(as_of, -12, 0)
    premium = ops.tier_population(wh.customer_month, {"current": as_of.replace(day=1)},
                                  extra=("home_store_id",))
    days = ops.purchase_days(wh.purchase_line, wh.customer_month, start, min(end, as_of))
    return ops.overdue_customers(premium, days, as_of)


def period_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: spend and purchase days in the two 13-month windows."""
    return ops.period_purchases(_days(Warehouse(spark, root)), WINDOWS).select(
        "customer_id", "amount_current", "amount_compared", "days_current", "days_compared")


def purchase_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: mean days between purchase days in each window."""
    return ops.purchase_cycle(_days(Warehouse(spark, root)), WINDOWS).select(
        "customer_id", "cycle_current", "cycle_compared")


def tier_comparison_report(spark: SparkSession, root: str) -> DataFrame:
    """Per premium tier and period: customers, buyers, spend, days and cycle."""
    wh = Warehouse(spark, root)
    population = ops.tier_population(wh.customer_month, SNAPSHOTS)
    return ops.tier_comparison(population, ops.period_stats(_days(wh), WINDOWS), tuple(WINDOWS))


def store_tier_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The tier comparison split by the home store on each period's snapshot."""
    wh = Warehouse(spark, root)
    population = ops.tier_population(wh.customer_month, SNAPSHOTS, extra=("home_store_id",))
    return ops.tier_comparison(population, ops.period_stats(_days(wh), WINDOWS), tuple(WINDOWS),
                               keys=("home_store_id", "tier", "period"))


def monthly_tier_counts(spark: SparkSession, root: str) -> DataFrame:
    """Customers and primary holders per month and tier."""
    return ops.monthly_tier_counts(Warehouse(spark, root).customer_month)


def tier_transition_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Moves between ranked tiers from December 2021 to the January 2022 regrade."""
    return ops.tier_transition_matrix(Warehouse(spark, root).customer_month, REGRADE_BEFORE,
                                      REGRADE_AFTER)


def tier_spend_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of 2022 spend per December 2022 tier."""
    wh = Warehouse(spark, root)
    return ops.tier_spend_quantiles(wh.customer_month, wh.purchase_line, SPEND_MONTH, *SPEND_YEAR)


def retention_features(wh: Warehouse, before: dt.date = REGRADE_BEFORE,
                       after: dt.date = REGRADE_AFTER) -> DataFrame:
    """Premium customers at ``before`` with their purchases of the preceding year,
    and whether they are still premium at ``after``.

    Customers without a snapshot at ``after`` are left out: gaps are normal and don't mean a lost grade.
    """
    year = (dt.date(before.year, 1, 1), dt.date(before.year, 12, 31))
    cm = wh.customer_month
    was = (cm.filter((F.col("month") == F.lit(before)) & is_premium("grade_code"))
           .select("customer_id").distinct())
    kept = (cm.filter(F.col("month") == F.lit(after)).groupBy("customer_id").agg(
        F.max(F.when(is_premium("grade_code"), 1.0).otherwise(0.0)).alias("kept")))
    lines = distinct_lines(in_dates(wh.purchase_line, *year),
                           ["customer_id", "amount", "sale_date"]).join(was, "customer_id",
                                                                         "left_semi")
    daily = lines.groupBy("customer_id", "sale_date", "store_id").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("lines"))
    # Days, months and stores of one customer in one year are bounded sets, so
    # their sizes come from mergeable sets in one pass.
    per = daily.groupBy("customer_id").agg(
        F.sum("amount").alias("spend"), F.sum("lines").alias("lines"),
        F.size(F.collect_set("sale_date")).alias("days"),
        F.size(F.collect_set("store_id")).alias("stores"),
        F.size(F.collect_set(F.trunc("sale_date", "month"))).alias("months"),
        F.max("sale_date").alias("last_day"))
    feats = (was.join(kept, "customer_id").join(per, "customer_id", "left")
             .select("customer_id",
                     "kept",
                     F.log1p(F.greatest(F.coalesce("spend", F.lit(0)), F.lit(0)).cast("double"))
                     .alias("log_spend"),
                     F.coalesce("days", F.lit(0)).cast("double").alias("days"),
                     F.coalesce("lines", F.lit(0)).cast("double").alias("lines"),
                     F.coalesce("stores", F.lit(0)).cast("double").alias("stores"),
                     F.coalesce("months", F.lit(0)).cast("double").alias("months"),
                     F.coalesce(F.datediff(F.lit(year[1]), F.col("last_day")),
                                F.lit(366)).cast("double").alias("recency")))
    return feats


FEATURES = ("log_spend", "days", "lines", "stores", "months", "recency")


def premium_retention_model(spark: SparkSession, root: str) -> DataFrame:
    """Logistic model of keeping a premium grade at the January regrade.

    Customers are split into training and held-out parts by a hash of their
    id (one in five held out), so the split is stable across runs. Returns
    every premium customer whose new grade is known, with the label, the predicted probability of
    keeping premium, the predicted class and whether it was held out.
    """
    feats = retention_features(Warehouse(spark, root))
    feats = feats.withColumn("holdout", F.pmod(F.xxhash64("customer_id"), F.lit(5)) == 0)
    vec = VectorAssembler(inputCols=list(FEATURES), outputCol="_x").transform(feats)
    model = LogisticRegression(featuresCol="_x", labelCol="kept", maxIter=25,
                               regParam=0.01).fit(vec.filter(~F.col("holdout")))
    scored = model.transform(vec)
    return scored.select(
        "customer_id", F.col("kept").cast("int").alias("kept"),
        vector_to_array("probability")[1].alias("p_keep"),
        F.col("prediction").cast("int").alias("predicted"), "holdout", *FEATURES)


def customer_grade_history(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's grades and home stores with the months in which they held, as a table bucketed by customer."""
    history = ops.grade_history(Warehouse(spark, root).customer_month)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return write_bucketed(history, new_database(spark, "history"), "customer_grade", "customer_id", buckets)
