"""Shared dimension reports: grade and tier labels, age bands, cleaned codes,
snapshot attachment and the basic line selections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage import presets
from patronage.functions.codes import (
    age_band as age_band_of,
    allowance_grade_label as grade_label_of,
    clean_code,
    is_premium,
    ranked_tier,
    tier_label as tier_of,
)
from patronage.operators import lines as ln
from patronage.sources.tables import Warehouse

REPORT_DATE = dt.date(2022, 12, 31)


def tier_label(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct monthly snapshot with its tier, ranked tier and premium flag."""
    snap = (Warehouse(spark, root).customer_month
            .select("customer_id", "month", "grade_code").distinct())
    return snap.select("customer_id", "month", "grade_code", tier_of("grade_code").alias("tier"),
                       ranked_tier("grade_code").alias("ranked_tier"),
                       is_premium("grade_code").alias("is_premium"))


def allowance_grade_label(spark: SparkSession, root: str) -> DataFrame:
    """Every allowance grant with the name of its allowance grade."""
    return Warehouse(spark, root).allowance_limit.select(
        "customer_id", "start_date", "grade_code",
        grade_label_of("grade_code").alias("grade_label"))


def age_band(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct monthly snapshot's age text and decade band."""
    snap = Warehouse(spark, root).customer_month.select("customer_id", "month", "age").distinct()
    return snap.select("customer_id", "month", "age", age_band_of("age").alias("age_band"))


def clean_sex_code(spark: SparkSession, root: str) -> DataFrame:
    """Per raw sex code on sales lines: the cleaned code and the number of lines."""
    return (Warehouse(spark, root).purchase_line.groupBy("sex")
            .agg(F.count(F.lit(1)).alias("lines"))
            .select("sex", clean_code("sex").alias("sex_clean"), "lines"))


def attach_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Every sales line with the customer's snapshot for the sale month."""
    wh = Warehouse(spark, root)
    lines = wh.purchase_line.select("sale_date", "store_id", "till_no", "receipt_no", "line_no",
                                    "customer_id", "amount")
    joined = ln.attach_snapshot(
        lines, wh.customer_month,
        prefix={"grade_code": "snap_grade_code", "sex": "snap_sex", "age": "snap_age"})
    return joined.select("sale_date", "store_id", "till_no", "receipt_no", "line_no",
                         "customer_id", "amount", "month", "snap_grade_code", "is_primary",
                         "snap_sex", "snap_age", "home_store_id")


def month_window_lines(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines of the 24 whole months up to the report month."""
    return ln.month_window_lines(Warehouse(spark, root).purchase_line, REPORT_DATE, -23, 0)


def scope_lines(spark: SparkSession, root: str) -> DataFrame:
    """Premium-graded lines in the premium women's fashion categories."""
    wh = Warehouse(spark, root)
    lines = wh.purchase_line.filter(ln.line_filter(premium_grade=True))
    return ln.scope_lines(lines, wh.store_item, presets.PREMIUM_WOMENS_FASHION).select(
        "customer_id", "sale_date", "store_id", "item_id", "amount", "division", "team",
        "section")
