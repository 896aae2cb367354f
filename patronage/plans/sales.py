"""Sales roll-up reports over the whole sales history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import sales as ops
from patronage.operators.sale_period import offer_sale_period
from patronage.sources.catalog import attach_folder, new_database
from patronage.sources.tables import Warehouse


def monthly_category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales by store and division, with lines and distinct customers."""
    wh = Warehouse(spark, root)
    return ops.monthly_category_sales(wh.purchase_line, wh.store_item)


def premium_sales_share(spark: SparkSession, root: str) -> DataFrame:
    """Each month's share of sales on premium-graded lines."""
    return ops.premium_sales_share(Warehouse(spark, root).purchase_line)


def category_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of categories bought on the same receipt, compared with chance, for cross-selling."""
    wh = Warehouse(spark, root)
    return ops.category_affinity(wh.purchase_line, wh.store_item)


def customer_daily_spend(spark: SparkSession, root: str) -> DataFrame:
    """Per customer and day: spend, lines, receipts and stores."""
    return ops.customer_daily_spend(Warehouse(spark, root).purchase_line)


def late_arrival_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per sale month: late lines, the longest lag and lines loaded after month close."""
    return ops.late_arrival_summary(Warehouse(spark, root).purchase_line)


def approx_daily_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buyers per store and day over the whole history."""
    return ops.approx_daily_buyers(Warehouse(spark, root).purchase_line)


def category_sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Sales of 2022 against 2021 by division, team and section with all subtotals, per store and in all."""
    wh = Warehouse(spark, root)
    return ops.sales_with_subtotals(wh.purchase_line, wh.store_item, 2022)


def category_buyer_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Estimated customers that any two categories share, within a month and across months."""
    wh = Warehouse(spark, root)
    return ops.buyer_overlap(wh.purchase_line, wh.store_item)


def sale_period_report(spark: SparkSession, root: str) -> DataFrame:
    """The autumn sales of 2021, in three stores, and of 2022, in all, through the SQL function ``sale_period``."""
    database = new_database(spark, "warehouse")
    attach_folder(spark, root, database, ["purchase_line"])
    offer_sale_period(spark, database)
    return spark.sql("SELECT * FROM sale_period(:first, :last, array('0001', '0002', '0005')) "
                     "UNION ALL SELECT * FROM sale_period(:next_first, :next_last)",
                     args={"first": dt.date(2021, 10, 1), "last": dt.date(2021, 10, 17),
                           "next_first": dt.date(2022, 9, 30), "next_last": dt.date(2022, 10, 16)})
