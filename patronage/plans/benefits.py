"""Benefit reports of 2022: one feed per kind of perk, and the ledger of all of them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import benefits as ops
from patronage.sources.tables import Warehouse

START, END = dt.date(2022, 1, 1), dt.date(2022, 12, 31)
CATALOG_KEY = ("store_id", "program", "year", "round", "grade", "class", "code")


def catalog_entries(catalog: DataFrame, kind: str, *key: str) -> DataFrame:
    """The distinct entries of one kind, which use only the columns ``key`` of the catalogue's key."""
    entries = catalog.filter(F.col("kind") == kind)
    for column in CATALOG_KEY:
        if column not in key:
            entries = entries.filter(F.col(column) == "")
    return entries.select(*key, "name", "gift_class", "unit_cost").distinct()


def _gifts(wh: Warehouse) -> DataFrame:
    catalog = wh.perk_catalog
    items = catalog_entries(catalog, "gift", "code").select(
        F.col("code").alias("gift_code"), "gift_class", "unit_cost")
    classes = catalog_entries(catalog, "gift_class", "code").select(F.col("code").alias("class_code"))
    events = catalog_entries(catalog, "event", "code", "store_id").select(
        F.col("code").alias("event_no"), "store_id", F.col("name").alias("event_name"))
    return ops.gift_benefits(wh.gift_payout.withColumnRenamed("pay_date", "date"), items, classes, events,
                             wh.customer_month, START, END)


def gift_benefits(spark: SparkSession, root: str) -> DataFrame:
    """Gifts, vouchers and points handed out at events in 2022, as ledger rows."""
    return _gifts(Warehouse(spark, root)).withColumnRenamed("date", "benefit_date").select(
        "customer_id", "tier", "benefit_date", "month", "category", "cost", "note", "store_id",
        "event_no", "gift_code")


def _lounge(wh: Warehouse) -> DataFrame:
    served = wh.lounge_visit.select("customer_id", F.col("visit_date").alias("date"),
                                    F.explode("drinks").alias("menu_no"))
    menu = catalog_entries(wh.perk_catalog, "drink", "code").select(
        F.col("code").alias("menu_no"), F.col("name").alias("drink_name"))
    return ops.lounge_benefits(served, menu, wh.customer_month, START, END)


def lounge_benefits(spark: SparkSession, root: str) -> DataFrame:
    """Lounge and bar use of premium customers in 2022, one row per customer and day."""
    return _lounge(Warehouse(spark, root)).withColumnRenamed("date", "benefit_date")


def tier_gift_benefits(spark: SparkSession, root: str) -> DataFrame:
    """Parking, anniversary gifts and vouchers given by tier in 2022, without withdrawn ones."""
    wh = Warehouse(spark, root)
    names = {"class": "gift_class", "code": "gift_code", "name": "gift_name", "perk_date": "date"}
    issues = wh.tier_perk.filter("kind = 'tier_gift'").withColumnsRenamed(names)
    catalog = (catalog_entries(wh.perk_catalog, "tier_gift", "program", "year", "round", "grade", "class", "code")
               .drop("gift_class").withColumnsRenamed(names))
    return ops.tier_gift_benefits(issues, catalog, wh.customer_month, START, END)


def point_benefits(spark: SparkSession, root: str) -> DataFrame:
    """Rewards that customers redeemed with points in 2022."""
    wh = Warehouse(spark, root)
    names = {"class": "reward_class", "code": "reward_code", "name": "reward_name", "perk_date": "date",
             "serial": "request_no"}
    uses = wh.tier_perk.filter("kind = 'reward'").withColumnsRenamed(names)
    catalog = catalog_entries(wh.perk_catalog, "reward", "program", "year", "round", "class", "code")
    return ops.point_benefits(uses, catalog.withColumnsRenamed(names), wh.customer_month, START, END)


def service_benefits(spark: SparkSession, root: str) -> DataFrame:
    """Members' rentals and storage services of 2022."""
    wh = Warehouse(spark, root)
    types = catalog_entries(wh.perk_catalog, "service", "code").select(
        F.col("code").alias("service_code"), F.col("name").alias("service_name"))
    return ops.service_benefits(wh.service_use.withColumnRenamed("use_date", "date"), types,
                                wh.customer_month, START, END)


def discount_benefits(spark: SparkSession, root: str) -> DataFrame:
    """Event discounts received by each customer in 2022, as ledger rows."""
    wh = Warehouse(spark, root)
    return ops.discount_benefits(wh.discount_line, wh.purchase_line, wh.customer_month,
                                 START, END).select(
        "customer_id", "tier", "sale_date", "month", "category", "cost", "note", "store_id",
        "till_no", "receipt_no", "line_no")


def benefit_ledger_report(spark: SparkSession, root: str) -> DataFrame:
    """Every perk that a customer received in 2022, from all six feeds."""
    wh = Warehouse(spark, root)
    return ops.benefit_ledger(_gifts(wh), _lounge(wh),
                              tier_gift_benefits(spark, root), point_benefits(spark, root),
                              discount_benefits(spark, root), service_benefits(spark, root))


def benefit_cost_summary(spark: SparkSession, root: str) -> DataFrame:
    """Customers, perks and total cost of 2022 by tier and category."""
    return ops.benefit_cost_summary(benefit_ledger_report(spark, root))


def gift_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Per gift event and store: the cost of its gifts against their receivers' purchases there on the day."""
    wh = Warehouse(spark, root)
    events = catalog_entries(wh.perk_catalog, "event", "code", "store_id").withColumnsRenamed(
        {"code": "event_no", "name": "event_name"})
    gifts = catalog_entries(wh.perk_catalog, "gift", "code").withColumnRenamed("code", "gift_code")
    return ops.gift_event_returns(wh.gift_payout.withColumnRenamed("pay_date", "date"), events, gifts,
                                  wh.purchase_line).select(
        "event_no", "store_id", "event_name", "first_day", "last_day", "customers", "payouts", "gift_cost", "sales",
        "cost_share")


def benefit_return_report(spark: SparkSession, root: str) -> DataFrame:
    """Per tier and month of 2022: the cost of perks against sales to customers with and without them."""
    wh = Warehouse(spark, root)
    return ops.benefit_returns(benefit_ledger_report(spark, root), wh.purchase_line, wh.customer_month, START, END)
