"""One row per customer that gathers what campaign planners choose targets by."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage import presets
from patronage.functions.codes import tier_label
from patronage.operators.allowance import allowance_ledger
from patronage.operators.lines import distinct_lines, in_dates


def purchase_profile(lines: DataFrame, store_item: DataFrame) -> DataFrame:
    """Per customer: last purchase day, purchase days, spend, and the division with the largest spend.

    Lines are summed per customer, division and day first. Of divisions with equal spend the smallest
    code is taken; lines that the catalogue doesn't know count for the rest, but have no division.
    """
    items = store_item.select("store_id", "item_id", "division")
    by_division = (distinct_lines(lines, ["customer_id", "item_id", "amount"]).join(items, ["store_id", "item_id"], "left")
                   .groupBy("customer_id", "division").agg(
                       F.sum("amount").alias("amount"), F.collect_set("sale_date").alias("dates")))
    best = F.min(F.when(F.col("division").isNotNull(), F.struct((-F.col("amount")).alias("rank"), "division")))
    return by_division.groupBy("customer_id").agg(
        F.max(F.array_max("dates")).alias("last_date"),
        F.size(F.array_distinct(F.flatten(F.collect_list("dates")))).cast("long").alias("days"),
        F.sum("amount").alias("amount"), best["division"].alias("top_division"))


def allowance_left(limits: DataFrame, uses: DataFrame, cancels: DataFrame, start: dt.date, end: dt.date,
                   program: str = presets.PREMIUM_ALLOWANCE_PROGRAM) -> DataFrame:
    """Per customer with a grant that starts in the period: granted amounts less their net use."""
    granted = (in_dates(limits, start, end, "start_date").where(F.col("program") == program)
               .select("customer_id", (F.coalesce("base", F.lit(0)) + F.coalesce("extra", F.lit(0))).alias("left"),
                       F.lit(True).alias("grant")))
    used = allowance_ledger(uses, cancels, start, end, program).select(
        "customer_id", (-F.col("allowance")).alias("left"), F.lit(False).alias("grant"))
    return (granted.unionByName(used).groupBy("customer_id").agg(F.sum("left").alias("allowance_left"), F.max("grant").alias("grant"))
            .where("grant").drop("grant"))


def campaigns_received(targets: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per customer: campaigns with a delivered message in the period."""
    sent = targets.where((F.col("arm") == "T") & F.col("sent") & F.to_date("detected_at").between(F.lit(start), F.lit(end)))
    return (sent.select("customer_id", "campaign_id").distinct()
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("campaigns")))


def customer_profiles(customer_month: DataFrame, month: dt.date, purchases: DataFrame, allowances: DataFrame,
                      campaigns: DataFrame) -> DataFrame:
    """Customers with a snapshot for ``month``, with their tier, home store and the other tables' columns.

    Each of those has one row per customer, so all joins share one partitioning by customer.
    """
    current = customer_month.where(F.col("month") == F.lit(month)).select(
        "customer_id", "home_store_id", tier_label("grade_code").alias("tier")).distinct()
    joined = current
    for part in (purchases, allowances, campaigns):
        joined = joined.join(part, "customer_id", "left")
    return joined.fillna(0, ["days", "amount", "campaigns"]).select(
        "customer_id", "home_store_id", "tier", "last_date", "days", "amount", "top_division", "allowance_left",
        "campaigns")
