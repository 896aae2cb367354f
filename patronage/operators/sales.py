"""Sales roll-ups over receipt lines: by month, category, customer-day and arrival lag.

All are grouped aggregations with map-side partial aggregation. The house
account is one key among many here: per customer and day it is a single
group whose partial sums are merged, never a list of its lines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.codes import is_premium
from patronage.functions.dates import month_start
from patronage.operators.lines import distinct_lines, in_dates
from patronage.sources.schemas import RECEIPT_KEY
from patronage.sources.tables import written


def monthly_category_sales(lines: DataFrame, store_item: DataFrame) -> DataFrame:
    """Per month, store and division: distinct lines, distinct customers and spend.

    Lines whose item the store's catalogue lacks are left out.
    """
    items = store_item.select("store_id", "item_id", "division").distinct()
    dl = distinct_lines(lines, ["customer_id", "item_id", "amount"])
    joined = dl.join(items, ["store_id", "item_id"], "inner")
    return joined.groupBy(month_start("sale_date").alias("month"), "store_id", "division").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("customer_id").alias("customers"),
        F.sum("amount").cast("long").alias("amount"))


def premium_sales_share(lines: DataFrame) -> DataFrame:
    """Per month: spend, spend on premium-graded lines, their share and premium buyers."""
    dl = distinct_lines(lines, ["customer_id", "amount", "grade_code"])
    prem = is_premium("grade_code")
    agg = dl.groupBy(month_start("sale_date").alias("month")).agg(
        F.sum("amount").cast("long").alias("amount"),
        F.coalesce(F.sum(F.when(prem, F.col("amount"))), F.lit(0)).cast("long")
        .alias("premium_amount"),
        F.count_distinct(F.when(prem, F.col("customer_id"))).alias("premium_customers"))
    share = F.when(F.col("amount") != 0, F.col("premium_amount") / F.col("amount"))
    return agg.select("month", "amount", "premium_amount", share.alias("premium_share"),
                      "premium_customers")


def category_affinity(lines: DataFrame, store_item: DataFrame) -> DataFrame:
    """How often two categories (division and team) are bought on one receipt, against chance.

    Per pair: receipts with both, with each, and the lift, which is 1 when the two are
    independent. Receipts with the same categories are counted together first, so pairs
    are made per combination of categories and not per receipt.
    """
    items = store_item.select("store_id", "item_id",
                              F.concat_ws("-", "division", "team").alias("category")).distinct()
    receipts = (lines.filter(F.col("amount") > 0).join(items, ["store_id", "item_id"])
                .groupBy("sale_date", "store_id", "till_no", "receipt_no")
                .agg(F.sort_array(F.collect_set("category")).alias("basket")))
    baskets = receipts.groupBy("basket").agg(F.count(F.lit(1)).alias("n"))
    single = baskets.select(F.explode("basket").alias("category"), "n").groupBy("category").agg(
        F.sum("n").alias("n"))
    pairs = (baskets.select("basket", "n", F.explode("basket").alias("category_a"))
             .select("category_a", F.explode("basket").alias("category_b"), "n")
             .filter(F.col("category_a") < F.col("category_b"))
             .groupBy("category_a", "category_b").agg(F.sum("n").alias("receipts")))
    lift = (F.col("receipts") * baskets.agg(F.sum("n")).scalar()
            / (F.col("receipts_a").cast("double") * F.col("receipts_b")))
    return (pairs.join(single.toDF("category_a", "receipts_a"), "category_a")
            .join(single.toDF("category_b", "receipts_b"), "category_b")
            .select("category_a", "category_b", "receipts", "receipts_a", "receipts_b", lift.alias("lift")))


def customer_daily_spend(lines: DataFrame) -> DataFrame:
    """Per customer and day: lines, receipts, stores and spend over distinct lines.

    Rolled up receipt by receipt, then store by store, so each distinct count
    is a plain count of the level below and no rows are expanded.
    """
    dl = distinct_lines(lines, ["customer_id", "amount"])
    receipts = dl.groupBy("customer_id", "sale_date", "store_id", "till_no", "receipt_no").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount"))
    stores = receipts.groupBy("customer_id", "sale_date", "store_id").agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("lines").alias("lines"),
        F.sum("amount").alias("amount"))
    return stores.groupBy("customer_id", "sale_date").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("receipts").cast("long").alias("receipts"),
        F.count(F.lit(1)).alias("stores"), F.sum("amount").cast("long").alias("amount"))


def late_arrival_summary(lines: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per sale month: lines, lines loaded more than ``late_after_days`` after the sale,
    the longest lag, and lines loaded after the month had closed."""
    dl = distinct_lines(lines, ["loaded_at"])
    lag = F.datediff(F.to_date("loaded_at"), F.col("sale_date"))
    month = month_start("sale_date")
    closed = F.to_date("loaded_at") >= F.add_months(month, 1)
    return dl.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(lag > late_after_days, F.lit(1))).alias("late_lines"),
        F.max(lag).cast("int").alias("max_lag_days"),
        F.count(F.when(closed, F.lit(1))).alias("after_month_close"))


def approx_distinct(col: str, lg_k: int = 14):
    """Distinct-count estimate from a mergeable HyperLogLog sketch (Apache DataSketches).

    Small groups are counted exactly (the sketch keeps a list of hashed
    coupons until it grows); large groups have a relative standard error of
    about ``1.04 / sqrt(2 ** lg_k)`` (0.8% for the default). Sketches merge
    across partitions, so no group's values are gathered in one place.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_daily_buyers(lines: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct customers per store and day."""
    return lines.groupBy("store_id", "sale_date").agg(
        approx_distinct("customer_id", lg_k).alias("buyers_est"))


def first_of_groups(df: DataFrame, keys: Sequence[str], levels: Sequence[str], rest: Sequence[str], name: str) -> DataFrame:
    """Mark one row of every group by ``keys`` and the first 0, 1, 2 ... of ``levels``, in columns ``name`` + number.

    Adding up the marks counts distinct ``keys`` at each level. ``rest`` orders the rows of the finest level. All
    marks share one shuffle by ``keys`` and one sort.
    """
    for n in range(len(levels) + 1):
        group = Window.partitionBy(*keys, *levels[:n]).orderBy(*levels[n:], *rest)
        df = df.withColumn(f"{name}{n}", (F.row_number().over(group) == 1).cast("long"))
    return df


def sales_with_subtotals(lines: DataFrame, store_item: DataFrame, year: int) -> DataFrame:
    """A year's sales against the year before by section, team, division and in all, per store and for all stores.

    Levels that a row covers are NULL. Receipts and customers are marked once for each level at which they count, so all
    figures add up and the subtotals are taken from one row per store and section. Lines with an unknown item are left out.
    """
    items = store_item.select("store_id", "item_id", "division", "team", "section")
    levels = ["division", "team", "section"]
    lines = distinct_lines(in_dates(lines, dt.date(year - 1, 1, 1), dt.date(year, 12, 31)), ["customer_id", "item_id", "amount"])
    sold = (lines.join(items, ["store_id", "item_id"]).groupBy(*RECEIPT_KEY, *levels, "customer_id")
            .agg(F.sum("amount").alias("total")).withColumn("now", F.year("sale_date") == year))
    marks = [f"receipts{n}" for n in range(4)]
    bought = (first_of_groups(sold, RECEIPT_KEY, levels, ["customer_id"], "receipts")
              .groupBy("customer_id", "now", "store_id", *levels).agg(F.sum("total").alias("total"), *[F.sum(m).alias(m) for m in marks]))
    bought = first_of_groups(bought, ["customer_id", "now"], levels, ["store_id"], "all_customers")
    bought = first_of_groups(bought, ["customer_id", "now"], ["store_id", *levels], ["total"], "customers")

    def counted(mark: str) -> Column:
        return F.sum(F.when(F.col("now") & F.col("customer_id").isNotNull(), F.col(mark)).otherwise(0)).alias(mark)

    customers = [f"all_customers{n}" for n in range(4)] + [f"customers{n}" for n in range(1, 5)]
    sections = bought.groupBy("store_id", *levels).agg(
        *[counted(c) for c in customers], *[F.sum(F.when(F.col("now"), F.col(m)).otherwise(0)).alias(m) for m in marks],
        F.sum(F.when(F.col("now"), F.col("total")).otherwise(0)).alias("amount"),
        F.sum(F.when(F.col("now"), 0).otherwise(F.col("total"))).alias("amount_before"))
    sets = [([*store, *levels[:n]], f"customers{n + 1}" if store else f"all_customers{n}", f"receipts{n}")
            for store in ([], ["store_id"]) for n in range(4)]
    level = F.grouping_id()
    ids = [sum(8 >> i for i, c in enumerate(["store_id", *levels]) if c not in kept) for kept, _, _ in sets]

    def at_level(columns: Sequence[str]) -> Column:
        return F.coalesce(*[F.when(level == i, F.sum(c)) for i, c in zip(ids, columns)])

    out = sections.groupingSets([[F.col(c) for c in kept] for kept, _, _ in sets], "store_id", *levels).agg(
        at_level([c for _, c, _ in sets]).alias("customers"), at_level([r for _, _, r in sets]).alias("receipts"),
        F.sum("amount").alias("amount"), F.sum("amount_before").alias("amount_before"))
    return out.withColumn("growth", F.when(F.col("amount_before") > 0, F.col("amount") / F.col("amount_before") - 1))


def buyer_overlap(lines: DataFrame, store_item: DataFrame, sketch_size: int = 15) -> DataFrame:
    """Customers that any two categories and months share, estimated from one sketch per category and month.

    A category is a division and team. Sketches can be intersected, so customers are never joined. They are exact up to
    2 ** ``sketch_size`` customers and hold 8 bytes for each of them; their number is that of categories times months,
    however many sales there are.
    """
    items = store_item.select("store_id", "item_id", F.concat_ws("-", "division", "team").alias("category"))
    groups = written(lines.where("amount > 0").join(items, ["store_id", "item_id"])
                     .groupBy("category", month_start("sale_date").alias("month"))
                     .agg(F.theta_sketch_agg("customer_id", sketch_size).alias("buyers")), "buyers")
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    a, b = (groups.select(*[F.col(c).alias(f"{c}_{side}") for c in groups.columns]) for side in "ab")
    first = F.struct("month_a", "category_a") < F.struct("month_b", "category_b")
    counts = [F.theta_sketch_estimate(c).alias(name) for name, c in (
        ("buyers_a", F.col("buyers_a")), ("buyers_b", F.col("buyers_b")),
        ("shared", F.theta_intersection("buyers_a", "buyers_b")))]
    return a.repartition(tasks).join(F.broadcast(b), first).select(
        "category_a", "month_a", "category_b", "month_b", *counts)
