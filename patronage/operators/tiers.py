"""Loyalty tier populations and period-over-period purchase comparison."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import Window as RowWindow
from pyspark.sql import functions as F

from patronage import presets
from patronage.functions.codes import is_premium, ranked_tier, tier_label
from patronage.functions.numeric import ratio_half_up, round_half_up_int, truncate_div
from patronage.operators.lines import (
    distinct_lines,
    distinct_snapshots,
    in_dates,
    line_filter,
    shuffled,
    with_snapshot,
)

Window = tuple[dt.date, dt.date]


def tier_population(customer_month: DataFrame, snapshots: Mapping[str, dt.date],
                    primary_only: bool = True, extra: tuple[str, ...] = ()) -> DataFrame:
    """Premium customers at each named snapshot month, tagged by period, with their tier.

    One scan of the snapshot serves every period. NULL grade or primary flag
    excludes a row; repeated snapshot rows give one row. ``extra`` snapshot
    columns (such as ``home_store_id``) are carried along.
    """
    months = list(snapshots.values())
    period = None
    for name, month in snapshots.items():
        cond = F.col("month") == F.lit(month)
        period = F.when(cond, F.lit(name)) if period is None else period.when(cond, F.lit(name))
    rows = customer_month.filter(F.col("month").isin(months) & is_premium("grade_code"))
    if primary_only:
        rows = rows.filter(F.col("is_primary"))
    return distinct_snapshots(rows.select("customer_id", period.alias("period"),
                                          tier_label("grade_code").alias("tier"), *extra), "customer_id")


def purchase_days(lines: DataFrame, customer_month: DataFrame, start: dt.date, end: dt.date,
                  business_type: str | None = presets.OWN_FLOOR,
                  channel: str | None = presets.IN_STORE_CHANNEL) -> DataFrame:
    """Per customer and purchase day: the day's spend over distinct qualifying lines,
    for customers with a snapshot in the sale month."""
    sel = in_dates(lines, start, end).filter(line_filter(channel=channel,
                                                         business_type=business_type))
    daily = (distinct_lines(sel, ["customer_id", "amount"])
             .groupBy("customer_id", "sale_date").agg(F.sum("amount").alias("amount")))
    return with_snapshot(daily, customer_month, start=start, end=end)


def overdue_customers(population: DataFrame, days: DataFrame, as_of: dt.date,
                      min_days: int = 3) -> DataFrame:
    """Customers of ``population`` who have stayed away longer than their usual purchase cycle.

    ``days`` has one row per customer and purchase day. The cycle is the mean gap between purchase days;
    customers with fewer than ``min_days`` of them have none and are left out.
    """
    habits = days.groupBy("customer_id").agg(
        F.min("sale_date").alias("first_date"), F.max("sale_date").alias("last_date"),
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")).filter(F.col("n") >= min_days)
    return (shuffled(population).join(habits, "customer_id")
            .withColumn("days_away", F.datediff(F.lit(as_of), "last_date"))
            .withColumn("cycle", F.datediff("last_date", "first_date") / (F.col("n") - 1))
            .filter(F.col("days_away") > F.col("cycle"))
            .select("customer_id", "home_store_id", "tier", "last_date", "days_away", "cycle", "amount"))


def period_stats(days: DataFrame, windows: Mapping[str, Window], min_days: int = 3) -> DataFrame:
    """Per customer and named window, in one aggregation: spend, purchase days and cycle.

    For window ``w`` the columns are ``amount_w`` (0 if none), ``days_w``,
    ``cycle_w`` and ``cycle_cents_w``. The cycle is the mean gap between
    purchase days, ``(last - first) / (n - 1)`` rounded half up to 2 places,
    for ``n >= min_days`` days, else 0; ``cycle_cents_w`` holds it exactly in
    hundredths for averaging.
    """
    aggs = []
    for name, (lo, hi) in windows.items():
        inside = F.col("sale_date").between(F.lit(lo), F.lit(hi))
        d = F.when(inside, F.col("sale_date"))
        aggs += [F.sum(F.when(inside, F.col("amount"))).alias(f"_amount_{name}"),
                 F.min(d).alias(f"_first_{name}"), F.max(d).alias(f"_last_{name}"),
                 F.count(d).alias(f"_n_{name}")]
    per = days.groupBy("customer_id").agg(*aggs)
    cols = ["customer_id"]
    for name in windows:
        n = F.col(f"_n_{name}")
        span = F.datediff(F.col(f"_last_{name}"), F.col(f"_first_{name}"))
        cents = F.when(n >= min_days, round_half_up_int(span, n - 1, 2)).otherwise(F.lit(0))
        amount = F.coalesce(F.col(f"_amount_{name}"), F.lit(0)).cast("long")
        cols += [amount.alias(f"amount_{name}"),
                 n.cast("long").alias(f"days_{name}"),
                 (cents / F.lit(100.0)).alias(f"cycle_{name}"),
                 cents.cast("long").alias(f"cycle_cents_{name}")]
    return per.select(*cols)


def period_purchases(days: DataFrame, windows: Mapping[str, Window]) -> DataFrame:
    """Per customer: spend (0 if none) and purchase days in each named window."""
    stats = period_stats(days, windows)
    return stats.select("customer_id", *[f"amount_{w}" for w in windows],
                        *[f"days_{w}" for w in windows])


def purchase_cycle(days: DataFrame, windows: Mapping[str, Window], min_days: int = 3) -> DataFrame:
    """Per customer: mean days between purchase days in each named window."""
    stats = period_stats(days, windows, min_days)
    return stats.select("customer_id", *[f"cycle_{w}" for w in windows])


def tier_comparison(population: DataFrame, stats: DataFrame,
                    periods: tuple[str, ...],
                    keys: tuple[str, ...] = ("tier", "period")) -> DataFrame:
    """Per tier and period: customers, buyers (spend above 0), buyer percentage,
    spend, spend per buyer, mean purchase cycle and mean purchase days.

    Each period's population is measured on its own window. Means cover the
    members with any qualifying purchase in either window; members with none
    count as spending 0 and are not buyers. ``stats`` comes from
    :func:`period_stats`.
    """
    per_period = stats.select("customer_id", F.explode(F.array(*[
        F.struct(F.lit(name).alias("period"), F.col(f"amount_{name}").alias("amount"),
                 F.col(f"days_{name}").alias("days"),
                 F.col(f"cycle_cents_{name}").alias("cycle_cents"))
        for name in periods])).alias("_p")).select("customer_id", "_p.*")
    joined = population.join(shuffled(per_period), ["customer_id", "period"], "left")
    active = F.col("days").isNotNull()
    agg = joined.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("amount") > 0, F.lit(1))).alias("buyers"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("amount"),
        F.sum(F.when(active, F.col("cycle_cents"))).alias("_cycle_cents"),
        F.sum(F.when(active, F.col("days"))).alias("_days"),
        F.count(F.when(active, F.lit(1))).alias("_active"))
    return agg.select(
        *keys, F.col("customers").cast("long"), F.col("buyers").cast("long"),
        ratio_half_up("buyers", "customers", 2, multiplier=100).alias("buyer_pct"),
        "amount",
        truncate_div(round_half_up_int("amount", "buyers", 2), 100).alias("amount_per_buyer"),
        (F.col("_cycle_cents") / (F.col("_active") * F.lit(100.0))).alias("mean_cycle"),
        (F.col("_days") / F.col("_active").cast("double")).alias("mean_days"))


def monthly_tier_counts(customer_month: DataFrame) -> DataFrame:
    """Distinct customers, and distinct primary holders, per month and tier."""
    per = (customer_month.groupBy("month", tier_label("grade_code").alias("tier"), "customer_id")
           .agg(F.max(F.coalesce(F.col("is_primary"), F.lit(False))).alias("_primary")))
    return per.groupBy("month", "tier").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("_primary"), F.lit(1))).alias("primary_customers"))


def tier_transition_matrix(customer_month: DataFrame, before: dt.date, after: dt.date) -> DataFrame:
    """Customers moving from each ranked tier at ``before`` to each at ``after``.

    Everyone with a snapshot in either month counts; a missing month counts as
    non-premium, and the best tier is taken if a month has several rows.
    """
    none = f"{len(presets.TIER_ORDER) + 1}.{presets.NON_PREMIUM}"
    snap = customer_month.filter(F.col("month").isin([before, after]))
    per = snap.groupBy("customer_id").agg(
        F.min(F.when(F.col("month") == F.lit(before), ranked_tier("grade_code"))).alias("b"),
        F.min(F.when(F.col("month") == F.lit(after), ranked_tier("grade_code"))).alias("a"))
    return (per.groupBy(F.coalesce("b", F.lit(none)).alias("tier_before"),
                        F.coalesce("a", F.lit(none)).alias("tier_after"))
            .agg(F.count(F.lit(1)).alias("customers")))


def tier_spend_quantiles(customer_month: DataFrame, lines: DataFrame, month: dt.date,
                         start: dt.date, end: dt.date, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of spend per tier at ``month``.

    Customers without spend count as 0. Percentile sketches are merged across
    partitions, so no tier's spends are gathered in one place.
    """
    tiers = (customer_month.filter(F.col("month") == F.lit(month))
             .select("customer_id", tier_label("grade_code").alias("tier")).distinct())
    spend = (distinct_lines(in_dates(lines, start, end), ["customer_id", "amount"])
             .groupBy("customer_id").agg(F.sum("amount").alias("spend")))
    joined = tiers.join(shuffled(spend), "customer_id", "left").withColumn(
        "spend", F.coalesce("spend", F.lit(0)).cast("long"))
    q = joined.groupBy("tier").agg(
        F.count(F.lit(1)).alias("customers"),
        F.percentile_approx("spend", [0.5, 0.9], accuracy).alias("_q"))
    return q.select("tier", "customers", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def grade_history(customer_month: DataFrame) -> DataFrame:
    """Per customer, the longest runs of consecutive months with the same grade, holder flag and home store.

    A month without a snapshot ends a run. NULL is a value like any other, and repeated snapshots count once. A
    customer's window holds one row a month.
    """
    kept = ("grade_code", "is_primary", "home_store_id")
    by_month = RowWindow.partitionBy("customer_id").orderBy("month")
    same = F.lag("month").over(by_month).eqNullSafe(F.add_months("month", -1))
    for c in kept:
        same = same & F.lag(c).over(by_month).eqNullSafe(F.col(c))
    runs = (customer_month.select("customer_id", "month", *kept).distinct().withColumn("_starts", (~same).cast("int"))
            .withColumn("_run", F.sum("_starts").over(by_month)))
    return runs.groupBy("customer_id", "_run", *kept).agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.count(F.lit(1)).cast("int").alias("months")).select(
        "customer_id", "first_month", "last_month", "months", *kept)
