"""Cohort retention: first purchases, 30-day periods, counts, rates and drill-downs.

The work is reduced to one row per customer and active day before anything
is keyed by customer, so a heavy account (such as the house account) adds at
most one row per day, and the per-customer window below is bounded by the
number of days in the report window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.codes import age_band, clean_code, ranked_tier, tier_label
from patronage.functions.dates import yyyymm
from patronage.operators.lines import distinct_lines, distinct_snapshots, shuffled
from patronage.presets import NON_PREMIUM, TIER_ORDER


def active_days(lines: DataFrame, date_col: str = "sale_date") -> DataFrame:
    """Distinct (customer_id, sale_date) pairs of the given lines."""
    return lines.select("customer_id", F.col(date_col).alias("sale_date")).distinct()


def first_purchase(days: DataFrame) -> DataFrame:
    """Earliest day per customer within the given days, with its ``yyyyMM`` cohort."""
    return (days.groupBy("customer_id").agg(F.min("sale_date").alias("first_date"))
            .withColumn("cohort", yyyymm("first_date")))


def _period(day: str, first: str, period_days: int):
    return F.floor(F.datediff(F.col(day), F.col(first)) / F.lit(period_days)).cast("int")


def cohort_activity(days: DataFrame, period_days: int = 30) -> DataFrame:
    """Per customer and active day: cohort (first day's month) and period index.

    The index is ``floor(days since the first day / period_days)``, so days
    0-29 are period 0 with the default 30-day periods.
    """
    by_customer = Window.partitionBy("customer_id")
    return (days.withColumn("_first", F.min("sale_date").over(by_customer))
            .select("customer_id", "sale_date", yyyymm("_first").alias("cohort"),
                    _period("sale_date", "_first", period_days).alias("period_index")))


def entry_activity(days: DataFrame, entry_days: DataFrame, period_days: int = 30) -> DataFrame:
    """Activity indexed from each customer's first *entry* day rather than first day.

    ``entry_days`` holds the (customer_id, sale_date) pairs that qualify as
    entry (for example a purchase in one category); ``days`` holds all active
    days. Days before entry get negative indexes; customers without an entry
    day are absent.
    """
    entry = entry_days.groupBy("customer_id").agg(F.min("sale_date").alias("_entry"))
    return (days.join(entry, "customer_id", "inner")
            .select("customer_id", "sale_date", yyyymm("_entry").alias("cohort"),
                    _period("sale_date", "_entry", period_days).alias("period_index")))


def cohort_spend_curve(daily: DataFrame, period_days: int = 30) -> DataFrame:
    """Spend of each cohort by period and its running total per cohort member.

    ``daily`` holds one row per customer and active day with that day's
    ``amount``. Per cohort and period: active customers, the period's spend,
    the cumulative spend up to that period and that total divided by the
    cohort's size (its period-0 customers). The running window is per cohort
    and holds one row per period.
    """
    first = F.min("sale_date").over(Window.partitionBy("customer_id"))
    spend = (daily.withColumn("_first", first)
             .select("customer_id", "amount", yyyymm("_first").alias("cohort"),
                     _period("sale_date", "_first", period_days).alias("period_index")))
    per = spend.groupBy("cohort", "period_index").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.sum("amount").cast("long").alias("spend"))
    by_cohort = Window.partitionBy("cohort")
    running = by_cohort.orderBy("period_index").rowsBetween(Window.unboundedPreceding,
                                                            Window.currentRow)
    size = F.max(F.when(F.col("period_index") == 0, F.col("customers"))).over(by_cohort)
    return (per.withColumn("cohort_size", size)
            .withColumn("cumulative_spend", F.sum("spend").over(running).cast("long"))
            .withColumn("spend_per_member", F.col("cumulative_spend") / F.col("cohort_size"))
            .select("cohort", "period_index", "customers", "cohort_size", "spend",
                    "cumulative_spend", "spend_per_member"))


def cohort_counts(activity: DataFrame) -> DataFrame:
    """Distinct active customers per cohort and period index.

    Spark runs the distinct count as two aggregations, each with a map-side
    partial step, so no customer list is gathered in one place.
    """
    return (activity.groupBy("cohort", "period_index")
            .agg(F.count_distinct("customer_id").alias("customers")))


def preset_retention(days: DataFrame, period_days: int = 30) -> DataFrame:
    """Retention of several kinds of cohorts at once.

    ``days`` has a row per preset, customer and active day; ``enters`` tells whether the day can start a
    membership. Periods count from the customer's first such day, negative before it; customers without
    one are left out. Returns customers, cohort size (period 0) and rate per preset, cohort and period.
    """
    entry = F.min(F.when(F.col("enters"), F.col("sale_date"))).over(Window.partitionBy("preset", "customer_id"))
    activity = (days.withColumn("_entry", entry).where("_entry is not null")
                .select("preset", "customer_id", yyyymm("_entry").alias("cohort"),
                        _period("sale_date", "_entry", period_days).alias("period_index")).distinct())
    counts = activity.groupBy("preset", "cohort", "period_index").agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("period_index") == 0, F.col("customers"))).over(Window.partitionBy("preset", "cohort"))
    return counts.withColumn("cohort_size", size).withColumn("rate", F.col("customers") / F.col("cohort_size"))


def cohort_sizes(counts: DataFrame) -> DataFrame:
    """Customers at period 0 of each cohort."""
    return (counts.filter(F.col("period_index") == 0)
            .select("cohort", F.col("customers").alias("cohort_size")))


def retention_rates(counts: DataFrame, with_size: bool = False) -> DataFrame:
    """Each cohort and period count divided by the cohort's size (its period-0 count).

    ``counts`` has one row per cohort and period, so the window per cohort
    holds at most one row per period.
    """
    size = F.max(F.when(F.col("period_index") == 0, F.col("customers"))).over(
        Window.partitionBy("cohort"))
    out = counts.withColumn("cohort_size", size).withColumn(
        "rate", F.col("customers") / F.col("cohort_size"))
    cols = ["cohort", "period_index", "customers", *(["cohort_size"] if with_size else []), "rate"]
    return out.select(*cols)


def skip_earliest_cohorts(df: DataFrame, skip: int) -> DataFrame:
    """Drop rows of the ``skip`` earliest cohorts present in ``df``.

    Cohorts are months of a bounded window, so ranking the distinct cohorts
    touches a few dozen rows.
    """
    if skip <= 0:
        return df
    ranked = (df.select("cohort").distinct()
              .withColumn("_rank", F.row_number().over(Window.orderBy("cohort"))))
    keep = ranked.filter(F.col("_rank") > skip).select("cohort")
    return df.join(F.broadcast(keep), "cohort", "left_semi")


def retention_matrix(rates: DataFrame, periods: Sequence[int] | None, skip_cohorts: int = 0,
                     prefix: str = "r") -> DataFrame:
    """One row per cohort: its size and one rate column per listed period.

    Cells with no active customers stay NULL. Listing the periods lets the
    pivot run without a pass to discover them; with ``periods=None`` every
    period present becomes a column (at most one per 30 days of the window).
    """
    if periods is None:
        found = rates.select("period_index").distinct().collect()
        periods = sorted(r.period_index for r in found)
    sized = rates.withColumn("cohort_size", F.max(
        F.when(F.col("period_index") == 0, F.col("customers"))).over(Window.partitionBy("cohort")))
    wide = (sized.groupBy("cohort", "cohort_size")
            .pivot("period_index", list(periods)).agg(F.first("rate")))
    for p in periods:
        wide = wide.withColumnRenamed(str(p), f"{prefix}{p}")
    wide = skip_earliest_cohorts(wide, skip_cohorts)
    return wide.select("cohort", F.col("cohort_size").cast("long"),
                       *[F.col(f"{prefix}{p}").cast("double") for p in periods])


def cohort_members(activity: DataFrame, cohort: str, period: int | None = None) -> DataFrame:
    """Customers of one cohort, or those of it active in one period."""
    rows = activity.filter(F.col("cohort") == cohort)
    if period is not None:
        rows = rows.filter(F.col("period_index") == period)
    return rows.select("customer_id").distinct()


def member_profiles(members: DataFrame, customer_month: DataFrame, month: dt.date) -> DataFrame:
    """Raw sex, age band and ranked tier of each member at ``month``.

    Members with no snapshot that month drop out; repeated snapshot rows
    appear once.
    """
    snap = distinct_snapshots(customer_month.filter(F.col("month") == F.lit(month))
                              .select("customer_id", "sex", "age", "grade_code"), "customer_id")
    return (members.join(shuffled(snap), "customer_id", "inner")
            .select("customer_id", "sex", age_band("age").alias("age_band"),
                    ranked_tier("grade_code").alias("ranked_tier")))


def profile_counts(profiles: DataFrame, sexes: Sequence[str] = ("1", "2")) -> DataFrame:
    """Distinct members by age band, sex and ranked tier, for the listed sex codes."""
    return (profiles.filter(F.col("sex").isin(list(sexes)))
            .groupBy("age_band", "sex", "ranked_tier")
            .agg(F.count_distinct("customer_id").alias("customers")))


def profile_marginals(counts: DataFrame) -> DataFrame:
    """One distribution each over ranked tier, age band and sex.

    Per value: the total of members and the mean count over the cells of the
    three-way table that carry that value (what a bar chart of the cells
    shows by default).
    """
    dims = ("ranked_tier", "age_band", "sex")
    parts = [counts.groupBy(F.lit(d).alias("dimension"), F.col(d).alias("value"))
             .agg(F.sum("customers").cast("long").alias("customers"),
                  F.count(F.lit(1)).alias("cells"),
                  F.avg("customers").alias("mean_cell_customers"))
             for d in dims]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _best_tier_at(members: DataFrame, customer_month: DataFrame, month: dt.date,
                  name: str) -> DataFrame:
    snap = (customer_month.filter(F.col("month") == F.lit(month))
            .join(shuffled(members), "customer_id", "left_semi")
            .groupBy("customer_id").agg(F.min(ranked_tier("grade_code")).alias(name)))
    return snap


def tier_transition(members: DataFrame, customer_month: DataFrame, before: dt.date,
                    after: dt.date) -> DataFrame:
    """Each member's best ranked tier at ``before`` and at ``after``.

    A member without a snapshot that month counts as non-premium.
    """
    none = f"{len(TIER_ORDER) + 1}.{NON_PREMIUM}"
    b = _best_tier_at(members, customer_month, before, "tier_before")
    a = _best_tier_at(members, customer_month, after, "tier_after")
    return (members.select("customer_id").distinct()
            .join(shuffled(b), "customer_id", "left").join(shuffled(a), "customer_id", "left")
            .select("customer_id", F.coalesce("tier_before", F.lit(none)).alias("tier_before"),
                    F.coalesce("tier_after", F.lit(none)).alias("tier_after")))


def member_daily_detail(lines: DataFrame, customer_month: DataFrame, cohort: str, start: dt.date,
                        end: dt.date) -> DataFrame:
    """Per member of a ``yyyyMM`` cohort and day with lines: cleaned sex, age band, tier, spend and a day count of 1.

    Spend sums the day's distinct lines. Sex (placeholders and NULL become
    ``99``), age band and tier come from the snapshot of the sale month; days
    without a snapshot drop out. Tier labels are compared as text, so the
    greatest label wins if a month has several. Lines are read once: members are told by their first day among the
    daily rows.
    """
    daily = (distinct_lines(lines, ["customer_id", "amount"]).groupBy("customer_id", "sale_date")
             .agg(F.sum("amount").alias("amount")).withColumn("month", F.trunc("sale_date", "month")))
    snap = (customer_month.filter(F.col("month").between(F.lit(dt.date(start.year, start.month, 1)), F.lit(end)))
            .groupBy("customer_id", "month")
            .agg(F.max(clean_code("sex")).alias("sex"), F.max(age_band("age")).alias("age_band"),
                 F.max(tier_label("grade_code")).alias("tier")))
    first = F.min("sale_date").over(Window.partitionBy("customer_id"))
    return (daily.join(shuffled(snap), ["customer_id", "month"], "inner").withColumn("_cohort", yyyymm(first))
            .filter(F.col("_cohort") == cohort)
            .select("customer_id", "sale_date", "sex", "age_band", "tier",
                    F.col("amount").cast("long").alias("amount"), F.lit(1).alias("days")))


def premium_in_both(transitions: DataFrame) -> DataFrame:
    """Adds a flag: premium in both months of the transition."""
    none = f"{len(TIER_ORDER) + 1}.{NON_PREMIUM}"
    return transitions.withColumn(
        "premium_in_both", (F.col("tier_before") != none) & (F.col("tier_after") != none))


def tier_retention(transitions: DataFrame) -> DataFrame:
    """Members premium in both months, and all the others."""
    flagged = premium_in_both(transitions)
    return flagged.agg(F.count_if(F.col("premium_in_both")).cast("long").alias("retained"),
                       F.count_if(~F.col("premium_in_both")).cast("long").alias("not_retained"))


def member_base(transitions: DataFrame, customer_month: DataFrame) -> DataFrame:
    """Members with both tiers, the premium-in-both flag, and the greatest sex
    code and age band over all their snapshots (NULL with none)."""
    flagged = premium_in_both(transitions)
    attrs = (customer_month.join(shuffled(flagged.select("customer_id")), "customer_id", "left_semi")
             .groupBy("customer_id")
             .agg(F.max("sex").alias("sex"), F.max(age_band("age")).alias("age_band")))
    return (flagged.join(shuffled(attrs), "customer_id", "left")
            .select("customer_id", "tier_after", "tier_before", "premium_in_both", "sex",
                    "age_band"))

