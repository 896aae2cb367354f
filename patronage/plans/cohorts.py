"""Cohort reports: in-store cohorts, premium women's fashion drill-down,
category-entry cohorts, store matrices and the luxury member extract."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage import presets
from patronage.operators import cohorts as co
from patronage.operators.sales import approx_distinct
from patronage.operators.lines import (
    category_filter,
    distinct_lines,
    in_category,
    in_dates,
    line_filter,
    shuffled,
    with_snapshot,
)
from patronage.presets import CategoryTriple
from patronage.sources import csv as csv_io
from patronage.sources.tables import Warehouse, written
from patronage.session import fresh_path

# In-store cohorts over two calendar years.
INSTORE_START, INSTORE_END = dt.date(2021, 1, 1), dt.date(2022, 12, 31)
# Premium women's fashion: the 24 months before the report month.
FASHION_START, FASHION_END = dt.date(2020, 12, 1), dt.date(2022, 11, 30)
FASHION_COHORT, FASHION_PERIOD = "202201", 3
FASHION_MONTH, FASHION_PREVIOUS = dt.date(2022, 1, 1), dt.date(2021, 12, 1)
# Category entry and luxury cohorts: 18 months of own-floor sales.
ENTRY_START, ENTRY_END = dt.date(2021, 7, 1), dt.date(2022, 12, 31)
ENTRY_CATEGORY = (CategoryTriple(division="16"),)
LUXURY_CATEGORY = (CategoryTriple(division="12", team=("52", "53")),)
LUXURY_COHORT = "202108"
# Three-store furniture and electronics cohorts.
FURNITURE_STORES = ("0001", "0002", "0005")
FURNITURE_CATEGORY = (CategoryTriple(division=("13", "14"), team=("41", "45")),)
FOOD_CATEGORY = (CategoryTriple(division="22", team=("34", "39", "40")),)
# One store's cohorts over two fixed years.
STORE_START, STORE_END, STORE_ID = dt.date(2020, 7, 1), dt.date(2022, 6, 30), "0001"


def instore_days(wh: Warehouse, start: dt.date = INSTORE_START, end: dt.date = INSTORE_END,
                 stores=None) -> DataFrame:
    """Distinct (customer, day) of in-store lines in a window, for customers with a snapshot."""
    lines = in_dates(wh.purchase_line, start, end).filter(
        line_filter(stores=stores, channel=presets.IN_STORE_CHANNEL))
    return with_snapshot(co.active_days(lines), wh.customer_month, start=start, end=end)


def fashion_days(wh: Warehouse) -> DataFrame:
    """Distinct (customer, day) of premium-graded women's fashion lines with a snapshot."""
    lines = in_dates(wh.purchase_line, FASHION_START, FASHION_END).filter(
        line_filter(premium_grade=True))
    lines = in_category(lines, wh.store_item, presets.PREMIUM_WOMENS_FASHION)
    return with_snapshot(co.active_days(lines), wh.customer_month,
                         start=FASHION_START, end=FASHION_END)


def first_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's first in-store day of the window (earlier history is ignored)."""
    return co.first_purchase(instore_days(Warehouse(spark, root)))


def cohort_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per customer and in-store day: monthly cohort and 30-day period index."""
    return co.cohort_activity(instore_days(Warehouse(spark, root)))


def cohort_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct in-store customers per cohort and 30-day period."""
    return co.cohort_counts(co.cohort_activity(instore_days(Warehouse(spark, root))))


def cohort_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Customers entering each monthly in-store cohort."""
    first = co.first_purchase(instore_days(Warehouse(spark, root)))
    return (first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size")))


def retention_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of each in-store cohort active in each later 30-day period."""
    counts = co.cohort_counts(co.cohort_activity(instore_days(Warehouse(spark, root))))
    return co.retention_rates(counts)


def cohort_spend_curve(spark: SparkSession, root: str) -> DataFrame:
    """Spend per member of each in-store cohort, accumulated over 30-day periods.

    Days count as in the in-store cohorts; a day's spend sums its distinct
    in-store lines.
    """
    wh = Warehouse(spark, root)
    lines = in_dates(wh.purchase_line, INSTORE_START, INSTORE_END).filter(
        line_filter(channel=presets.IN_STORE_CHANNEL))
    daily = (distinct_lines(lines, ["customer_id", "amount"])
             .groupBy("customer_id", "sale_date").agg(F.sum("amount").alias("amount")))
    daily = with_snapshot(daily, wh.customer_month, start=INSTORE_START, end=INSTORE_END)
    return co.cohort_spend_curve(daily)


def _fashion_activity(wh: Warehouse) -> DataFrame:
    return co.cohort_activity(fashion_days(wh))


def retention_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Premium women's fashion retention: cohort size and rates for periods 1-12."""
    rates = co.retention_rates(co.cohort_counts(_fashion_activity(Warehouse(spark, root))))
    return co.retention_matrix(rates, range(1, 13), skip_cohorts=12, prefix="r")


def _fashion_members(wh: Warehouse) -> DataFrame:
    return co.cohort_members(_fashion_activity(wh), FASHION_COHORT, FASHION_PERIOD)


def cohort_members(spark: SparkSession, root: str) -> DataFrame:
    """Members of the January 2022 premium fashion cohort active in period 3."""
    return _fashion_members(Warehouse(spark, root))


def member_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Sex, age band and ranked tier of those members in the cohort month."""
    wh = Warehouse(spark, root)
    return co.member_profiles(_fashion_members(wh), wh.customer_month, FASHION_MONTH)


def profile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Those members counted by age band, sex (1 or 2) and ranked tier."""
    return co.profile_counts(member_profiles(spark, root))


def profile_marginals(spark: SparkSession, root: str) -> DataFrame:
    """Distributions of the member counts over tier, age band and sex."""
    return co.profile_marginals(profile_counts(spark, root))


def tier_transition(spark: SparkSession, root: str) -> DataFrame:
    """Each member's best ranked tier in December 2021 and January 2022."""
    wh = Warehouse(spark, root)
    return co.tier_transition(_fashion_members(wh), wh.customer_month, FASHION_PREVIOUS,
                              FASHION_MONTH)


def tier_retention(spark: SparkSession, root: str) -> DataFrame:
    """Members premium in both months, and the rest."""
    return co.tier_retention(tier_transition(spark, root))


def member_base(spark: SparkSession, root: str) -> DataFrame:
    """Members with both tiers, the premium-in-both flag, and sex and age band
    over all their snapshots."""
    wh = Warehouse(spark, root)
    transitions = co.tier_transition(_fashion_members(wh), wh.customer_month, FASHION_PREVIOUS,
                                     FASHION_MONTH)
    return co.member_base(transitions, wh.customer_month)


def entry_cohort_base(spark: SparkSession, root: str) -> DataFrame:
    """Everyone who entered the January 2022 premium fashion cohort, whether they came back or not.

    Per customer: tiers before and after the January regrade, whether both are premium (1 or 0), sex and age band.
    It is the base against which the returning members are compared.
    """
    wh = Warehouse(spark, root)
    entered = co.cohort_members(_fashion_activity(wh), FASHION_COHORT)
    transitions = co.tier_transition(entered, wh.customer_month, FASHION_PREVIOUS, FASHION_MONTH)
    return co.member_base(transitions, wh.customer_month).select(
        "customer_id", "tier_before", "tier_after", F.col("premium_in_both").cast("int").alias("premium_both"),
        "sex", "age_band")


def premium_cohort_drilldown(spark: SparkSession, root: str) -> DataFrame:
    """The January 2022 fashion cohort's returning members in one frame.

    Per member: the cohort's size and period-3 retention, the member's
    cohort-month profile (NULL without a snapshot), both tiers and the
    premium-in-both flag.
    """
    wh = Warehouse(spark, root)
    activity = _fashion_activity(wh)
    members = co.cohort_members(activity, FASHION_COHORT, FASHION_PERIOD)
    one_cohort = activity.filter(F.col("cohort") == FASHION_COHORT)
    rates = (co.retention_rates(co.cohort_counts(one_cohort), with_size=True)
             .filter(F.col("period_index") == FASHION_PERIOD)
             .select("cohort", "cohort_size", F.col("rate").alias("period_rate")))
    profiles = co.member_profiles(members, wh.customer_month, FASHION_MONTH)
    transitions = co.premium_in_both(
        co.tier_transition(members, wh.customer_month, FASHION_PREVIOUS, FASHION_MONTH))
    return (transitions.join(shuffled(profiles), "customer_id", "left")
            .withColumn("cohort", F.lit(FASHION_COHORT))
            .join(rates, "cohort", "left")
            .select("cohort", "cohort_size", "period_rate", "customer_id", "sex", "age_band",
                    "ranked_tier", "tier_before", "tier_after", "premium_in_both"))


def cohort_retention_report(spark: SparkSession, root: str, start: dt.date = INSTORE_START,
                            end: dt.date = INSTORE_END, stores: Sequence[str] = FURNITURE_STORES,
                            category: Sequence[CategoryTriple] = FURNITURE_CATEGORY,
                            skip_cohorts: int = 12) -> DataFrame:
    """In-store cohorts of one category's buyers: size and rates for periods 1-11.

    By default these are the furniture and electronics buyers of three stores. The tables
    are read with declared schemas and checked for required columns; the matrix is
    written as a table.
    """
    wh = Warehouse(spark, root)
    lines = in_dates(wh.purchase_line, start, end).filter(
        line_filter(stores=stores, channel=presets.IN_STORE_CHANNEL))
    lines = in_category(lines, wh.store_item, category)
    days = with_snapshot(co.active_days(lines), wh.customer_month, start=start, end=end)
    rates = co.retention_rates(co.cohort_counts(co.cohort_activity(days)))
    matrix = co.retention_matrix(rates, range(1, 12), skip_cohorts=skip_cohorts, prefix="p")
    return written(matrix, "cohort_retention_report")


def food_retention_report(spark: SparkSession, root: str) -> DataFrame:
    """Food and beverage cohorts of three stores, in cohort order: size and rates for periods 1-11."""
    return cohort_retention_report(spark, root, category=FOOD_CATEGORY).orderBy("cohort")


def store_cohort_matrix(spark: SparkSession, root: str) -> DataFrame:
    """One store's in-store cohorts over two fixed years, long form, first 6 cohorts skipped."""
    wh = Warehouse(spark, root)
    days = instore_days(wh, STORE_START, STORE_END, stores=[STORE_ID])
    rates = co.retention_rates(co.cohort_counts(co.cohort_activity(days)), with_size=True)
    matrix = co.skip_earliest_cohorts(rates, 6).select(
        "cohort", "period_index", "customers", "cohort_size", "rate")
    return written(matrix, "store_cohort_matrix")


def luxury_member_detail(wh: Warehouse) -> DataFrame:
    """Per member of the August 2021 luxury cohort and in-scope day: profile and spend."""
    lines = in_dates(wh.purchase_line, ENTRY_START, ENTRY_END).filter(
        line_filter(business_type=presets.OWN_FLOOR))
    lines = in_category(lines, wh.store_item, LUXURY_CATEGORY)
    return co.member_daily_detail(lines, wh.customer_month, LUXURY_COHORT, ENTRY_START, ENTRY_END)


def luxury_member_extract(spark: SparkSession, root: str) -> DataFrame:
    """Write the luxury members' daily detail as UTF-8 CSV and return what was written."""
    detail = luxury_member_detail(Warehouse(spark, root))
    path = fresh_path(spark, "luxury_member_extract")
    csv_io.export_csv(detail, path, overwrite=True)
    return csv_io.read_csv(spark, path, detail.schema)


def approx_cohort_counts(spark: SparkSession, root: str) -> DataFrame:
    """In-store cohort counts estimated with a mergeable HyperLogLog sketch per cell."""
    activity = co.cohort_activity(instore_days(Warehouse(spark, root)))
    return (activity.groupBy("cohort", "period_index")
            .agg(approx_distinct("customer_id").alias("customers_est")))


@dataclass(frozen=True)
class CohortPreset:
    """Which sales lines a kind of cohort is made of; ``entry`` narrows those that start a membership."""

    name: str
    start: dt.date
    end: dt.date
    stores: Sequence[str] | None = None
    channel: str | None = None
    business_type: str | None = None
    premium_grade: bool = False
    category: Sequence[CategoryTriple] | None = None
    entry: Sequence[CategoryTriple] | None = None


COHORT_PRESETS = (
    CohortPreset("store", STORE_START, STORE_END, (STORE_ID,), presets.IN_STORE_CHANNEL),
    CohortPreset("furniture", INSTORE_START, INSTORE_END, FURNITURE_STORES, presets.IN_STORE_CHANNEL,
                 category=FURNITURE_CATEGORY),
    CohortPreset("food", INSTORE_START, INSTORE_END, FURNITURE_STORES, presets.IN_STORE_CHANNEL, category=FOOD_CATEGORY),
    CohortPreset("fashion", FASHION_START, FASHION_END, premium_grade=True, category=presets.PREMIUM_WOMENS_FASHION),
    CohortPreset("luxury", ENTRY_START, ENTRY_END, business_type=presets.OWN_FLOOR, category=LUXURY_CATEGORY),
    CohortPreset("entry", ENTRY_START, ENTRY_END, business_type=presets.OWN_FLOOR, entry=ENTRY_CATEGORY),
)


def preset_days(lines: DataFrame, store_item: DataFrame, customer_month: DataFrame,
                chosen: Sequence[CohortPreset] = COHORT_PRESETS) -> DataFrame:
    """Per preset, customer and active day: whether the day can start a membership.

    The lines are read once. Each carries two bits per preset, for its scope and for entry, which are merged to
    one row per customer and day before the snapshot check; only those rows are dealt to the presets.
    """
    start, end = min(p.start for p in chosen), max(p.end for p in chosen)
    items = store_item.select("store_id", "item_id", "division", "team", "section")
    mask = F.lit(0)
    for i, p in enumerate(chosen):
        scope = F.col("sale_date").between(F.lit(p.start), F.lit(p.end)) & line_filter(
            p.stores, p.channel, p.business_type, p.premium_grade)
        if p.category is not None:
            scope = scope & category_filter(p.category)
        entry = scope if p.entry is None else scope & category_filter(p.entry)
        mask = mask + F.when(scope, 1 << 2 * i).otherwise(0) + F.when(entry, 2 << 2 * i).otherwise(0)
    days = (in_dates(lines, start, end).join(items, ["store_id", "item_id"], "left")
            .select("customer_id", "sale_date", mask.alias("mask")).where("mask > 0")
            .groupBy("customer_id", "sale_date").agg(F.bit_or("mask").alias("mask")))
    bits = F.array(*[F.struct(F.lit(p.name).alias("preset"), (F.col("mask").bitwiseAND(1 << 2 * i) > 0).alias("active"),
                              (F.col("mask").bitwiseAND(2 << 2 * i) > 0).alias("enters")) for i, p in enumerate(chosen)])
    return (with_snapshot(days, customer_month, start=start, end=end)
            .select("customer_id", "sale_date", F.inline(F.filter(bits, lambda b: b.active))).drop("active"))


def cohort_presets_report(spark: SparkSession, root: str) -> DataFrame:
    """Retention of the store, furniture, food, fashion, luxury and category-entry cohorts side by side."""
    wh = Warehouse(spark, root)
    return co.preset_retention(preset_days(wh.purchase_line, wh.store_item, wh.customer_month))


def category_entry_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Cohorts entered through a division-16 purchase, with activity in any category."""
    wh = Warehouse(spark, root)
    entry = [p for p in COHORT_PRESETS if p.name == "entry"]
    return co.preset_retention(preset_days(wh.purchase_line, wh.store_item, wh.customer_month, entry)).drop("preset")
