"""Yearly discount allowances: entitlements, the signed use ledger and utilisation.

Grants and uses are first reduced to one row per customer (and home store),
then joined; nothing is joined at ledger grain except the per-holder detail.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage import presets
from patronage.functions.codes import allowance_grade_label, tier_prefix
from patronage.functions.numeric import ratio_half_up
from patronage.operators.lines import shuffled

AMOUNTS: tuple[str, ...] = ("allowance", "gross", "eligible", "discount", "net")


def grants(limits: DataFrame, start: dt.date, end: dt.date | None = None,
           program: str = presets.PREMIUM_ALLOWANCE_PROGRAM,
           exclude_home_stores: Sequence[str] = ()) -> DataFrame:
    """Grants of one programme starting in ``start..end`` (open-ended when ``end`` is None)."""
    cond = (F.col("program") == program) & (F.col("start_date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("start_date") <= F.lit(end))
    if exclude_home_stores:
        cond = cond & ~F.col("home_store_id").isin(list(exclude_home_stores))
    return limits.filter(cond)


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0))


def grant_totals(grant_rows: DataFrame, keys: Sequence[str] = ("customer_id", "home_store_id"),
                 with_grade: bool = False) -> DataFrame:
    """Per key: maximum rate, base, extra and total (NULL parts count 0).

    With ``with_grade``, also the grade of the latest grant, the greatest code
    winning a tie on start date.
    """
    aggs = [F.max("max_rate").alias("max_rate"),
            F.sum(_zero("base")).cast("long").alias("base"),
            F.sum(_zero("extra")).cast("long").alias("extra")]
    if with_grade:
        aggs.append(F.max(F.struct("start_date", "grade_code")).alias("_latest"))
    out = grant_rows.groupBy(*keys).agg(*aggs).withColumn(
        "total", (F.col("base") + F.col("extra")).cast("long"))
    if with_grade:
        out = out.withColumn("grade", F.col("_latest.grade_code")).drop("_latest")
    return out


def allowance_entitlements(limits: DataFrame, customer_month: DataFrame, year: int,
                           grade_month: dt.date,
                           program: str = presets.PREMIUM_ALLOWANCE_PROGRAM,
                           groups: Sequence[str] = presets.ENTITLEMENT_GRADE_GROUPS) -> DataFrame:
    """Per customer, home store and coarse grade: this year's granted and booked amounts.

    The coarse grade is the first four characters of the customer's snapshot
    grade at ``grade_month``; customers outside ``groups`` or without that
    snapshot are dropped.
    """
    g = grants(limits, dt.date(year, 1, 1), dt.date(year, 12, 31), program)
    grade = (customer_month.filter(F.col("month") == F.lit(grade_month))
             .select("customer_id", tier_prefix("grade_code").alias("grade_group"))
             .filter(F.col("grade_group").isin(list(groups))).distinct())
    joined = g.join(shuffled(grade), "customer_id", "inner")
    return (joined.groupBy("customer_id", "home_store_id", "grade_group").agg(
        F.max("max_rate").alias("max_rate"),
        F.sum(_zero("base")).cast("long").alias("base"),
        F.sum(_zero("extra")).cast("long").alias("extra"),
        F.sum(F.col("booked_use") - F.col("booked_cancel")).cast("long").alias("booked_net"),
        F.sum(_zero("booked_balance")).cast("long").alias("booked_balance"))
        .withColumn("total", (F.col("base") + F.col("extra")).cast("long"))
        .select("customer_id", "home_store_id", "grade_group", "max_rate", "base", "extra",
                "total", "booked_net", "booked_balance"))


def allowance_ledger(uses: DataFrame, cancels: DataFrame, start: dt.date, end: dt.date,
                     program: str = presets.PREMIUM_ALLOWANCE_PROGRAM,
                     reason: str | None = "00", dedupe: bool = False,
                     with_kind: bool = True) -> DataFrame:
    """Uses and cancellations stacked, with only the allowance of a cancel negated.

    NULL amounts become 0. With ``dedupe`` identical ledger rows collapse, as
    a set union would; without it every stored row counts.
    """
    def side(df: DataFrame, kind: str, sign: int) -> DataFrame:
        cond = (F.col("program") == program) & F.col("use_date").between(F.lit(start), F.lit(end))
        if reason is not None:
            cond = cond & (F.col("reason") == reason)
        cols = [F.col("customer_id"), F.col("use_date"), F.col("store_id"), F.col("till_no"),
                F.col("receipt_no")]
        if with_kind:
            cols.append(F.lit(kind).alias("kind"))
        cols.append((F.lit(sign) * _zero("allowance")).cast("long").alias("allowance"))
        cols += [_zero(c).cast("long").alias(c) for c in AMOUNTS[1:]]
        return df.filter(cond).select(*cols)

    out = side(uses, "use", 1).unionByName(side(cancels, "cancel", -1))
    return out.distinct() if dedupe else out


def allowance_net_usage(ledger: DataFrame) -> DataFrame:
    """Per customer: the five ledger amounts summed over all stores."""
    return ledger.groupBy("customer_id").agg(*[F.sum(c).cast("long").alias(c) for c in AMOUNTS])


def allowance_utilization(totals: DataFrame, usage: DataFrame, stores: DataFrame) -> DataFrame:
    """Used, remaining and percentage used (2 places, half up, not capped) per grant holder.

    The percentage is 0 when nothing is used or the total is 0.
    """
    names = stores.select(F.col("store_id").alias("home_store_id"), "store_name")
    used = usage.select("customer_id", F.col("allowance").alias("used"))
    out = (totals.join(used, "customer_id", "left").join(names, "home_store_id", "left")
           .withColumn("used", F.coalesce("used", F.lit(0)).cast("long")))
    pct = F.when((F.col("used") == 0) | (F.col("total") == 0), F.lit(0.0)).otherwise(
        ratio_half_up("used", "total", 2, multiplier=100))
    return out.select("customer_id", "home_store_id", "store_name", "max_rate", "base", "extra",
                      "total", "used", (F.col("total") - F.col("used")).alias("remaining"),
                      pct.alias("used_pct"))


def home_store_utilization(totals: DataFrame, ledger: DataFrame, places: int = 1) -> DataFrame:
    """Per holder and home store: share of the allowance used overall and at the home store.

    ``totals`` is per (customer_id, home_store_id) with ``grade``, ``max_rate``
    and ``total``. Ledger rows are reduced to per customer and store first.
    """
    by_store = ledger.groupBy("customer_id", "store_id").agg(F.sum("allowance").alias("a"))
    overall = by_store.groupBy("customer_id").agg(F.sum("a").alias("used"))
    home = by_store.select("customer_id", F.col("store_id").alias("home_store_id"),
                           F.col("a").alias("home_used"))
    out = (totals.join(overall, "customer_id", "left")
           .join(home, ["customer_id", "home_store_id"], "left")
           .withColumn("used", F.coalesce("used", F.lit(0)).cast("long"))
           .withColumn("home_used", F.coalesce("home_used", F.lit(0)).cast("long")))

    def pct(c: str):
        return F.when((F.col(c) == 0) | (F.col("total") == 0), F.lit(0.0)).otherwise(
            ratio_half_up(c, "total", places, multiplier=100))

    return out.select("customer_id", "home_store_id", "grade", "max_rate", "total", "used",
                      pct("used").alias("used_pct"), "home_used",
                      pct("home_used").alias("home_used_pct"))


def store_summary(totals: DataFrame, usage: DataFrame, stores: DataFrame) -> DataFrame:
    """Per home store: holders, granted total, holders' use and share used (2 places)."""
    used = usage.select("customer_id", F.col("allowance").alias("used"))
    per = totals.join(used, "customer_id", "left").withColumn(
        "used", F.coalesce("used", F.lit(0)))
    agg = per.groupBy("home_store_id").agg(
        F.count_distinct("customer_id").alias("holders"),
        F.sum("total").cast("long").alias("total"), F.sum("used").cast("long").alias("used"))
    names = stores.select(F.col("store_id").alias("home_store_id"), "store_name")
    pct = F.when(F.col("total") == 0, F.lit(0.0)).otherwise(
        ratio_half_up("used", "total", 2, multiplier=100))
    return agg.join(names, "home_store_id", "left").select(
        "home_store_id", "store_name", "holders", "total", "used", pct.alias("used_pct"))


def monthly_burn(totals: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per home store and month: the holders' net allowance use, its running total,
    the granted total and the share used so far (2 places, half up; 0 when the
    total is 0).

    A holder's use counts at each home store where they hold a grant. Use is
    reduced to one row per customer and month before the join, and the running
    window per store holds one row per month.
    """
    use = ledger.groupBy("customer_id", F.trunc("use_date", "month").alias("month")).agg(
        F.sum("allowance").alias("a"))
    holders = totals.select("customer_id", "home_store_id").distinct()
    per = (holders.join(use, "customer_id", "inner")
           .groupBy("home_store_id", "month").agg(F.sum("a").cast("long").alias("used")))
    granted = totals.groupBy("home_store_id").agg(F.sum("total").cast("long").alias("total"))
    running = Window.partitionBy("home_store_id").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = (per.withColumn("cumulative_used", F.sum("used").over(running).cast("long"))
           .join(granted, "home_store_id", "inner"))
    pct = F.when(F.col("total") == 0, F.lit(0.0)).otherwise(
        ratio_half_up("cumulative_used", "total", 2, multiplier=100))
    return out.select("home_store_id", "month", "used", "cumulative_used", "total",
                      pct.alias("cumulative_pct"))


def allowance_detail(grant_rows: DataFrame, ledger: DataFrame, pad: int = 4) -> DataFrame:
    """Each grant with its grade label and every ledger row of its holder.

    Store, till and receipt numbers become text zero-padded to ``pad``
    characters; longer numbers are kept whole. Holders without ledger rows
    keep one row with empty ledger columns.
    """
    def padded(c: str):
        text = F.col(c).cast("string")
        return F.when(F.length(text) < pad, F.lpad(text, pad, "0")).otherwise(text).alias(c)

    g = grant_rows.select("customer_id", "home_store_id", "grade_code",
                          allowance_grade_label("grade_code").alias("grade_label"), "start_date",
                          "max_rate", _zero("base").alias("base"), _zero("extra").alias("extra"),
                          (_zero("base") + _zero("extra")).alias("total"))
    led = ledger.select("customer_id", "use_date", padded("store_id"), padded("till_no"),
                        padded("receipt_no"), *AMOUNTS)
    return g.join(led, "customer_id", "left")
