"""The customer benefit ledger: six feeds of perks, costed and labelled by tier.

Every feed returns ``customer_id, tier, date, month, category, cost, note``
plus its own source keys. The tier comes from the customer's snapshot for
the month of the benefit (rows without one drop out); ``month`` is
``yyyyMM`` text. Category names are short English labels.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.codes import is_premium, tier_label
from patronage.functions.dates import month_start, yyyymm
from patronage import presets
from patronage.operators.lines import distinct_lines, distinct_snapshots, in_dates, salted_join, shuffled

LEDGER_COLUMNS: tuple[str, ...] = ("customer_id", "tier", "date", "month", "category", "cost",
                                   "note")

# Gift classes of event payouts and their ledger categories; other classes are dropped.
GIFT_CATEGORIES: tuple[tuple[int, str], ...] = (
    (1, "gift"), (2, "voucher"), (8, "voucher"), (11, "loyalty points"))
# Tier gift classes: 10 parking, 30 anniversary gift, 60 voucher (with a fixed note).
TIER_GIFT_CATEGORIES: tuple[tuple[str, str], ...] = (
    ("10", "free parking"), ("30", "anniversary gift"), ("60", "voucher"))
TIER_GIFT_VOUCHER_NOTE = "loyalty mileage gift"
# Point reward classes: premium services, and the point discount.
POINT_CATEGORIES: tuple[tuple[str, str], ...] = (
    ("0001", "premium service"), ("0002", "premium service"), ("0003", "premium service"),
    ("0004", "premium service"), ("0005", "premium service"), ("0006", "premium service"),
    ("0009", "premium service"), ("0007", "point discount"))
# Lounge visits of these tiers are bar service; other premium tiers use the lounge.
BAR_TIER_CODES: tuple[str, ...] = ("1551", "1552")
LOUNGE_UNIT_COST = 5000
SERVICE_UNIT_COST = 5000
DISCOUNT_CATEGORY = "event discount"
SERVICE_CATEGORY = "rental and storage"


def _mapping(c: Column, pairs: Sequence[tuple[object, str]]) -> Column:
    expr = None
    for label in dict.fromkeys(lab for _, lab in pairs):
        codes = [code for code, lab in pairs if lab == label]
        cond = c.isin(codes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def snapshot_grades(customer_month: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One grade per customer and month for the months of ``start..end``."""
    months = F.col("month").between(F.lit(dt.date(start.year, start.month, 1)), F.lit(end))
    return distinct_snapshots(customer_month.filter(months).select("customer_id", "month", "grade_code"), "customer_id")


def _with_tier(df: DataFrame, grades: DataFrame, hot_customers: Sequence[str] = ()) -> DataFrame:
    """Attach the snapshot grade of the benefit's month; ``hot_customers`` are spread out."""
    keyed = df.withColumn("_m", month_start("date"))
    return salted_join(keyed, grades.withColumnRenamed("month", "_m"), ["customer_id", "_m"],
                       hot_customers).drop("_m")


def _ledger(df: DataFrame, category: Column, cost: Column, note: Column,
            keys: Sequence[str] = ()) -> DataFrame:
    return df.select("customer_id", tier_label("grade_code").alias("tier"), "date",
                     yyyymm("date").alias("month"), category.alias("category"),
                     cost.cast("long").alias("cost"), note.cast("string").alias("note"), *keys)


def gift_benefits(payouts: DataFrame, items: DataFrame, classes: DataFrame, events: DataFrame,
                  customer_month: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Event gifts, vouchers and point payouts; unmapped gift classes are dropped.

    Cost is the gift's unit cost (0 if unknown); the note is the event name.
    """
    p = in_dates(payouts, start, end, "date")
    joined = (p.join(items, "gift_code", "inner")
              .join(classes.select(F.col("class_code").try_cast("int").alias("gift_class")).distinct(),
                    "gift_class", "inner")
              .join(events.select("event_no", "store_id", "event_name"), ["event_no", "store_id"],
                    "inner"))
    tiered = _with_tier(joined, snapshot_grades(customer_month, start, end))
    category = _mapping(F.col("gift_class"), GIFT_CATEGORIES)
    out = _ledger(tiered, category, F.coalesce("unit_cost", F.lit(0)), F.col("event_name"),
                  ("event_no", "gift_code", "store_id"))
    return out.filter(F.col("category").isNotNull())


def lounge_benefits(served: DataFrame, menu: DataFrame, customer_month: DataFrame,
                    start: dt.date, end: dt.date, unit_cost: int = LOUNGE_UNIT_COST) -> DataFrame:
    """Premium customers' lounge or bar use, one row per customer and day.

    ``served`` has one row per drink (customer_id, date, menu_no); drinks not on the menu don't count.

    Cost is the drinks served times ``unit_cost``; the note is the greatest
    drink name of the day.
    """
    drinks = in_dates(served, start, end, "date").join(menu, "menu_no", "inner")
    tiered = _with_tier(drinks, snapshot_grades(customer_month, start, end)).filter(
        is_premium("grade_code"))
    bar = F.substring("grade_code", 1, 4).isin(list(BAR_TIER_CODES))
    daily = tiered.groupBy("customer_id", "date", "grade_code").agg(
        F.count(F.lit(1)).alias("_drinks"), F.max("drink_name").alias("_note"))
    category = F.when(bar, F.lit("VIP_Bar_Service")).otherwise(F.lit("Lounge_Service"))
    return _ledger(daily, category, F.col("_drinks") * F.lit(unit_cost), F.col("_note"))


def tier_gift_benefits(issues: DataFrame, catalog: DataFrame, customer_month: DataFrame,
                       start: dt.date, end: dt.date) -> DataFrame:
    """Parking, anniversary gifts and vouchers given by tier; withdrawn or unknown
    withdrawal status is excluded. Keeps the issue serial as a source key."""
    key = ["program", "year", "round", "grade", "gift_class", "gift_code"]
    i = in_dates(issues, start, end, "date").filter(
        F.col("gift_class").isin([c for c, _ in TIER_GIFT_CATEGORIES])
        & (F.col("withdrawn") == F.lit(False)))
    joined = i.join(catalog, key, "inner")
    tiered = _with_tier(joined, snapshot_grades(customer_month, start, end))
    category = _mapping(F.col("gift_class"), TIER_GIFT_CATEGORIES)
    note = F.when(F.col("gift_class") == "60", F.lit(TIER_GIFT_VOUCHER_NOTE)).otherwise(
        F.col("gift_name"))
    return _ledger(tiered, category, F.coalesce("unit_cost", F.lit(0)), note, ("serial",))


def point_benefits(uses: DataFrame, catalog: DataFrame, customer_month: DataFrame,
                   start: dt.date, end: dt.date) -> DataFrame:
    """Reward-point redemptions; cost is the points used, the note the reward name.

    Unmapped reward classes stay in the ledger with no category.
    """
    key = ["program", "year", "round", "reward_class", "reward_code"]
    joined = in_dates(uses, start, end, "date").join(catalog, key, "inner")
    tiered = _with_tier(joined, snapshot_grades(customer_month, start, end))
    category = _mapping(F.col("reward_class"), POINT_CATEGORIES)
    return _ledger(tiered, category, F.col("points"), F.col("reward_name"), ("request_no",))


def discount_benefits(discounts: DataFrame, lines: DataFrame, customer_month: DataFrame,
                      start: dt.date, end: dt.date) -> DataFrame:
    """Event discounts on receipts, credited to each distinct customer of the receipt.

    Receipts are reduced to distinct (receipt, customer) pairs before the
    join, so a receipt's many lines never multiply a discount.
    """
    d = in_dates(discounts, start, end, "sale_date")
    receipts = (in_dates(lines, start, end, "sale_date")
                .select("sale_date", "store_id", "till_no", "receipt_no", "customer_id").distinct())
    joined = (d.join(receipts, ["sale_date", "store_id", "till_no", "receipt_no"], "inner")
              .withColumnRenamed("sale_date", "date"))
    tiered = _with_tier(joined, snapshot_grades(customer_month, start, end),
                        (presets.HOUSE_ACCOUNT,))
    out = _ledger(tiered, F.lit(DISCOUNT_CATEGORY), F.col("amount"), F.col("event_name"),
                  ("store_id", "till_no", "receipt_no", "line_no"))
    return out.withColumnRenamed("date", "sale_date")


def service_benefits(uses: DataFrame, types: DataFrame, customer_month: DataFrame,
                     start: dt.date, end: dt.date, unit_cost: int = SERVICE_UNIT_COST) -> DataFrame:
    """Members' rental and storage services at a flat provisional cost.

    The service-type table repeats rows, so it is made distinct first; the
    result is distinct with the service serial and store included.
    """
    names = types.select("service_code", "service_name").distinct()
    u = in_dates(uses, start, end, "date").filter(F.col("is_member") == F.lit(True))
    tiered = _with_tier(u.join(names, "service_code", "inner"),
                        snapshot_grades(customer_month, start, end))
    return _ledger(tiered, F.lit(SERVICE_CATEGORY), F.lit(unit_cost), F.col("service_name"),
                   ("serial", "store_id")).distinct()


def benefit_cost_summary(ledger: DataFrame) -> DataFrame:
    """Per tier and category: customers, benefit rows and total cost."""
    return ledger.groupBy("tier", "category").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("benefits"), F.sum("cost").cast("long").alias("cost"))


def benefit_ledger(gift: DataFrame, lounge: DataFrame, tier_gift: DataFrame, point: DataFrame,
                   discount: DataFrame, service: DataFrame) -> DataFrame:
    """All six feeds on the shared columns. Only tier gifts are deduplicated, once
    their serial is dropped; the other feeds keep every row."""
    cols = list(LEDGER_COLUMNS)
    discount = discount.withColumnRenamed("sale_date", "date")
    parts = [gift.select(*cols), lounge.select(*cols), tier_gift.select(*cols).distinct(),
             point.select(*cols), discount.select(*cols), service.select(*cols)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gift_event_returns(payouts: DataFrame, events: DataFrame, gifts: DataFrame, lines: DataFrame) -> DataFrame:
    """Per gift event and store: what was given away, and what its receivers spent there on the day.

    ``payouts`` (event_no, store_id, customer_id, date, gift_code) of unknown events are left out; gifts without a
    known cost cost nothing. Both sides are reduced to customer and day before they meet, so a line
    counts once per event, and a heavy customer brings one row a day.
    """
    given = (payouts.join(events.select("event_no", "store_id", "event_name"), ["event_no", "store_id"])
             .join(gifts.select("gift_code", "unit_cost"), "gift_code", "left")
             .groupBy("event_no", "store_id", "event_name", "customer_id", "date")
             .agg(F.count(F.lit(1)).alias("payouts"), F.sum(F.coalesce("unit_cost", F.lit(0))).alias("gift_cost")))
    spent = (distinct_lines(lines, ["customer_id", "amount"]).groupBy("store_id", "customer_id", F.col("sale_date").alias("date"))
             .agg(F.sum("amount").alias("sales")))
    sales = F.sum(F.coalesce("sales", F.lit(0)))
    by_customer = (given.join(spent, ["store_id", "customer_id", "date"], "left")
                   .groupBy("event_no", "store_id", "event_name", "customer_id")
                   .agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"),
                        F.sum("payouts").alias("payouts"), F.sum("gift_cost").alias("gift_cost"), sales.alias("sales")))
    totals = by_customer.groupBy("event_no", "store_id", "event_name").agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"),
        F.count(F.lit(1)).alias("customers"), *[F.sum(c).alias(c) for c in ("payouts", "gift_cost", "sales")])
    return totals.withColumn("cost_share", F.when(F.col("sales") > 0, F.col("gift_cost") / F.col("sales")))


def benefit_returns(ledger: DataFrame, lines: DataFrame, customer_month: DataFrame, start: dt.date,
                    end: dt.date) -> DataFrame:
    """Per tier and month: the cost of perks, and the sales to customers with and without one that month.

    Sales and perks are reduced to customer and month, stacked and summed once. A customer's tier is
    that of the month's snapshot; those without one count as not premium. The two parts add up to the month's sales.
    """
    sales = (distinct_lines(in_dates(lines, start, end), ["customer_id", "amount"])
             .groupBy("customer_id", month_start("sale_date").alias("month")).agg(F.sum("amount").alias("sales")))
    perks = ledger.groupBy("customer_id", month_start("date").alias("month")).agg(
        F.count(F.lit(1)).alias("perks"), F.sum("cost").alias("cost"))
    grades = snapshot_grades(customer_month, start, end)
    both = (sales.unionByName(perks, allowMissingColumns=True).groupBy("customer_id", "month")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("sales", "perks", "cost")])
            .join(shuffled(grades), ["customer_id", "month"], "left").withColumn("tier", tier_label("grade_code")))
    received = F.col("perks") > 0
    return both.groupBy("tier", "month").agg(
        F.count(F.when(received, F.lit(1))).alias("receivers"), F.sum("perks").alias("perks"), F.sum("cost").alias("cost"),
        F.sum(F.when(received, F.col("sales")).otherwise(0)).alias("receiver_sales"),
        F.count(F.when(~received, F.lit(1))).alias("other_customers"),
        F.sum(F.when(~received, F.col("sales")).otherwise(0)).alias("other_sales"))
