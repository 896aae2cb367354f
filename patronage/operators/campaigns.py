"""Campaign response: treated against control customers, same-day attribution.

A purchase is credited to a detection of the same campaign, group, arm,
customer and store when it is positive, on the detection's calendar day and
strictly later, and (for treated customers) the message was delivered. Each
purchase is credited once, to the earliest such detection. Because the
earliest eligible detection of a day is the only candidate, detections are
first reduced to one row per key and day, and purchases join to that with an
equi-join on six keys: no purchase is multiplied by repeated detections.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage import presets

KEYS: tuple[str, ...] = ("campaign_id", "group_id", "arm", "customer_id", "store_id")
CELL: tuple[str, ...] = ("store_id", "day", "campaign_id", "group_id")
TREATED, CONTROL = "T", "C"


def _wall_clock(day: dt.date):
    """Midnight of ``day`` as a time-zone-free timestamp literal, comparable with
    ``detected_at`` in any session time zone and still pushed to the scan."""
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def detections(targets: DataFrame, start: dt.date | None = None, end: dt.date | None = None,
               months: Sequence[str] | None = None,
               exclude_stores: Sequence[str] = (presets.HEAD_OFFICE,)) -> DataFrame:
    """Treated and control detections, optionally bounded by day and ``yyyyMM`` month."""
    cond = F.col("arm").isin(TREATED, CONTROL)
    if months is not None:
        cond = cond & F.col("month").isin(list(months))
    if exclude_stores:
        cond = cond & ~F.col("store_id").isin(list(exclude_stores))
    if start is not None:
        cond = cond & (F.col("detected_at") >= _wall_clock(start))
    if end is not None:
        cond = cond & (F.col("detected_at") < _wall_clock(end + dt.timedelta(days=1)))
    return targets.filter(cond).withColumn("day", F.to_date("detected_at"))


def match_responses(targets: DataFrame, responses: DataFrame) -> DataFrame:
    """Every detection left-joined to the customer's purchases on the five keys (no time test)."""
    r = responses.select(*KEYS, "sold_at", "amount")
    return targets.select(*KEYS, "detected_at", "sent").join(r, list(KEYS), "left")


def earliest_eligible(dets: DataFrame) -> DataFrame:
    """Per key and day: the earliest detection that may earn credit.

    Controls always may; treated customers only when the message was sent.
    """
    eligible = (F.col("arm") == CONTROL) | F.coalesce(F.col("sent"), F.lit(False))
    return (dets.filter(eligible).groupBy(*KEYS, "day")
            .agg(F.min("detected_at").alias("detected_at")))


def attribute_purchases(dets: DataFrame, responses: DataFrame) -> DataFrame:
    """Purchases credited to the earliest eligible detection of their day.

    Repeated identical purchase rows are each kept.
    """
    first = earliest_eligible(dets)
    r = (responses.filter(F.col("amount") > 0)
         .select(*KEYS, F.to_date("sold_at").alias("day"), "sold_at", "amount"))
    return (r.join(first, [*KEYS, "day"], "inner")
            .filter(F.col("sold_at") > F.col("detected_at"))
            .select(*KEYS, "day", "detected_at", "sold_at", "amount"))


def customer_flags(dets: DataFrame, credited: DataFrame) -> DataFrame:
    """Per cell, arm and customer: any delivery, and the credited amount (NULL if none)."""
    seen = dets.groupBy(*CELL, "arm", "customer_id").agg(
        F.max(F.coalesce(F.col("sent"), F.lit(False))).alias("sent"))
    bought = credited.groupBy(*CELL, "arm", "customer_id").agg(F.sum("amount").alias("amount"))
    return seen.join(bought, [*CELL, "arm", "customer_id"], "left")


def _arm_counts(flags: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per-arm customer counts and amounts from flags with one row per keys, arm and customer.

    Because each customer appears once per arm in ``flags``, plain
    conditional counts are distinct counts, and the aggregation needs no
    row expansion for several distinct aggregates.
    """
    t = F.col("arm") == TREATED
    c = F.col("arm") == CONTROL
    buyer = F.col("amount").isNotNull()
    return flags.groupBy(*keys).agg(
        F.count(F.when(t, F.lit(1))).alias("treated"),
        F.count(F.when(t & F.col("sent"), F.lit(1))).alias("sent"),
        F.count(F.when(t & buyer, F.lit(1))).alias("treated_buyers"),
        F.sum(F.when(t, F.col("amount"))).cast("long").alias("treated_amount"),
        F.count(F.when(c, F.lit(1))).alias("controls"),
        F.count(F.when(c & buyer, F.lit(1))).alias("control_buyers"),
        F.sum(F.when(c, F.col("amount"))).cast("long").alias("control_amount"))


def campaign_funnel(dets: DataFrame, responses: DataFrame) -> DataFrame:
    """Per store, day, campaign and group: treated, delivered, buyers and credited amounts.

    Detections and credits are first reduced to one row per cell, arm and
    customer, so the final counts are plain counts.
    """
    flags = customer_flags(dets, attribute_purchases(dets, responses))
    return _arm_counts(flags, CELL).select(
        *CELL, "treated", "sent", "treated_buyers", "treated_amount", "controls",
        "control_buyers", "control_amount")


def campaign_lift(dets: DataFrame, responses: DataFrame) -> DataFrame:
    """Per campaign and group over all detections: buying rates of treated and
    control customers and their difference."""
    credited = attribute_purchases(dets, responses)
    keys = ("campaign_id", "group_id")
    seen = dets.select(*keys, "arm", "customer_id").distinct()
    bought = credited.select(*keys, "arm", "customer_id").distinct().withColumn(
        "amount", F.lit(1))
    flags = seen.join(bought, [*keys, "arm", "customer_id"], "left").withColumn(
        "sent", F.lit(True))
    counts = _arm_counts(flags, keys)
    tr = F.when(F.col("treated") > 0, F.col("treated_buyers") / F.col("treated"))
    cr = F.when(F.col("controls") > 0, F.col("control_buyers") / F.col("controls"))
    return counts.select(*keys, "treated", "treated_buyers", tr.alias("treated_rate"),
                         "controls", "control_buyers", cr.alias("control_rate"),
                         (tr - cr).alias("lift"))


def campaign_report(funnel: DataFrame, stores: DataFrame, campaigns: DataFrame) -> DataFrame:
    """The funnel with store, campaign and group names and campaign dates.

    Cells whose store or campaign group is unknown are dropped.
    """
    names = campaigns.select("campaign_id", "group_id", "campaign_name", "group_name",
                             "start_date", "end_date")
    return (funnel.join(stores.select("store_id", "store_name"), "store_id", "inner")
            .join(names, ["campaign_id", "group_id"], "inner")
            .select("store_id", "store_name", "start_date", "end_date", "day", "campaign_id", "campaign_name",
                    "group_id", "group_name", "treated", "sent", "treated_buyers",
                    "treated_amount", "controls", "control_buyers", "control_amount"))


def contact_pressure(dets: DataFrame, responses: DataFrame, days: int = 30) -> DataFrame:
    """How customers respond to a message by the number of days with one in the ``days`` days before.

    A contact is a customer and day with at least one delivered message. It brings the purchases that are credited
    to a message of that day, each once. A customer's window holds one row per contact.
    """
    sent = dets.where((F.col("arm") == TREATED) & F.col("sent"))
    contacts = sent.select("customer_id", "day").distinct()
    bought = (attribute_purchases(sent, responses).groupBy("customer_id", "day").agg(F.sum("amount").alias("amount")))
    recent = (Window.partitionBy("customer_id").orderBy(F.datediff("day", F.lit(dt.date(1970, 1, 1))))
              .rangeBetween(-days, -1))
    counted = (contacts.join(bought, ["customer_id", "day"], "left")
               .withColumn("messages_before", F.count(F.lit(1)).over(recent).cast("int")))
    return (counted.groupBy("messages_before").agg(
        F.count(F.lit(1)).alias("contacts"), F.count("amount").alias("buyers"),
        F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"))
        .select("messages_before", "contacts", "buyers", (F.col("buyers") / F.col("contacts")).alias("buyer_rate"), "amount"))
