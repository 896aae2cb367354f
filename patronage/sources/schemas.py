"""Declared schemas of the warehouse tables the reports read.

Ids and codes are text because leading zeros carry meaning; money is a long
in won; months are first-of-month dates. ``REQUIRED`` lists the columns that
are never NULL in a healthy feed.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, I, L = StringType(), DateType(), IntegerType(), LongType()
B, TS = BooleanType(), TimestampNTZType()

PURCHASE_LINE = _schema(
    ("customer_id", S), ("sale_date", D), ("sold_at", TS), ("store_id", S), ("till_no", I),
    ("receipt_no", I), ("line_no", I), ("item_id", S), ("channel", S), ("business_type", S),
    ("amount", L), ("grade_code", S), ("sex", S), ("age", S), ("loaded_at", TS))

CUSTOMER_MONTH = _schema(
    ("customer_id", S), ("month", D), ("grade_code", S), ("is_primary", B), ("sex", S),
    ("age", S), ("home_store_id", S))

STORE_ITEM = _schema(
    ("store_id", S), ("item_id", S), ("division", S), ("team", S), ("section", S), ("item_name", S))

STORE = _schema(("store_id", S), ("store_name", S), ("store_kind", S), ("opened_on", D))

CAMPAIGN = _schema(
    ("campaign_id", S), ("group_id", S), ("campaign_name", S), ("group_name", S),
    ("start_date", D), ("end_date", D))

CAMPAIGN_TARGET = _schema(
    ("campaign_id", S), ("group_id", S), ("arm", S), ("customer_id", S), ("store_id", S),
    ("month", S), ("detected_at", TS), ("sent", B))

CAMPAIGN_RESPONSE = _schema(
    ("campaign_id", S), ("group_id", S), ("arm", S), ("customer_id", S), ("store_id", S),
    ("sold_at", TS), ("amount", L))

ALLOWANCE_LIMIT = _schema(
    ("customer_id", S), ("program", S), ("home_store_id", S), ("grade_code", S),
    ("start_date", D), ("max_rate", I), ("base", L), ("extra", L), ("booked_use", L),
    ("booked_cancel", L), ("booked_balance", L))

_ALLOWANCE_MOVE = (
    ("customer_id", S), ("program", S), ("reason", S), ("use_date", D), ("store_id", S),
    ("till_no", I), ("receipt_no", I), ("allowance", L), ("gross", L), ("eligible", L),
    ("discount", L), ("net", L))
ALLOWANCE_USE = _schema(*_ALLOWANCE_MOVE)
ALLOWANCE_CANCEL = _schema(*_ALLOWANCE_MOVE)

DISCOUNT_LINE = _schema(
    ("sale_date", D), ("store_id", S), ("till_no", I), ("receipt_no", I), ("line_no", I),
    ("event_name", S), ("amount", L))

GIFT_PAYOUT = _schema(
    ("customer_id", S), ("pay_date", D), ("store_id", S), ("event_no", S), ("gift_code", S))

LOUNGE_VISIT = _schema(
    ("seq_no", L), ("visit_date", D), ("customer_id", S), ("drinks", ArrayType(S)))

TIER_PERK = _schema(
    ("serial", L), ("customer_id", S), ("perk_date", D), ("kind", S), ("program", S), ("year", S),
    ("round", S), ("grade", S), ("class", S), ("code", S), ("points", L), ("withdrawn", B))

SERVICE_USE = _schema(
    ("serial", L), ("store_id", S), ("customer_id", S), ("use_date", D), ("service_code", S),
    ("is_member", B))

PERK_CATALOG = _schema(
    ("kind", S), ("store_id", S), ("program", S), ("year", S), ("round", S), ("grade", S),
    ("class", S), ("code", S), ("name", S), ("gift_class", I), ("unit_cost", L))

RFM_INPUT = _schema(("customer_id", S), ("r", I), ("f", L), ("m", L))

SCHEMAS: dict[str, StructType] = {
    "purchase_line": PURCHASE_LINE,
    "customer_month": CUSTOMER_MONTH,
    "store_item": STORE_ITEM,
    "store": STORE,
    "campaign": CAMPAIGN,
    "campaign_target": CAMPAIGN_TARGET,
    "campaign_response": CAMPAIGN_RESPONSE,
    "allowance_limit": ALLOWANCE_LIMIT,
    "allowance_use": ALLOWANCE_USE,
    "allowance_cancel": ALLOWANCE_CANCEL,
    "discount_line": DISCOUNT_LINE,
    "gift_payout": GIFT_PAYOUT,
    "lounge_visit": LOUNGE_VISIT,
    "tier_perk": TIER_PERK,
    "service_use": SERVICE_USE,
    "perk_catalog": PERK_CATALOG,
}

REQUIRED: dict[str, tuple[str, ...]] = {
    "purchase_line": ("customer_id", "sale_date", "sold_at", "store_id", "till_no", "receipt_no",
                      "line_no", "item_id", "channel", "business_type", "amount", "loaded_at"),
    "customer_month": ("customer_id", "month", "home_store_id"),
    "store_item": ("store_id", "item_id", "division", "team", "section", "item_name"),
    "store": ("store_id", "store_name", "store_kind", "opened_on"),
    "campaign": ("campaign_id", "group_id", "campaign_name", "group_name", "start_date",
                 "end_date"),
    "campaign_target": ("campaign_id", "group_id", "arm", "customer_id", "store_id", "month",
                        "detected_at"),
    "campaign_response": ("campaign_id", "group_id", "arm", "customer_id", "store_id", "sold_at",
                          "amount"),
    "allowance_limit": ("customer_id", "program", "home_store_id", "grade_code", "start_date",
                        "max_rate", "booked_use", "booked_cancel"),
    "allowance_use": ("customer_id", "program", "reason", "use_date", "store_id", "till_no",
                      "receipt_no"),
    "allowance_cancel": ("customer_id", "program", "reason", "use_date", "store_id", "till_no",
                         "receipt_no"),
    "discount_line": ("sale_date", "store_id", "till_no", "receipt_no", "line_no", "event_name",
                      "amount"),
}

# Columns that identify one receipt line; equal keys mean copies of one line.
LINE_KEY: tuple[str, ...] = ("sale_date", "store_id", "till_no", "receipt_no", "line_no")
RECEIPT_KEY: tuple[str, ...] = ("sale_date", "store_id", "till_no", "receipt_no")
