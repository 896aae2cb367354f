"""Ingest quarantines bad rows and is idempotent; snapshot upserts are idempotent
and order-free; the CSV round trip loses nothing."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from patronage.sources import csv as csv_io
from patronage.sources import ingest
from patronage.sources.schemas import CUSTOMER_MONTH, PURCHASE_LINE
from patronage.sources.tables import read_table
from tests.support import scale_dir


def _tmp(label):
    return tempfile.mkdtemp(prefix=f"{label}-") + "/t"


def _line(**changed):
    """A receipt line made up for the test."""
    at = dt.datetime(2022, 3, 5, 12)
    row = {"customer_id": "0000000001", "sale_date": at.date(), "sold_at": at, "store_id": "0001",
           "till_no": 1, "receipt_no": 1, "line_no": 1, "item_id": "a", "channel": "1",
           "business_type": "1", "amount": 100, "grade_code": None, "sex": None, "age": None,
           "loaded_at": at} | changed
    return tuple(row[c] for c in PURCHASE_LINE.fieldNames())


def test_loading_again_changes_neither_the_table_nor_quarantine(spark):
    april = dt.date(2022, 4, 1)
    good = [_line(), _line(line_no=2), _line(sale_date=april, line_no=3)]
    bad = {"null customer_id": _line(customer_id=None), "null sale_date": _line(sale_date=None),
           "null amount": _line(amount=None, sale_date=april), "bad channel": _line(channel="9")}
    raw, table, quarantine = _tmp("raw"), _tmp("sales"), _tmp("quarantine")
    spark.createDataFrame([*good, good[0], *bad.values(), bad["bad channel"]], PURCHASE_LINE).write.parquet(raw)
    for _ in range(2):
        loaded = ingest.ingest_purchase_lines(spark, raw, table, quarantine)
        assert sorted(tuple(r)[:-1] for r in loaded.collect()) == sorted(good)
        kept = spark.read.parquet(quarantine).select("failure", *PURCHASE_LINE.fieldNames()).collect()
        assert len(kept) == len(bad) and {r[0]: tuple(r)[1:] for r in kept} == bad
    later, more = _tmp("later"), _line(line_no=4)
    spark.createDataFrame([more], PURCHASE_LINE).write.parquet(later)
    loaded = ingest.ingest_purchase_lines(spark, later, table, quarantine)
    assert sorted(tuple(r)[:-1] for r in loaded.collect()) == sorted([*good, more])


def test_table_holds_every_passing_line_once(spark):
    raw = scale_dir("odd") + "/purchase_line.parquet"
    loaded = ingest.ingest_purchase_lines(spark, raw, _tmp("sales"), _tmp("quarantine")).drop("month")
    lines = spark.read.parquet(raw)
    passing = lines.filter(ingest.line_check_failures(lines).isNull()).distinct()
    assert loaded.count() == passing.count() and loaded.exceptAll(passing).count() == 0


def test_snapshot_upsert_is_idempotent_and_order_free(spark):
    cm = read_table(spark, scale_dir("sf0.001"), "customer_month")
    months = sorted(r.month for r in cm.select("month").distinct().collect())
    forward, backward = _tmp("fwd"), _tmp("bwd")
    for m in months[:6]:
        ingest.upsert_snapshots(spark, cm.filter(F.col("month") == m), forward)
    for m in reversed(months[:6]):
        ingest.upsert_snapshots(spark, cm.filter(F.col("month") == m), backward)
    ingest.upsert_snapshots(spark, cm.filter(F.col("month") == months[2]), forward)
    a = spark.read.parquet(forward).select(*CUSTOMER_MONTH.fieldNames())
    b = spark.read.parquet(backward).select(*CUSTOMER_MONTH.fieldNames())
    expected = cm.filter(F.col("month").isin(months[:6])).distinct()
    assert a.count() == expected.count() == a.select("customer_id", "month").distinct().count()
    assert a.exceptAll(b).count() == 0 and a.exceptAll(expected).count() == 0


def test_csv_round_trip_keeps_text_nulls_and_empty_strings(spark):
    # Made-up rows for the test: leading zeros, Unicode, placeholders, empty and NULL text.
    rows = [("0000000001", dt.date(2022, 12, 1), "155201", True, "#", "~", "0001"),
            ("0000000002", dt.date(2022, 12, 1), None, None, "", None, " 0002 "),
            ("0000000004", dt.date(2022, 12, 1), "\\N", None, "\\\\N", "\\", "\\Name"),
            ("0000000003", dt.date(2022, 12, 1), '12"3', False, "2", "45", "가나다, \\n")]
    df = spark.createDataFrame(rows, CUSTOMER_MONTH)
    path = _tmp("csv")
    csv_io.export_csv(df, path)
    back = csv_io.read_csv(spark, path, CUSTOMER_MONTH)
    assert sorted(back.collect()) == sorted(df.collect())


def test_lines_schema_is_declared():
    assert PURCHASE_LINE["customer_id"].dataType.simpleString() == "string"
