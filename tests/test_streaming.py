"""Streams take rows in any order, survive restarts and count nothing twice."""

from __future__ import annotations

import datetime as dt
import tempfile

from patronage.operators import campaigns as ops
from patronage.sources.schemas import CAMPAIGN_RESPONSE, CAMPAIGN_TARGET, PURCHASE_LINE
from patronage.streaming import campaigns, sales

# All rows are made up for these tests.


def _line(day, line_no, customer="c1", amount=100):
    at = dt.datetime.combine(day, dt.time(12))
    return (customer, day, at, "0001", 1, 1, line_no, "a", "1", "1", amount, None, None, None, at)


def _folder(label):
    return tempfile.mkdtemp(prefix=f"{label}-")


def _deliver(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).write.mode("append").parquet(folder)
    return spark.readStream.schema(schema).parquet(folder)


def test_daily_sales_take_lines_years_late_and_repeats(spark):
    new, old = dt.date(2022, 12, 1), dt.date(2020, 1, 1)
    incoming, work = _folder("lines"), _folder("work")
    for rows in ([_line(new, 1), _line(new, 2, amount=-30)],
                 [_line(old, 1), _line(new, 1)],
                 [_line(old, 1), _line(old, 2, "c2", 50), _line(new, 3, "c2", 7)]):
        stream = _deliver(spark, rows, PURCHASE_LINE, incoming)
        sales.run_daily_store_sales(stream, f"{work}/lines", f"{work}/totals", f"{work}/ck").awaitTermination()
    totals = spark.read.parquet(f"{work}/totals").drop("month").collect()
    assert sorted(tuple(r) for r in totals) == [(old, "0001", 2, 2, 150, 0, 150),
                                                (new, "0001", 3, 2, 107, -30, 77)]


def test_repeated_batch_adds_no_lines(spark):
    table = _folder("sales") + "/t"
    batch = spark.createDataFrame([_line(dt.date(2022, 1, 1), n) for n in (1, 2, 2)], PURCHASE_LINE)
    for _ in range(2):
        assert sales.append_new_lines(batch, table).count() == 2


def test_funnel_credits_purchases_that_arrive_before_their_detection(spark):
    def at(hour, day=5):
        return dt.datetime(2022, 3, day, hour)

    def target(arm, customer, when, sent):
        return ("k", "g", arm, customer, "0001", "202203", when, sent)

    def bought(arm, customer, when, amount):
        return ("k", "g", arm, customer, "0001", when, amount)

    steps = [([target("T", "t2", at(9), False)],
              [bought("T", "t1", at(12), 40), bought("T", "t1", at(12), 40), bought("C", "c1", at(8), 5)]),
             ([target("C", "c1", at(9, 9), None)], [bought("C", "c1", at(10, 9), 6)]),
             ([target("T", "t1", at(10), True), target("C", "c1", at(9), None)], [bought("T", "t2", at(11), 9)])]
    targets, responses, work = _folder("targets"), _folder("responses"), _folder("work")
    for detected, purchases in steps:
        campaigns.run_campaign_funnel(
            _deliver(spark, detected, CAMPAIGN_TARGET, targets),
            _deliver(spark, purchases, CAMPAIGN_RESPONSE, responses),
            f"{work}/events", f"{work}/funnel", f"{work}/ck").awaitTermination()
    funnel = sorted(tuple(r) for r in spark.read.parquet(f"{work}/funnel").drop("month").collect())
    assert funnel == [("0001", at(0).date(), "k", "g", 2, 1, 1, 80, 1, 0, None),
                      ("0001", at(0, 9).date(), "k", "g", 0, 0, 0, None, 1, 1, 6)]
    batch = ops.campaign_funnel(ops.detections(spark.read.parquet(targets)), spark.read.parquet(responses))
    assert sorted(tuple(r) for r in batch.collect()) == funnel
