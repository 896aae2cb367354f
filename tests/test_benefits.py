"""Hand-computed cases for the benefit feeds and the ledger."""

from __future__ import annotations

import datetime as dt

from patronage.operators import benefits as bn
from patronage.plans import benefits as reports

from tests.support import scale_dir

D = dt.date
START, END = D(2022, 1, 1), D(2022, 12, 31)


def _cm(spark, grade="155201"):
    return spark.createDataFrame([("k", D(2022, 3, 1), grade), ("k", D(2022, 3, 1), grade)],
                                 "customer_id string, month date, grade_code string")


def test_lounge_one_row_per_day_costed_by_drinks(spark):
    served = spark.createDataFrame([("k", D(2022, 3, 5), n) for n in (1, 2, 3)],
                                   "customer_id string, date date, menu_no int")
    menu = spark.createDataFrame([(1, "americano"), (2, "latte"), (3, "tea")],
                                 "menu_no int, drink_name string")
    out = bn.lounge_benefits(served, menu, _cm(spark), START, END).collect()
    assert len(out) == 1
    assert (out[0].cost, out[0].note, out[0].category, out[0].tier) == (
        15000, "tea", "VIP_Bar_Service", "VIP")


def test_lounge_skips_non_premium(spark):
    served = spark.createDataFrame([("k", D(2022, 3, 5), 1)], "customer_id string, date date, menu_no int")
    menu = spark.createDataFrame([(1, "tea")], "menu_no int, drink_name string")
    assert bn.lounge_benefits(served, menu, _cm(spark, "300001"), START, END).count() == 0


def test_discount_on_a_receipt_with_three_lines_is_one_row(spark):
    disc = spark.createDataFrame([(D(2022, 3, 5), "0001", 1, 7, 1, "Spring Sale ", 500)],
                                 "sale_date date, store_id string, till_no int, receipt_no int, "
                                 "line_no int, event_name string, amount long")
    lines = spark.createDataFrame([(D(2022, 3, 5), "0001", 1, 7, n, "k") for n in (1, 2, 3)],
                                  "sale_date date, store_id string, till_no int, receipt_no int, "
                                  "line_no int, customer_id string")
    out = bn.discount_benefits(disc, lines, _cm(spark), START, END).collect()
    assert len(out) == 1 and out[0].cost == 500 and out[0].note == "Spring Sale "
    assert out[0].month == "202203"


def test_tier_gifts_drop_withdrawn_and_unknown(spark):
    cat = spark.createDataFrame([("P", 2022, 1, "1552", "10", "A", "parking ticket", None)],
                                "program string, year int, round int, grade string, "
                                "gift_class string, gift_code string, gift_name string, unit_cost long")
    issues = spark.createDataFrame(
        [("k", D(2022, 3, 5), s, w, "P", 2022, 1, "1552", "10", "A")
         for s, w in ((1, False), (2, False), (3, True), (4, None))],
        "customer_id string, date date, serial long, withdrawn boolean, program string, "
        "year int, round int, grade string, gift_class string, gift_code string")
    out = bn.tier_gift_benefits(issues, cat, _cm(spark), START, END)
    assert sorted(r.serial for r in out.collect()) == [1, 2]
    assert {r.cost for r in out.collect()} == {0}


def test_ledger_deduplicates_only_tier_gifts(spark):
    cols = "customer_id string, tier string, date date, month string, category string, cost long, note string"
    row = ("k", "VIP", D(2022, 3, 5), "202203", "c", 1, "n")
    tier_gift = spark.createDataFrame([row + (1,), row + (2,)], cols + ", serial long")
    service = spark.createDataFrame([row + (1, "0001"), row + (2, "0001")],
                                    cols + ", serial long, store_id string")
    empty = spark.createDataFrame([], cols)
    disc = spark.createDataFrame([], cols.replace("date date", "sale_date date"))
    ledger = bn.benefit_ledger(empty, empty, tier_gift, empty, disc, service)
    assert ledger.count() == 3
    assert ledger.columns == list(bn.LEDGER_COLUMNS)


def test_point_classes_without_mapping_keep_a_null_category(spark):
    cat = spark.createDataFrame([("P", 2022, 1, c, "R", f"reward {c}") for c in ("0001", "0007", "0008")],
                                "program string, year int, round int, reward_class string, "
                                "reward_code string, reward_name string")
    uses = spark.createDataFrame([("k", D(2022, 3, 5), n, 1000, "P", 2022, 1, c, "R")
                                  for n, c in enumerate(("0001", "0007", "0008"))],
                                 "customer_id string, date date, request_no long, points long, "
                                 "program string, year int, round int, reward_class string, "
                                 "reward_code string")
    got = sorted((r.category or "") for r in bn.point_benefits(uses, cat, _cm(spark), START, END).collect())
    assert got == ["", "point discount", "premium service"]


def test_ledger_holds_all_feeds_and_the_summary_rolls_it_up(spark):
    root = scale_dir("sf0.001")
    feeds = [reports.gift_benefits, reports.lounge_benefits, reports.point_benefits, reports.service_benefits,
             reports.discount_benefits]
    sizes = [f(spark, root).count() for f in feeds]
    tier_gifts = reports.tier_gift_benefits(spark, root).drop("serial").distinct().count()
    ledger = reports.benefit_ledger_report(spark, root).collect()
    assert min(sizes) > 0 and tier_gifts > 0
    assert len(ledger) == sum(sizes) + tier_gifts
    groups = {}
    for row in ledger:
        groups.setdefault((row.tier, row.category), []).append(row)
    want = {key: (len({r.customer_id for r in rows}), len(rows), sum(r.cost or 0 for r in rows))
            for key, rows in groups.items()}
    got = {(r.tier, r.category): (r.customers, r.benefits, r.cost or 0)
           for r in reports.benefit_cost_summary(spark, root).collect()}
    assert got == want


def test_discounts_read_sales_once(spark):
    plan = reports.discount_benefits(spark, scale_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sold_at") == 1
