"""Hand-computed cases for the operators: boundaries, NULLs and repeated rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from patronage.functions import age_band, allowance_grade_label, clean_code, is_premium
from patronage.functions import ranked_tier, ratio_half_up, tier_label
from patronage.operators import allowance as al
from patronage.operators import campaigns as ca
from patronage.operators import cohorts as co
from patronage.operators import ranking, rfm
from patronage.operators import tiers as ti
from patronage.operators.lines import with_snapshot

D = dt.date


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_tier_labels(spark):
    df = spark.createDataFrame([("111901",), ("155201",), ("9000",), (None,), ("1221xx",)],
                               "g string")
    out = df.select(tier_label("g").alias("t"), ranked_tier("g").alias("r"),
                    is_premium("g").alias("p")).collect()
    assert [tuple(r) for r in out] == [
        ("AVE", "1.AVE", True), ("VIP", "7.VIP", True), ("NON_EXCLL", "8.NON_EXCLL", False),
        ("NON_EXCLL", "8.NON_EXCLL", False), ("MVG_L", "2.MVG_L", True)]


def test_age_bands_and_junk(spark):
    ages = ["0", "19", "20", "99", "100", "#", None, " 25", "25 ", "-5", "007", "3.5", "25\n"]
    df = spark.createDataFrame([(a,) for a in ages], "age string")
    got = [r[0] for r in df.select(age_band("age")).collect()]
    assert got == ["10s", "10s", "20s", "90s", "99s", "99s", "99s", "99s", "99s", "99s", "10s",
                   "99s", "99s"]


def test_clean_code_and_grade_names(spark):
    df = spark.createDataFrame([("#",), ("~",), (None,), ("1",), ("2A",), ("2a",), ("26",)],
                               "c string")
    out = df.select(clean_code("c"), allowance_grade_label("c")).collect()
    assert [tuple(r) for r in out] == [("99", "Customer"), ("99", "Customer"), ("99", "Customer"),
                                       ("1", "Customer"), ("2A", "AVE-PURPLE1"),
                                       ("2a", "Customer"), ("26", "AVE-ORANGE")]


def test_half_up_rounding_is_exact(spark):
    df = spark.createDataFrame([(1005, 1000), (744, 758), (-1005, 1000), (1, 0)], "n long, d long")
    got = [r[0] for r in df.select(ratio_half_up("n", "d", 2)).collect()]
    assert got == [1.01, 0.98, -1.01, None]
    pct = df.select(ratio_half_up("n", "d", 2, multiplier=100)).collect()[1][0]
    assert pct == 98.15


def _days(spark, pairs):
    return spark.createDataFrame([(c, D(*d)) for c, d in pairs], "customer_id string, sale_date date")


def test_cohort_counts_by_30_day_periods(spark):
    days = _days(spark, [("a", (2022, 1, 10)), ("a", (2022, 2, 8)), ("a", (2022, 2, 9)),
                         ("a", (2022, 4, 10)), ("b", (2022, 1, 31)), ("b", (2022, 1, 31)),
                         ("b", (2022, 3, 1))]).distinct()
    counts = co.cohort_counts(co.cohort_activity(days))
    assert rows(counts, "cohort", "period_index", "customers") == [
        ("202201", 0, 2), ("202201", 1, 1), ("202201", 3, 1)]
    rates = co.retention_rates(counts)
    assert rows(rates, "period_index", "rate") == [(0, 1.0), (1, 0.5), (3, 0.5)]


def test_entry_cohorts_index_days_before_entry_negatively(spark):
    days = _days(spark, [("c", (2022, 2, 4)), ("c", (2022, 2, 5)), ("d", (2022, 2, 6))])
    entry = _days(spark, [("c", (2022, 2, 5))])
    act = co.entry_activity(days, entry)
    assert rows(act, "customer_id", "cohort", "period_index") == [
        ("c", "202202", -1), ("c", "202202", 0)]


def test_snapshot_check_drops_months_without_snapshot(spark):
    days = _days(spark, [("a", (2022, 1, 5)), ("a", (2022, 2, 5))])
    cm = spark.createDataFrame([("a", D(2022, 1, 1)), ("a", D(2022, 1, 1))],
                               "customer_id string, month date")
    assert rows(with_snapshot(days, cm), "sale_date") == [(D(2022, 1, 5),)]


def test_tier_retention_counts_every_other_member(spark):
    members = spark.createDataFrame([("both",), ("new",), ("lapsed",), ("none",)],
                                    "customer_id string")
    cm = spark.createDataFrame(
        [("both", D(2021, 12, 1), "111101"), ("both", D(2022, 1, 1), "155201"),
         ("new", D(2021, 12, 1), "300001"), ("new", D(2022, 1, 1), "122101"),
         ("lapsed", D(2021, 12, 1), "122401"), ("lapsed", D(2022, 1, 1), "900001")],
        "customer_id string, month date, grade_code string")
    tr = co.tier_transition(members, cm, D(2021, 12, 1), D(2022, 1, 1))
    assert rows(co.tier_retention(tr), "retained", "not_retained") == [(1, 3)]


def test_distinct_cutpoints_match_hand_ranks(spark):
    df = spark.createDataFrame([(v,) for v in range(1, 74)] + [(5,)], "f long")
    cuts = ranking.distinct_cutpoints(df, "f", (1, 25, 51, 75, 100), descending=True)
    assert rows(cuts, "percent", "rank", "value") == [
        (1, 1, 73), (25, 18, 56), (51, 37, 37), (75, 55, 19), (100, 73, 1)]


def test_tile_bounds_like_ntile(spark):
    df = spark.createDataFrame([(v,) for v in range(1, 11)], "m long")
    assert rows(ranking.tile_bounds(df, "m", 4), "tile", "max_value") == [
        (1, 10), (2, 7), (3, 4), (4, 2)]
    few = spark.createDataFrame([(5,), (-3,)], "m long")
    assert rows(ranking.tile_bounds(few, "m", 4), "tile", "max_value") == [(1, 5), (2, -3)]


def test_tile_bounds_across_value_buckets(spark):
    values = [(-(10 ** 9),), (0,), (1,), (511,), (512,), (513,), (10 ** 12,), (10 ** 12 + 1,)]
    df = spark.createDataFrame(values, "m long")
    got = rows(ranking.tile_bounds(df, "m", 4), "tile", "max_value")
    assert got == [(1, 10 ** 12 + 1), (2, 513), (3, 511), (4, 0)]


def test_rfm_scores_at_thresholds(spark):
    base = spark.createDataFrame(
        [("a", 24, 56, 475240), ("b", 25, 55, 475239), ("c", 68, 19, 38200),
         ("d", 69, 18, 38199), ("e", 0, 19, 475240), ("f", None, None, None), ("g", -1, 1, 1)],
        "customer_id string, r int, f long, m long")
    got = rows(rfm.rfm_scores(base), "customer_id", "rfm_code", "rfm_score")
    assert got == [("a", "444", 12), ("b", "333", 9), ("c", "222", 6), ("d", "111", 3),
                   ("e", "424", 10), ("f", "111", 3), ("g", "111", 3)]


def test_purchase_cycle_needs_three_days(spark):
    days = spark.createDataFrame(
        [("x", D(2022, 1, 1), 10), ("x", D(2022, 1, 11), 10), ("x", D(2022, 1, 31), 10),
         ("y", D(2022, 1, 1), 10), ("y", D(2022, 1, 11), 10)],
        "customer_id string, sale_date date, amount long")
    stats = ti.period_stats(days, {"w": (D(2022, 1, 1), D(2022, 12, 31))})
    assert rows(stats, "customer_id", "cycle_w") == [("x", 15.0), ("y", 0.0)]


def test_tier_comparison_uses_each_periods_own_window(spark):
    pop = spark.createDataFrame([("c", "current", "AVE"), ("c", "compared", "AVE")],
                                "customer_id string, period string, tier string")
    days = spark.createDataFrame([("c", D(2022, 5, 1), 100), ("c", D(2021, 5, 1), 40)],
                                 "customer_id string, sale_date date, amount long")
    windows = {"current": (D(2021, 11, 1), D(2022, 11, 30)),
               "compared": (D(2020, 10, 1), D(2021, 10, 31))}
    out = ti.tier_comparison(pop, ti.period_stats(days, windows), ("current", "compared"))
    assert rows(out, "period", "amount", "amount_per_buyer") == [
        ("compared", 40, 40), ("current", 100, 100)]


def test_amount_per_buyer_rounds_then_truncates(spark):
    pop = spark.createDataFrame([(f"c{i}", "current", "AVE") for i in range(758)],
                                "customer_id string, period string, tier string")
    amounts = [(f"c{i}", D(2022, 5, 1), 240094302300 // 744 if i < 743 else
                240094302300 - (240094302300 // 744) * 743) for i in range(744)]
    days = spark.createDataFrame(amounts, "customer_id string, sale_date date, amount long")
    out = ti.tier_comparison(pop, ti.period_stats(days, {"current": (D(2022, 1, 1),
                                                                     D(2022, 12, 31))}),
                             ("current",)).collect()[0]
    assert (out.customers, out.buyers, out.buyer_pct) == (758, 744, 98.15)
    assert out.amount == 240094302300 and out.amount_per_buyer == 322707395


def _limit(spark, base, extra):
    return spark.createDataFrame(
        [("k", "880000000010", "0001", "21", D(2022, 1, 1), 10, base, extra, 0, 0, None)],
        "customer_id string, program string, home_store_id string, grade_code string, "
        "start_date date, max_rate int, base long, extra long, booked_use long, "
        "booked_cancel long, booked_balance long")


def _moves(spark, rows_):
    return spark.createDataFrame(
        [("k", "880000000010", "00", D(2022, 5, 1), s, 1, i, a, 0, 0, 0, 0)
         for i, (s, a) in enumerate(rows_)],
        "customer_id string, program string, reason string, use_date date, store_id string, "
        "till_no int, receipt_no int, allowance long, gross long, eligible long, discount long, "
        "net long")


def test_allowance_use_at_home_and_away(spark):
    limits = _limit(spark, 1000, 200)
    uses = _moves(spark, [("0001", 300), ("0002", 200)])
    cancels = _moves(spark, [("0001", 100)])
    stores = spark.createDataFrame([("0001", "main")], "store_id string, store_name string")
    ledger = al.allowance_ledger(uses, cancels, D(2022, 1, 1), D(2022, 12, 31))
    totals = al.grant_totals(al.grants(limits, D(2022, 1, 1), D(2022, 12, 31)), with_grade=True)
    util = al.allowance_utilization(totals, al.allowance_net_usage(ledger), stores).collect()[0]
    assert (util.used, util.remaining, util.used_pct, util.store_name) == (400, 800, 33.33, "main")
    home = al.home_store_utilization(totals, ledger).collect()[0]
    assert (home.used_pct, home.home_used, home.home_used_pct) == (33.3, 200, 16.7)


def test_allowance_null_extra_and_zero_total(spark):
    totals = al.grant_totals(_limit(spark, 1000, None))
    assert totals.collect()[0].total == 1000
    zero = al.grant_totals(_limit(spark, 0, None))
    ledger = al.allowance_ledger(_moves(spark, [("0001", 50)]), _moves(spark, []),
                                 D(2022, 1, 1), D(2022, 12, 31))
    stores = spark.createDataFrame([], "store_id string, store_name string")
    row = al.allowance_utilization(zero, al.allowance_net_usage(ledger), stores).collect()[0]
    assert (row.remaining, row.used_pct) == (-50, 0.0)


def test_identical_uses_count_twice_unless_deduplicated(spark):
    uses = _moves(spark, [("0001", 100)]).unionByName(_moves(spark, [("0001", 100)]))
    none = _moves(spark, [])
    kept = al.allowance_ledger(uses, none, D(2022, 1, 1), D(2022, 12, 31))
    once = al.allowance_ledger(uses, none, D(2022, 1, 1), D(2022, 12, 31), dedupe=True)
    assert kept.agg(F.sum("allowance")).first()[0] == 200
    assert once.agg(F.sum("allowance")).first()[0] == 100


def _campaign(spark, repeat_t1=False):
    def at(h, m=0):
        return dt.datetime(2022, 6, 10, h, m)

    targets = [("t1", "T", True, at(10)), ("t2", "T", False, at(10)), ("t3", "T", True, at(10)),
               ("c1", "C", None, at(10)), ("c2", "C", False, at(10))]
    if repeat_t1:
        targets.append(("t1", "T", True, at(10, 30)))
    tdf = spark.createDataFrame(
        [("K", "01", arm, cid, "0001", "202206", ts, sent) for cid, arm, sent, ts in targets],
        "campaign_id string, group_id string, arm string, customer_id string, store_id string, "
        "month string, detected_at timestamp_ntz, sent boolean")
    buys = [("t1", "T", at(11), 100), ("t1", "T", at(12), 50), ("t2", "T", at(11), 70),
            ("t3", "T", at(10), 30), ("t3", "T", at(11), -20),
            ("t3", "T", dt.datetime(2022, 6, 11, 9), 40), ("c1", "C", at(11), 60)]
    rdf = spark.createDataFrame(
        [("K", "01", arm, cid, "0001", ts, amt) for cid, arm, ts, amt in buys],
        "campaign_id string, group_id string, arm string, customer_id string, store_id string, "
        "sold_at timestamp_ntz, amount long")
    return ca.detections(tdf), rdf


def test_campaign_funnel_counts(spark):
    dets, resp = _campaign(spark)
    row = ca.campaign_funnel(dets, resp).collect()[0]
    assert (row.treated, row.sent, row.treated_buyers, row.treated_amount) == (3, 2, 1, 150)
    assert (row.controls, row.control_buyers, row.control_amount) == (2, 1, 60)


def test_repeated_detection_credits_a_purchase_once(spark):
    dets, resp = _campaign(spark, repeat_t1=True)
    row = ca.campaign_funnel(dets, resp).collect()[0]
    assert row.treated_amount == 150 and row.treated == 3


def test_hot_customers_join_like_everyone_else(spark):
    from patronage.operators.lines import attach_snapshot
    lines = spark.createDataFrame(
        [("0000000000", D(2022, 1, 5), 1), ("0000000000", D(2022, 1, 6), 2),
         ("0000000000", D(2022, 2, 5), 3), ("a", D(2022, 1, 5), 4), ("b", D(2022, 1, 5), 5)],
        "customer_id string, sale_date date, amount long")
    cm = spark.createDataFrame(
        [("0000000000", D(2022, 1, 1), "155101"), ("0000000000", D(2022, 1, 1), "155101"),
         ("a", D(2022, 1, 1), "111101")], "customer_id string, month date, grade_code string")
    split = attach_snapshot(lines, cm, columns=("grade_code",))
    plain = attach_snapshot(lines, cm, columns=("grade_code",), hot_customers=())
    assert rows(split, "customer_id", "amount", "grade_code") == rows(
        plain, "customer_id", "amount", "grade_code") == [
        ("0000000000", 1, "155101"), ("0000000000", 2, "155101"), ("a", 4, "111101")]


def test_retention_matrix_with_all_periods(spark):
    days = _days(spark, [("a", (2022, 1, 10)), ("a", (2022, 2, 9)), ("b", (2022, 1, 31)),
                         ("b", (2022, 4, 1)), ("c", (2022, 2, 1))])
    rates = co.retention_rates(co.cohort_counts(co.cohort_activity(days)))
    wide = co.retention_matrix(rates, None)
    assert wide.columns == ["cohort", "cohort_size", "r0", "r1", "r2"]
    got = {r.cohort: (r.cohort_size, r.r0, r.r1, r.r2) for r in wide.collect()}
    assert got == {"202201": (2, 1.0, 0.5, 0.5), "202202": (1, 1.0, None, None)}
