"""Catalog tables, the warehouse audit and the reports built on several tables, on small rows made up for the tests."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from patronage.operators import audit, benefits as benefit_ops, campaigns as campaign_ops, rfm as rfm_ops, sales as sale_ops
from patronage.operators.sale_period import offer_sale_period
from patronage.plans import benefits, cohorts, profiles, rfm, sales
from patronage.sources.catalog import attach_folder, catalog_root, new_database, write_bucketed
from patronage.sources.tables import MissingColumnsError, Warehouse, read_table
from tests.support import duck, scale_dir, spark_rows

D = dt.date


def plan_of(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    return text.getvalue()


def test_reports_read_catalog_tables_by_name(spark):
    root, database = scale_dir("sf0.001"), new_database(spark, "named")
    attach_folder(spark, root, database)
    assert spark_rows(cohorts.cohort_sizes(spark, catalog_root(database))) == spark_rows(cohorts.cohort_sizes(spark, root))
    spark.range(3).write.saveAsTable(f"{database}.purchase_lines")
    assert read_table(spark, catalog_root(database), "purchase_lines").count() == 3
    other = new_database(spark, "named")
    spark.range(3).write.saveAsTable(f"{other}.store")
    with pytest.raises(MissingColumnsError):
        Warehouse(spark, catalog_root(other)).table("store")


LINE = "customer_id string, sale_date date, store_id string, till_no int, receipt_no int, line_no int, item_id string, amount long"


def lines(spark, *rows):
    """Sales lines from (customer, day, store, receipt, item, amount)."""
    return spark.createDataFrame([(c, d, s, 1, r, 1, i, a) for c, d, s, r, i, a in rows], LINE)


def test_audit_finds_planted_faults(spark):
    day = D(2022, 5, 3)
    sold = lines(spark, ("a", day, "1", 1, "x", 5), ("a", day, "1", 1, "x", 5), ("a", day, "1", 1, "x", 5),
                 ("b", day, "1", 2, "y", None), ("0000000000", day, "2", 3, "x", 1))
    assert audit.repeats(sold).count() == 2
    months = spark.createDataFrame([("a", D(2022, 5, 1)), ("b", D(2022, 4, 1))], "customer_id string, month date")
    assert [r.customer_id for r in audit.lines_without_snapshot(sold, months).orderBy("customer_id").collect()] == ["0000000000", "b"]
    items = spark.createDataFrame([("1", "x")], "store_id string, item_id string")
    assert audit.without_match(sold, items, ["store_id", "item_id"]).count() == 2
    schema = "customer_id string, program string, store_id string, till_no int, receipt_no int, use_date date"
    uses = spark.createDataFrame([("a", "p", "1", 1, 1, d) for d in (D(2022, 5, 9), D(2022, 5, 5))], schema)
    cancels = spark.createDataFrame([("a", "p", "1", 1, r, d) for r, d in (
        (1, D(2022, 5, 4)), (1, D(2022, 5, 5)), (1, D(2022, 6, 1)), (2, D(2022, 6, 1)))], schema)
    failing = audit.cancels_without_use(cancels, uses)
    assert sorted((r.receipt_no, r.use_date) for r in failing.collect()) == [(1, D(2022, 5, 4)), (2, D(2022, 6, 1))]
    counts = audit.count_failures({"cancels": (cancels, failing), "none": (uses.limit(0), uses.limit(0))})
    assert sorted(map(tuple, counts.collect())) == [("cancels", 4, 2), ("none", 0, 0)]


def test_profiles_join_without_a_shuffle(spark):
    table = profiles.write_profiles(spark, scale_dir("sf0.001"), new_database(spark, "profiles"), buckets=4)
    other = write_bucketed(table.select("customer_id"), new_database(spark, "profiles"), "chosen", "customer_id", 4)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "Exchange" not in plan_of(table.join(other, "customer_id"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_a_line_counts_once_per_event(spark):
    """One customer got two gifts on a day; another got one, but bought at another store."""
    day, known = D(2022, 5, 3), ("7", "1", "Spring")
    payouts = spark.createDataFrame(
        [("7", "1", "a", day, "g"), ("7", "1", "a", day, "h"), ("7", "1", "b", day, "g"), ("8", "1", "a", day, "g")],
        "event_no string, store_id string, customer_id string, date date, gift_code string")
    events = spark.createDataFrame([known], "event_no string, store_id string, event_name string")
    gifts = spark.createDataFrame([("g", 10), ("h", None)], "gift_code string, unit_cost long")
    sold = lines(spark, ("a", day, "1", 1, "x", 100), ("a", day, "1", 1, "x", 100), ("a", day, "1", 2, "x", 60),
                 ("a", D(2022, 5, 4), "1", 3, "x", 7), ("b", day, "2", 4, "x", 9))
    row, = benefit_ops.gift_event_returns(payouts, events, gifts, sold).collect()
    assert tuple(row) == (*known, day, day, 2, 3, 20, 160, 0.125)


def test_sales_with_and_without_perks_add_up(spark):
    root = scale_dir("sf0.001")
    by_month = benefits.benefit_return_report(spark, root).groupBy("month").agg(
        F.sum(F.col("receiver_sales") + F.col("other_sales")))
    expected = duck(root).execute(
        "SELECT CAST(date_trunc('month', sale_date) AS DATE), sum(amount) FROM (SELECT DISTINCT * FROM purchase_line) "
        "WHERE year(sale_date) = 2022 GROUP BY 1").fetchall()
    assert sorted(map(tuple, by_month.collect())) == sorted(expected)


def test_customers_move_between_segments(spark):
    """One customer's last purchase ages from month to month and then leaves the window."""
    days = spark.createDataFrame([("1", "a", D(2022, 1, 20))], "store_id string, customer_id string, sale_date date")
    moves = rfm_ops.segment_moves(days, D(2022, 1, 31), D(2022, 12, 31)).orderBy("report_date").collect()
    assert [(r.report_date, r.from_segment, r.to_segment, r.customers) for r in moves] == [
        (D(2022, 1, 31), "absent", "new", 1), (D(2022, 2, 28), "new", "at_risk", 1), (D(2022, 3, 31), "at_risk", "regular", 1),
        (D(2022, 4, 30), "regular", "absent", 1)]


@pytest.mark.parametrize("report", [rfm.rfm_segment_moves, cohorts.cohort_presets_report, cohorts.category_entry_cohorts,
                                    sales.category_sales_report])
def test_sales_are_read_once(spark, report):
    assert plan_of(report(spark, scale_dir("sf0.001"))).count("\nReadSchema: struct<customer_id:string,sale_date:date") == 1


def test_presets_equal_the_single_reports(spark):
    root = scale_dir("sf0.01")
    got = cohorts.cohort_presets_report(spark, root)
    wh = Warehouse(spark, root)
    co = cohorts.co
    store = got.where("preset = 'store'").select("cohort", "period_index", "customers", "rate")
    days = cohorts.instore_days(wh, cohorts.STORE_START, cohorts.STORE_END, [cohorts.STORE_ID])
    assert spark_rows(store) == spark_rows(co.retention_rates(co.cohort_counts(co.cohort_activity(days))))
    fashion = got.where("preset = 'fashion'").select("cohort", "period_index", "customers", "rate")
    days = cohorts.fashion_days(wh)
    assert spark_rows(fashion) == spark_rows(co.retention_rates(co.cohort_counts(co.cohort_activity(days))))


def test_sale_period_filters_the_scan(spark):
    database = new_database(spark, "sale")
    attach_folder(spark, scale_dir("sf0.001"), database, ["purchase_line"])
    offer_sale_period(spark, database)
    plan = plan_of(spark.sql("SELECT * FROM sale_period(DATE'2022-05-01', DATE'2022-05-09')"))
    assert "GreaterThanOrEqual(sale_date,2022-05-01)" in plan and "GreaterThanOrEqual(sale_date,2021-05-01)" in plan


def test_overlap_of_small_groups_is_exact(spark):
    sold = lines(spark, *[(c, D(2022, m, 1), "1", m, i, 5) for c, m, i in (
        ("a", 1, "x"), ("b", 1, "x"), ("a", 1, "x"), ("a", 2, "x"), ("b", 1, "y"), ("c", 1, "y"), ("d", 3, "unknown"))],
        ("c", D(2022, 2, 1), "1", 9, "x", -5))
    items = spark.createDataFrame([("1", "x", "13", "41"), ("1", "y", "12", "52")],
                                  "store_id string, item_id string, division string, team string")
    got = sale_ops.buyer_overlap(sold, items)
    x, y, jan, feb = "13-41", "12-52", D(2022, 1, 1), D(2022, 2, 1)
    assert sorted(map(tuple, got.collect())) == [(y, jan, x, jan, 2, 2, 1), (y, jan, x, feb, 2, 1, 0), (x, jan, x, feb, 2, 1, 1)]


def test_stores_with_one_name_stay_apart(spark):
    """Two branches share a name; their rows differ by store_id."""
    day = D(2022, 6, 2)
    cell = "store_id string, day date, campaign_id string, group_id string"
    counts = ("treated", "sent", "treated_buyers", "treated_amount", "controls", "control_buyers", "control_amount")
    funnel = spark.createDataFrame([("1", day, "c", "g"), ("2", day, "c", "g")], cell).withColumns({c: F.lit(1) for c in counts})
    stores = spark.createDataFrame([("1", "Main"), ("2", "Main")], "store_id string, store_name string")
    named = spark.createDataFrame([("c", "g", "C", "G", day, day)], "campaign_id string, group_id string, campaign_name string, "
                                  "group_name string, start_date date, end_date date")
    assert sorted(r.store_id for r in campaign_ops.campaign_report(funnel, stores, named).collect()) == ["1", "2"]
