"""Laws the reports must keep on real data, whatever the partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from patronage.operators import cohorts as co
from patronage.operators import lines as ln
from patronage.plans import allowance, campaigns, cohorts, rfm
from patronage.sources.tables import Warehouse
from tests.support import scale_dir


@pytest.fixture(scope="module")
def root():
    return scale_dir("sf0.01")


def test_retention_is_one_at_entry_and_never_above(spark, root):
    rates = cohorts.retention_rates(spark, root).collect()
    assert rates
    assert all(r.rate == 1.0 for r in rates if r.period_index == 0)
    assert all(0 < r.rate <= 1.0 for r in rates)


def test_cohort_sizes_sum_to_the_entrants(spark, root):
    sizes = cohorts.cohort_sizes(spark, root).agg(F.sum("cohort_size")).first()[0]
    assert sizes == cohorts.first_purchase(spark, root).count()


def test_members_match_the_cohort_cell(spark):
    big = scale_dir("sf0.1")
    wh = Warehouse(spark, big)
    counts = co.cohort_counts(cohorts._fashion_activity(wh))
    cell = counts.filter((F.col("cohort") == "202201") & (F.col("period_index") == 3)).first()
    assert cell.customers == cohorts.cohort_members(spark, big).count() > 0


def test_funnel_ordering(spark, root):
    for r in campaigns.campaign_funnel(spark, root).collect():
        assert r.treated_buyers <= r.sent <= r.treated
        assert r.control_buyers <= r.controls
        assert (r.treated_amount is None) == (r.treated_buyers == 0)


def test_used_plus_remaining_is_the_total(spark, root):
    for r in allowance.allowance_utilization_report(spark, root).collect():
        assert r.used + r.remaining == r.total == r.base + r.extra


def test_rfm_codes_cover_every_customer(spark, root):
    total = rfm.rfm_distribution(spark, root).agg(F.sum("customers")).first()[0]
    assert total == rfm.rfm_base(spark, root).count()
    codes = {r.rfm_code for r in rfm.rfm_distribution(spark, root).collect()}
    assert all(len(c) == 3 and set(c) <= set("1234") for c in codes)


def test_repartitioning_the_input_changes_nothing(spark, root):
    wh = Warehouse(spark, root)

    def counts(lines):
        days = ln.with_snapshot(co.active_days(lines.filter(F.col("channel") == "1")),
                                wh.customer_month)
        return sorted(tuple(r) for r in co.cohort_counts(co.cohort_activity(days)).collect())

    base = counts(wh.purchase_line)
    assert base == counts(wh.purchase_line.repartition(13))
    assert base == counts(wh.purchase_line.repartition(5, "customer_id"))
