"""Physical plans: no Python UDFs, no cartesian or nested-loop joins, no global
windows over customer rows, and report date filters reach the Parquet scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from patronage.plans import allowance, campaigns, cohorts, dimensions, rfm, sales, tiers
from tests.support import scale_dir

REPORTS = {
    "retention_matrix": cohorts.retention_matrix,
    "retention_rates": cohorts.retention_rates,
    "category_entry_cohorts": cohorts.category_entry_cohorts,
    "tile_bounds": rfm.tile_bounds,
    "distinct_cutpoints": rfm.distinct_cutpoints,
    "rfm_scores": rfm.rfm_scores,
    "tier_comparison_report": tiers.tier_comparison_report,
    "allowance_utilization_report": allowance.allowance_utilization_report,
    "home_store_allowance_report": allowance.home_store_allowance_report,
    "campaign_response_report": campaigns.campaign_response_report,
    "customer_daily_spend": sales.customer_daily_spend,
    "attach_snapshot": dimensions.attach_snapshot,
}

DATED = {"retention_matrix": "sale_date", "retention_rates": "sale_date",
         "category_entry_cohorts": "sale_date", "rfm_scores": "sale_date",
         "tier_comparison_report": "sale_date", "allowance_utilization_report": "use_date",
         "home_store_allowance_report": "use_date", "campaign_response_report": "detected_at"}


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_plan_has_no_slow_operators(spark, name):
    plan = _plan(REPORTS[name](spark, scale_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


@pytest.mark.parametrize("name", sorted(DATED))
def test_date_filters_reach_the_scan(spark, name):
    plan = _plan(REPORTS[name](spark, scale_dir("sf0.001")))
    col = DATED[name]
    assert f"GreaterThanOrEqual({col}," in plan and "PushedFilters" in plan, name


def test_windows_over_customers_are_partitioned(spark):
    plan = _plan(cohorts.retention_rates(spark, scale_dir("sf0.001")))
    assert "Window" in plan
    assert "SinglePartition" not in plan
