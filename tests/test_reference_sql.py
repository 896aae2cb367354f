"""Each report equals its reference SQL, run by DuckDB over the same Parquet files.

The small scale and the copy with NULLs, repeated rows and repeated keys
are both checked.
"""

from __future__ import annotations

import pytest

from patronage.plans import allowance, audit, benefits, campaigns, cohorts, dimensions, loads, profiles, rfm
from patronage.plans import sales, tiers

from tests.support import duck, scale_dir

REPORTS = {
    "warehouse_audit": audit.warehouse_audit,
    "customer_profile_mart": profiles.customer_profile_mart,
    "rfm_segment_moves": rfm.rfm_segment_moves,
    "gift_event_report": benefits.gift_event_report,
    "cohort_presets_report": cohorts.cohort_presets_report,
    "category_sales_report": sales.category_sales_report,
    "sale_period_report": sales.sale_period_report,
    "customer_grade_history": tiers.customer_grade_history,
    "contact_pressure_report": campaigns.contact_pressure_report,
    "first_purchase": cohorts.first_purchase,
    "cohort_activity": cohorts.cohort_activity,
    "cohort_counts": cohorts.cohort_counts,
    "cohort_sizes": cohorts.cohort_sizes,
    "retention_rates": cohorts.retention_rates,
    "retention_matrix": cohorts.retention_matrix,
    "cohort_members": cohorts.cohort_members,
    "member_profiles": cohorts.member_profiles,
    "profile_counts": cohorts.profile_counts,
    "tier_transition": cohorts.tier_transition,
    "tier_retention": cohorts.tier_retention,
    "cohort_retention_report": cohorts.cohort_retention_report,
    "food_retention_report": cohorts.food_retention_report,
    "store_cohort_matrix": cohorts.store_cohort_matrix,
    "category_entry_cohorts": cohorts.category_entry_cohorts,
    "luxury_member_extract": cohorts.luxury_member_extract,
    "member_base": cohorts.member_base,
    "entry_cohort_base": cohorts.entry_cohort_base,
    "cohort_spend_curve": cohorts.cohort_spend_curve,
    "profile_marginals": cohorts.profile_marginals,
    "tier_label": dimensions.tier_label,
    "allowance_grade_label": dimensions.allowance_grade_label,
    "age_band": dimensions.age_band,
    "clean_sex_code": dimensions.clean_sex_code,
    "attach_snapshot": dimensions.attach_snapshot,
    "month_window_lines": dimensions.month_window_lines,
    "scope_lines": dimensions.scope_lines,
    "rfm_base": rfm.rfm_base,
    "distinct_cutpoints": rfm.distinct_cutpoints,
    "tile_bounds": rfm.tile_bounds,
    "rfm_scores": rfm.rfm_scores,
    "rfm_distribution": rfm.rfm_distribution,
    "rfm_segments": rfm.rfm_segments,
    "rfm_members": rfm.rfm_members,
    "rfm_auto": rfm.rfm_auto,
    "rfm_csv_scoring": rfm.rfm_csv_scoring,
    "rfm_scoring_report": rfm.rfm_scoring_report,
    "tier_population": tiers.tier_population,
    "period_purchases": tiers.period_purchases,
    "purchase_cycle": tiers.purchase_cycle,
    "overdue_premium_customers": tiers.overdue_premium_customers,
    "tier_comparison_report": tiers.tier_comparison_report,
    "store_tier_comparison": tiers.store_tier_comparison,
    "monthly_tier_counts": tiers.monthly_tier_counts,
    "tier_transition_matrix": tiers.tier_transition_matrix,
    "allowance_entitlements": allowance.allowance_entitlements,
    "allowance_ledger": allowance.allowance_ledger,
    "allowance_net_usage": allowance.allowance_net_usage,
    "allowance_utilization_report": allowance.allowance_utilization_report,
    "home_store_allowance_report": allowance.home_store_allowance_report,
    "allowance_store_summary": allowance.allowance_store_summary,
    "allowance_detail": allowance.allowance_detail,
    "allowance_monthly_burn": allowance.allowance_monthly_burn,
    "match_responses": campaigns.match_responses,
    "attribute_purchases": campaigns.attribute_purchases,
    "campaign_funnel": campaigns.campaign_funnel,
    "campaign_lift": campaigns.campaign_lift,
    "campaign_response_report": campaigns.campaign_response_report,
    "monthly_category_sales": sales.monthly_category_sales,
    "premium_sales_share": sales.premium_sales_share,
    "category_affinity": sales.category_affinity,
    "customer_daily_spend": sales.customer_daily_spend,
    "late_arrival_summary": sales.late_arrival_summary,
    "discount_benefits": benefits.discount_benefits,
    "gift_benefits": benefits.gift_benefits,
    "lounge_benefits": benefits.lounge_benefits,
    "tier_gift_benefits": benefits.tier_gift_benefits,
    "point_benefits": benefits.point_benefits,
    "service_benefits": benefits.service_benefits,
    "customer_month_upsert": loads.customer_month_upsert,
    "export_csv_roundtrip": loads.export_csv_roundtrip,
}

SLOW = {"purchase_line_ingest": loads.purchase_line_ingest,
        "cohort_counts_incremental": loads.cohort_counts_incremental}


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request):
    root = scale_dir(request.param)
    return root, duck(root)


def test_drilldown_agrees_with_its_parts(spark):
    """The drill-down joins the tested member reports; check it against them directly."""
    root = scale_dir("sf0.1")
    dd = {r.customer_id: r for r in cohorts.premium_cohort_drilldown(spark, root).collect()}
    members = {r.customer_id for r in cohorts.cohort_members(spark, root).collect()}
    assert set(dd) == members and members
    profiles = {r.customer_id: r for r in cohorts.member_profiles(spark, root).collect()}
    trans = {r.customer_id: r for r in cohorts.tier_transition(spark, root).collect()}
    for cid, row in dd.items():
        assert (row.tier_before, row.tier_after) == (trans[cid].tier_before, trans[cid].tier_after)
        p = profiles.get(cid)
        assert (row.sex, row.age_band, row.ranked_tier) == (
            (p.sex, p.age_band, p.ranked_tier) if p else (None, None, None))
        assert row.period_rate == len(members) / row.cohort_size
