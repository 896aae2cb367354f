"""The command-line runner finds reports by name."""

from patronage.__main__ import find_report
from patronage.plans import cohorts, tiers


def test_reports_are_found_by_name():
    assert find_report("retention_matrix") is cohorts.retention_matrix
    assert find_report("tier_comparison_report") is tiers.tier_comparison_report
    assert find_report("no_such_report") is None
    assert find_report("Warehouse") is None
