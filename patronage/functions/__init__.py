"""Column functions: code labels, date keys and exact rounding."""

from patronage.functions.codes import (
    age_band,
    allowance_grade_label,
    clean_code,
    is_premium,
    ranked_tier,
    tier_label,
    tier_prefix,
)
from patronage.functions.dates import month_start, month_window_bounds, yyyymm
from patronage.functions.numeric import ratio_half_up, round_half_up_int, truncate_div

__all__ = [
    "age_band",
    "allowance_grade_label",
    "clean_code",
    "is_premium",
    "month_start",
    "month_window_bounds",
    "ranked_tier",
    "ratio_half_up",
    "round_half_up_int",
    "tier_label",
    "tier_prefix",
    "truncate_div",
    "yyyymm",
]
