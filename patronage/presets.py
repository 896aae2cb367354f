"""House codes, thresholds and costs used by the reports.

Values here must match the loyalty programme's own definitions, so they are
kept as plain data in one place. Operators take them as arguments and use
these only as defaults.
"""

from __future__ import annotations

from dataclasses import dataclass

# Loyalty tiers by the first four characters of a grade code, in rank order
# (rank 1 is the top tier). Any other prefix, or no grade, is not premium.
TIER_CODES: tuple[tuple[str, str], ...] = (
    ("1111", "AVE"),
    ("1112", "AVE"),
    ("1113", "AVE"),
    ("1119", "AVE"),
    ("1221", "MVG_L"),
    ("1222", "MVG_P"),
    ("1223", "MVG_C"),
    ("1224", "MVG_A"),
    ("1551", "VIP+"),
    ("1552", "VIP"),
)
TIER_ORDER: tuple[str, ...] = ("AVE", "MVG_L", "MVG_P", "MVG_C", "MVG_A", "VIP+", "VIP")
NON_PREMIUM = "NON_EXCLL"

# Allowance grade codes of the premium allowance programme and their names.
ALLOWANCE_GRADE_NAMES: tuple[tuple[str, str], ...] = (
    ("19", "AVE-BLACK"),
    ("21", "AVE-EMERALD"),
    ("2A", "AVE-PURPLE1"),
    ("22", "AVE-PURPLE2"),
    ("2B", "AVE-PURPLE3"),
    ("23", "AVE-PURPLE4"),
    ("24", "AVE-ORANGE"),
    ("25", "AVE-ORANGE"),
    ("26", "AVE-ORANGE"),
    ("5A", "AVE-GREEN1"),
    ("51", "AVE-GREEN2"),
    ("52", "AVE-GREEN3"),
    ("53", "PRE-GREEN"),
)
ALLOWANCE_GRADE_DEFAULT = "Customer"

# Coarse grade groups (first four grade characters) kept by the allowance
# entitlement report.
ENTITLEMENT_GRADE_GROUPS: tuple[str, ...] = (
    "1119", "1221", "122A", "1222", "122B", "1223", "1224", "155A", "1551")

PREMIUM_ALLOWANCE_PROGRAM = "880000000010"
HOUSE_ACCOUNT = "0000000000"
HEAD_OFFICE = "0000"
IN_STORE_CHANNEL = "1"
OWN_FLOOR = "01"

# Placeholder codes that stand for "unknown" in sex and age fields.
JUNK_CODES: tuple[str, ...] = ("#", "~")
UNKNOWN_CODE = "99"


@dataclass(frozen=True)
class RfmThresholds:
    """Score cut-offs: a value at or beyond the first bound scores 4, and so on.

    Recency bounds are upper limits in days; frequency and monetary bounds are
    lower limits.
    """

    recency: tuple[int, int, int] = (24, 47, 68)
    frequency: tuple[int, int, int] = (56, 37, 19)
    monetary: tuple[int, int, int] = (475240, 139000, 38200)


# Segments by (recency score, frequency score); the rest are "regular".
RFM_SEGMENTS: tuple[tuple[str, tuple[tuple[int, int], ...]], ...] = (
    ("best", ((4, 4), (4, 3), (3, 4))),
    ("new", ((4, 1), (4, 2))),
    ("at_risk", ((3, 1), (3, 2))),
)
RFM_DEFAULT_SEGMENT = "regular"

# Cut points, in percent, taken over distinct recency and frequency values.
CUT_PERCENTS: tuple[int, ...] = (1, 25, 51, 75, 100)


@dataclass(frozen=True)
class CategoryTriple:
    """A category as division, team and section; None leaves a level open."""

    division: str | None = None
    team: str | None = None
    section: str | None = None


PREMIUM_WOMENS_FASHION: tuple[CategoryTriple, ...] = (
    CategoryTriple("16", "13", "B"),
    CategoryTriple("16", "14", "A"),
)
