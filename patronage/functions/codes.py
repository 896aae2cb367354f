"""Labels for loyalty grades, allowance grades, ages and placeholder codes.

All are CASE expressions over built-in functions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage import presets


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tier_prefix(grade: Column | str) -> Column:
    """The first four characters of a grade code, which name its tier."""
    return F.substring(_col(grade), 1, 4)


def tier_label(grade: Column | str,
               codes: tuple[tuple[str, str], ...] = presets.TIER_CODES,
               default: str = presets.NON_PREMIUM) -> Column:
    """Tier name of a grade code; NULL and unknown prefixes get ``default``."""
    prefix = tier_prefix(grade)
    expr = None
    for label in dict.fromkeys(lab for _, lab in codes):
        members = [code for code, lab in codes if lab == label]
        cond = prefix.isin(members)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def ranked_tier(grade: Column | str,
                codes: tuple[tuple[str, str], ...] = presets.TIER_CODES,
                default: str = presets.NON_PREMIUM) -> Column:
    """Tier name prefixed by its rank, such as ``1.AVE`` or ``8.NON_EXCLL``.

    The prefix makes the smallest label the best tier, so ``min`` picks it.
    """
    labels = list(dict.fromkeys(lab for _, lab in codes))
    ranked = tuple((code, f"{labels.index(lab) + 1}.{lab}") for code, lab in codes)
    return tier_label(grade, ranked, f"{len(labels) + 1}.{default}")


def is_premium(grade: Column | str,
               codes: tuple[tuple[str, str], ...] = presets.TIER_CODES) -> Column:
    """True when the grade's prefix is a premium tier code; false for NULL."""
    return F.coalesce(tier_prefix(grade).isin([c for c, _ in codes]), F.lit(False))


def allowance_grade_label(code: Column | str,
                          names: tuple[tuple[str, str], ...] = presets.ALLOWANCE_GRADE_NAMES,
                          default: str = presets.ALLOWANCE_GRADE_DEFAULT) -> Column:
    """Name of an exact allowance grade code (case-sensitive)."""
    code = _col(code)
    expr = None
    for label in dict.fromkeys(lab for _, lab in names):
        members = [c for c, lab in names if lab == label]
        cond = code.isin(members)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def age_band(age: Column | str, catch_all: str = "99s") -> Column:
    """Decade band of an age held as text: 0-19 is ``10s``, then ``20s`` to ``90s``.

    Only plain ASCII digits count as a number (no sign, no spaces); anything
    else, NULL, and ages of 100 or more give ``catch_all``. Leading zeros are
    dropped first, so any length of digits is read exactly.
    """
    age = _col(age)
    digits = F.regexp_replace(age, r"^0+(?=[0-9])", "")
    valid = F.coalesce(age.rlike(r"^[0-9]+\z"), F.lit(False))
    first = F.substring(digits, 1, 1)
    band = (F.when(F.length(digits) == 1, F.lit("10s"))
            .when(first == "1", F.lit("10s"))
            .otherwise(F.concat(first, F.lit("0s"))))
    return F.when(valid & (F.length(digits) <= 2), band).otherwise(F.lit(catch_all))


def clean_code(c: Column | str, junk: tuple[str, ...] = presets.JUNK_CODES,
               default: str = presets.UNKNOWN_CODE) -> Column:
    """Replace NULL and placeholder codes by ``default``; keep other values."""
    c = _col(c)
    return F.when(c.isNull() | c.isin(list(junk)), F.lit(default)).otherwise(c)
