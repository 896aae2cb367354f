"""Allowance reports for the premium allowance programme in 2022."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from patronage import presets
from patronage.operators import allowance as ops
from patronage.sources.tables import Warehouse

YEAR = 2022
YEAR_START, YEAR_END = dt.date(2022, 1, 1), dt.date(2022, 12, 31)
GRADE_MONTH = dt.date(2022, 1, 1)
# The home-store report covers uses from March to the end of the year.
HOME_START, HOME_END = dt.date(2022, 3, 1), dt.date(2022, 12, 31)


def _ledger(wh: Warehouse, **kw) -> DataFrame:
    return ops.allowance_ledger(wh.allowance_use, wh.allowance_cancel, YEAR_START, YEAR_END, **kw)


def allowance_entitlements(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, home store and coarse grade: 2022 granted and booked amounts."""
    wh = Warehouse(spark, root)
    return ops.allowance_entitlements(wh.allowance_limit, wh.customer_month, YEAR, GRADE_MONTH)


def allowance_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The 2022 ledger of normal-reason uses and cancellations, repeats kept."""
    return _ledger(Warehouse(spark, root))


def allowance_net_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: the 2022 net allowance used and the related sales amounts."""
    return ops.allowance_net_usage(_ledger(Warehouse(spark, root), with_kind=False))


def allowance_utilization_report(spark: SparkSession, root: str) -> DataFrame:
    """Per 2022 grant holder and home store: total, used, remaining and percentage used."""
    wh = Warehouse(spark, root)
    totals = ops.grant_totals(ops.grants(wh.allowance_limit, YEAR_START, YEAR_END))
    usage = ops.allowance_net_usage(_ledger(wh, with_kind=False))
    return ops.allowance_utilization(totals, usage, wh.store)


def home_store_allowance_report(spark: SparkSession, root: str) -> DataFrame:
    """Per holder: share of the allowance used overall and at the managing home store.

    Grants start on or after 1 January 2022 with no upper bound; head office
    is excluded; identical ledger rows count once.
    """
    wh = Warehouse(spark, root)
    totals = ops.grant_totals(
        ops.grants(wh.allowance_limit, YEAR_START, None,
                   exclude_home_stores=(presets.HEAD_OFFICE,)), with_grade=True)
    ledger = ops.allowance_ledger(wh.allowance_use, wh.allowance_cancel, HOME_START, HOME_END,
                                  reason=None, dedupe=True, with_kind=False)
    return ops.home_store_utilization(totals, ledger, places=1)


def allowance_store_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per home store: holders, granted and used allowance, and the share used."""
    wh = Warehouse(spark, root)
    totals = ops.grant_totals(ops.grants(wh.allowance_limit, YEAR_START, YEAR_END))
    usage = ops.allowance_net_usage(_ledger(wh, with_kind=False))
    return ops.store_summary(totals, usage, wh.store)


def allowance_monthly_burn(spark: SparkSession, root: str) -> DataFrame:
    """Per home store and month of 2022: holders' net use, running total and share used."""
    wh = Warehouse(spark, root)
    totals = ops.grant_totals(ops.grants(wh.allowance_limit, YEAR_START, YEAR_END))
    return ops.monthly_burn(totals, _ledger(wh, with_kind=False))


def allowance_detail(spark: SparkSession, root: str) -> DataFrame:
    """Each grant starting in 2022 with its grade label and all its holder's 2022 ledger rows.

    Identical ledger rows count once and every reason is kept.
    """
    wh = Warehouse(spark, root)
    g = ops.grants(wh.allowance_limit, YEAR_START, YEAR_END)
    ledger = ops.allowance_ledger(wh.allowance_use, wh.allowance_cancel, YEAR_START, YEAR_END,
                                  reason=None, dedupe=True, with_kind=False)
    return ops.allowance_detail(g, ledger)
