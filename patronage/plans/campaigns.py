"""Campaign reports for the June and July 2022 campaigns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import campaigns as ops
from patronage.sources.tables import Warehouse

START, END = dt.date(2022, 6, 1), dt.date(2022, 7, 31)
MONTHS = ("202206", "202207")


def match_responses(spark: SparkSession, root: str) -> DataFrame:
    """June and July treated and control detections paired with the customers' purchases."""
    wh = Warehouse(spark, root)
    dets = ops.detections(wh.campaign_target, months=MONTHS, exclude_stores=())
    return ops.match_responses(dets, wh.campaign_response)


def attribute_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Purchases credited to June and July detections outside head office."""
    wh = Warehouse(spark, root)
    return ops.attribute_purchases(ops.detections(wh.campaign_target, START, END),
                                   wh.campaign_response)


def campaign_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per store, day, campaign and group: the treated and control funnel."""
    wh = Warehouse(spark, root)
    return ops.campaign_funnel(ops.detections(wh.campaign_target, START, END),
                               wh.campaign_response)


def campaign_lift(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign and group over all detections: treated and control buying rates."""
    wh = Warehouse(spark, root)
    return ops.campaign_lift(ops.detections(wh.campaign_target), wh.campaign_response)


def campaign_response_report(spark: SparkSession, root: str) -> DataFrame:
    """The June and July funnel with store, campaign and group names."""
    wh = Warehouse(spark, root)
    dets = ops.detections(wh.campaign_target, START, END, months=MONTHS)
    return ops.campaign_report(ops.campaign_funnel(dets, wh.campaign_response), wh.store,
                               wh.campaign)


def contact_pressure_report(spark: SparkSession, root: str) -> DataFrame:
    """Whether customers buy less on a campaign message the more messages they got in the month before."""
    wh = Warehouse(spark, root)
    return ops.contact_pressure(ops.detections(wh.campaign_target), wh.campaign_response)
