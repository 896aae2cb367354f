"""An audit of the warehouse, to run before its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import audit as ops
from patronage.plans.benefits import catalog_entries
from patronage.sources.catalog import attach_folder, catalog_root, new_database, quoted
from patronage.sources.schemas import RECEIPT_KEY
from patronage.sources.tables import Warehouse


def failing_rows(wh: Warehouse) -> dict[str, tuple[str, DataFrame]]:
    """Per check, the name of the checked table and its failing rows."""
    events = catalog_entries(wh.perk_catalog, "event", "code", "store_id").withColumnRenamed("code", "event_no")
    return {
        "repeated_line": ("purchase_line", ops.repeats(wh.purchase_line)),
        "line_without_snapshot": ("purchase_line", ops.lines_without_snapshot(wh.purchase_line, wh.customer_month)),
        "line_without_item": ("purchase_line", ops.without_match(wh.purchase_line, wh.store_item,
                                                                 ["store_id", "item_id"])),
        "discount_without_receipt": ("discount_line", ops.without_match(wh.discount_line, wh.purchase_line, RECEIPT_KEY)),
        "cancel_without_use": ("allowance_cancel", ops.cancels_without_use(wh.allowance_cancel, wh.allowance_use)),
        "response_without_target": ("campaign_response", ops.without_match(wh.campaign_response, wh.campaign_target,
                                                                           ops.TARGET_KEY)),
        "payout_without_event": ("gift_payout", ops.without_match(wh.gift_payout, events, ["event_no", "store_id"])),
    }


def audit_database(spark: SparkSession, database: str, failures: str) -> DataFrame:
    """Check the tables of a catalog database and write each check's failing rows to a table in ``failures``.

    The tables there are named after the checks. Returns the counts per check.
    """
    wh, checks = Warehouse(spark, catalog_root(database)), {}
    for name, (table, failing) in failing_rows(wh).items():
        failing.write.format("parquet").saveAsTable(quoted(failures, name))
        checks[name] = wh.table(table), spark.table(quoted(failures, name))
    return ops.count_failures(checks)


def warehouse_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per check of the warehouse folder's tables: rows checked and rows failing."""
    database = new_database(spark, "warehouse")
    attach_folder(spark, root, database)
    return audit_database(spark, database, new_database(spark, "audit"))
