"""Plans that must hold for tables of any size, checked on empty tables, which Spark takes for small ones."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from patronage.operators.sales import sales_with_subtotals
from patronage.plans import audit, benefits, cohorts, tiers
from patronage.sources.ingest import merge_into_partitions
from patronage.sources.schemas import SCHEMAS
from patronage.sources.tables import Warehouse
from patronage.streaming.sales import append_new_lines, run_daily_store_sales

# Reports that look customers up in the monthly snapshots.
SNAPSHOT_REPORTS = [
    cohorts.approx_cohort_counts,
    cohorts.cohort_counts,
    cohorts.member_base,
    benefits.benefit_cost_summary,
    benefits.benefit_ledger_report,
    benefits.benefit_return_report,
    cohorts.cohort_activity,
    cohorts.cohort_presets_report,
    cohorts.cohort_retention_report,
    cohorts.cohort_sizes,
    cohorts.cohort_spend_curve,
    cohorts.entry_cohort_base,
    cohorts.first_purchase,
    cohorts.food_retention_report,
    cohorts.member_profiles,
    tiers.period_purchases,
    cohorts.tier_transition,
    cohorts.cohort_members,
    cohorts.premium_cohort_drilldown,
    cohorts.profile_marginals,
    tiers.purchase_cycle,
    cohorts.retention_matrix,
    cohorts.retention_rates,
    benefits.discount_benefits,
    benefits.point_benefits,
    benefits.tier_gift_benefits,
    tiers.overdue_premium_customers,
    benefits.gift_benefits,
    benefits.service_benefits,
]


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    return root


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def copies_customers(df) -> bool:
    """Whether one side of a join by customer goes to every executor."""
    return re.search(r"BroadcastHashJoin \[[^\]]*customer_id", plan(df)) is not None


@pytest.mark.parametrize("report", SNAPSHOT_REPORTS, ids=lambda f: f.__name__)
def test_snapshots_are_never_copied_to_every_executor(spark, empty_tables, monkeypatch, report):
    monkeypatch.setattr(cohorts, "written", lambda df, label: df)
    assert not copies_customers(report(spark, empty_tables))


def compared_while_read(df) -> bool:
    """Whether a task that reads snapshots also gathers them in memory, before they are dealt out by customer."""
    text = plan(df).splitlines()
    scans = [i for i, line in enumerate(text) if re.search(r"FileScan parquet \[customer_id#\d+,month#", line)]
    assert scans
    dealt = [max(j for j in range(i) if " Exchange " in text[j]) for i in scans]
    return any("Aggregate" in line for i, j in zip(scans, dealt) for line in text[j:i])


@pytest.mark.parametrize("report", SNAPSHOT_REPORTS, ids=lambda f: f.__name__)
def test_snapshots_are_dealt_out_before_they_are_compared(spark, empty_tables, monkeypatch, report):
    monkeypatch.setattr(cohorts, "written", lambda df, label: df)
    assert not compared_while_read(report(spark, empty_tables))


def test_audit_never_copies_snapshots_to_every_executor(spark, empty_tables):
    _, failing = audit.failing_rows(Warehouse(spark, empty_tables))["line_without_snapshot"]
    assert not copies_customers(failing)


def test_subtotals_are_taken_from_summed_sections(spark, empty_tables):
    wh = Warehouse(spark, empty_tables)
    text = plan(sales_with_subtotals(wh.purchase_line, wh.store_item, 2022))
    assert text.count("Expand") == 1 and "Window" in text[text.index("Expand"):]


@pytest.fixture
def written_plans(monkeypatch):
    """The plans of all tables written during a test."""
    plans, write = [], DataFrameWriter.parquet

    def parquet(self, *args, **options):
        plans.append(plan(self._df))
        return write(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    return plans


def test_loading_lines_shuffles_them_once(spark, empty_tables, written_plans, tmp_path):
    lines = Warehouse(spark, empty_tables).purchase_line.withColumnRenamed("sale_date", "month")
    merge_into_partitions(spark, lines, str(tmp_path / "sales"), key=None)
    assert [text.count("Exchange") for text in written_plans] == [1]


def test_stream_batches_shuffle_their_lines_once(spark, empty_tables, written_plans, tmp_path):
    for _ in range(2):
        append_new_lines(Warehouse(spark, empty_tables).purchase_line, str(tmp_path / "sales"))
    assert [text.count("Exchange") for text in written_plans] == [1, 1]


def test_daily_totals_shuffle_new_lines_once(spark, empty_tables, written_plans, tmp_path):
    stream = spark.readStream.schema(SCHEMAS["purchase_line"]).parquet(f"{empty_tables}/purchase_line.parquet")
    folders = [str(tmp_path / name) for name in ("sales", "totals", "progress")]
    run_daily_store_sales(stream, *folders).awaitTermination()
    assert written_plans[0].count("Exchange") == 1
