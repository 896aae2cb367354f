"""Table access helpers: declared schemas, column checks, views, parameters and previews."""

from __future__ import annotations

import datetime as dt

import pytest

from patronage.sources import tables
from patronage.sources.tables import (
    MissingColumnsError,
    Warehouse,
    from_rows,
    preview,
    publish_view,
    require_columns,
    reused,
    sql_report,
)
from tests.support import scale_dir


def test_declared_schema_keeps_ids_as_text(spark):
    wh = Warehouse(spark, scale_dir("sf0.001"))
    assert dict(wh.purchase_line.dtypes)["customer_id"] == "string"
    assert dict(wh.customer_month.dtypes)["month"] == "date"


def test_missing_columns_are_reported(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(MissingColumnsError):
        require_columns(df, ["a", "b"], "probe")
    assert require_columns(df, ["A"]) is df


def test_views_parameters_and_preview(spark):
    rules = from_rows(spark, [("19", "AVE-BLACK"), ("21", "AVE-EMERALD")],
                      "code string, label string")
    publish_view(rules, "grade_rules")
    got = sql_report(spark, "SELECT label FROM grade_rules WHERE code = :code", code="21")
    assert [r.label for r in got.collect()] == ["AVE-EMERALD"]
    with reused(rules) as cached:
        assert [r.code for r in preview(cached, 1, "code").collect()] == ["19"]
    lines = Warehouse(spark, scale_dir("sf0.001")).purchase_line
    publish_view(lines, "lines")
    since = sql_report(spark, "SELECT count(*) AS n FROM lines WHERE sale_date >= :d",
                       d=dt.date(2022, 12, 1)).first().n
    assert since == lines.filter(lines.sale_date >= dt.date(2022, 12, 1)).count()


def test_read_table_rejects_a_file_without_a_declared_column(spark, tmp_path):
    spark.range(3).selectExpr("cast(id as string) as store_id").write.parquet(
        str(tmp_path / "store.parquet"))
    with pytest.raises(MissingColumnsError):
        tables.read_table(spark, str(tmp_path), "store")
