"""Checks of the warehouse tables: repeated rows and references that lead nowhere."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage import presets
from patronage.functions.dates import month_start
from patronage.operators.lines import distinct_snapshots, salted_join

USE_KEY = ("customer_id", "program", "store_id", "till_no", "receipt_no")
TARGET_KEY = ("campaign_id", "group_id", "arm", "customer_id", "store_id")


def repeats(df: DataFrame) -> DataFrame:
    """The rows beyond the first of every set of identical rows."""
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    return counted.withColumn("_copy", F.explode(F.sequence(F.lit(2), "_rows"))).drop("_rows", "_copy")


def without_match(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose ``keys`` no row of ``other`` has."""
    return df.join(other.select(*keys), list(keys), "left_anti")


def lines_without_snapshot(lines: DataFrame, customer_month: DataFrame,
                           hot_customers: Sequence[str] = (presets.HOUSE_ACCOUNT,)) -> DataFrame:
    """Sales lines whose customer has no snapshot for the sale month; ``hot_customers`` are spread out."""
    months = distinct_snapshots(customer_month.select("customer_id", F.col("month").alias("_month")), "customer_id")
    return salted_join(lines.withColumn("_month", month_start("sale_date")), months, ["customer_id", "_month"],
                       hot_customers, how="left_anti").drop("_month")


def cancels_without_use(cancels: DataFrame, uses: DataFrame) -> DataFrame:
    """Allowance cancels with no use of the same customer, programme and receipt on that day or before.

    Whether an earlier use exists depends on the first one alone, so uses are reduced to it.
    """
    first = uses.groupBy(*USE_KEY).agg(F.min("use_date").alias("_first"))
    same = [cancels[c] == first[c] for c in USE_KEY]
    return cancels.join(first, [*same, first["_first"] <= cancels["use_date"]], "left_anti")


def count_failures(checks: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Per check, the rows of the checked table and its failing rows; 0 where there are none.

    ``checks`` maps names to (checked table, failing rows).
    """
    spark = next(iter(checks.values()))[0].sparkSession
    none = F.lit(0).cast("long")
    counts = spark.createDataFrame([(name, 0, 0) for name in checks], "check_name string, row_count long, failing long")
    for name, (table, failing) in checks.items():
        for df, row, fail in ((table, 1, 0), (failing, 0, 1)):
            counts = counts.unionByName(df.agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(name).alias("check_name"), (none + row * F.col("n")).alias("row_count"),
                (none + fail * F.col("n")).alias("failing")))
    return counts.groupBy("check_name").agg(F.sum("row_count").alias("row_count"), F.sum("failing").alias("failing"))
