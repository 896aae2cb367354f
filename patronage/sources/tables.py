"""Table access with declared schemas and column checks."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from patronage.session import fresh_path
from patronage.sources.catalog import CATALOG_PREFIX, quoted
from patronage.sources.schemas import SCHEMAS


# Formats whose files name their own columns.
SELF_DESCRIBING = ("parquet", "orc")


class MissingColumnsError(ValueError):
    """An operator's input lacks columns it needs."""


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> DataFrame:
    """Check that ``df`` has ``columns`` (case-insensitively) and return it unchanged."""
    have = {c.lower() for c in df.columns}
    missing = [c for c in columns if c.lower() not in have]
    if missing:
        raise MissingColumnsError(f"{what} lacks columns {missing}; it has {df.columns}")
    return df


def read_table(spark: SparkSession, root: str, name: str,
               schema: StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` stored as ``{root}/{name}.{fmt}`` with its declared schema.

    A declared schema avoids inference and keeps ids as text. Filters and
    column choices applied later are pushed into the Parquet scan. Formats that store
    their own columns are checked first, since Spark would read a missing
    column as NULL. A root made by ``catalog_root`` names a database of the Spark
    catalog instead, whose table ``name`` is read.
    """
    schema = schema or SCHEMAS.get(name)
    if root.startswith(CATALOG_PREFIX):
        table = spark.table(quoted(root.removeprefix(CATALOG_PREFIX), name))
        return table if schema is None else require_columns(table, schema.fieldNames(), name)
    path = f"{root.rstrip('/')}/{name}.{fmt}"
    if schema is None:
        return spark.read.format(fmt).load(path)
    if fmt in SELF_DESCRIBING:
        require_columns(spark.read.format(fmt).load(path), schema.fieldNames(), name)
    return spark.read.schema(schema).format(fmt).load(path)


class Warehouse:
    """Lazily reads the tables of one warehouse folder or catalog database, each with its schema."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)


def from_rows(spark: SparkSession, rows: Iterable[tuple], schema: StructType | str) -> DataFrame:
    """Lift a small local table (such as a rule or code table) into Spark."""
    return spark.createDataFrame(list(rows), schema)


def written(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result as a table in the work folder and read it back, so that it is computed once."""
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Name a result so later SQL can read it; returns ``df`` for chaining."""
    df.createOrReplaceTempView(name)
    return df


@contextmanager
def reused(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Keep ``df`` cached while several reports read it, and release it after."""
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def sql_report(spark: SparkSession, query: str, **params) -> DataFrame:
    """Run SQL text with named, typed parameters (``:name`` markers) instead of
    pasting values into the text."""
    return spark.sql(query, args=params)


def preview(df: DataFrame, n: int, *order: str) -> DataFrame:
    """The first ``n`` rows in the given order; a limit is only for looking at results."""
    return df.orderBy(*order).limit(n)
