"""Tables of the Spark catalog: naming the files of a warehouse folder, and writing result tables.

Reports take a catalog database in place of a folder: pass ``catalog_root("sales")`` as their root
and they read ``sales.purchase_line`` and so on by name.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from patronage.session import fresh_path
from patronage.sources.schemas import SCHEMAS

CATALOG_PREFIX = "catalog:"


def catalog_root(database: str) -> str:
    """The root under which reports find the tables of a catalog database."""
    return CATALOG_PREFIX + database


def quoted(*parts: str) -> str:
    """A name for SQL, such as `` `sales`.`store` ``."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in parts)


def new_database(spark: SparkSession, label: str) -> str:
    """Create an empty database whose own tables are kept in the shared work folder."""
    name = f"{label}_{uuid.uuid4().hex}"
    location = fresh_path(spark, name).replace("'", "\\'")
    spark.sql(f"CREATE DATABASE {quoted(name)} LOCATION '{location}'")
    return name


def attach_folder(spark: SparkSession, root: str, database: str, tables: Iterable[str] = tuple(SCHEMAS)) -> None:
    """Name the Parquet tables ``{root}/{table}.parquet`` in a database. The files stay where they are."""
    for table in tables:
        spark.catalog.createTable(f"{quoted(database, table)}", path=f"{root.rstrip('/')}/{table}.parquet",
                                  source="parquet", schema=SCHEMAS.get(table))


def write_bucketed(df: DataFrame, database: str, table: str, key: str, buckets: int) -> DataFrame:
    """Write ``df`` as a table whose rows lie in ``buckets`` files by ``key``, each sorted by it.

    Later joins and groupings on ``key`` read the table without a shuffle. Choose ``buckets`` so that a file
    holds some hundred megabytes.
    """
    name = quoted(database, table)
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).format("parquet").saveAsTable(name))
    return df.sparkSession.table(name)
