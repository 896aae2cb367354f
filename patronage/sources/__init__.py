"""Reading and writing tables: declared schemas, CSV, ingest and upserts."""

from patronage.sources.schemas import SCHEMAS, REQUIRED
from patronage.sources.tables import read_table, require_columns, Warehouse

__all__ = ["REQUIRED", "SCHEMAS", "Warehouse", "read_table", "require_columns"]
