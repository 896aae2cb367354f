"""UTF-8 CSV export and import that round-trips ids, Unicode, placeholders and NULLs.

The writer keeps surrounding white space (Spark trims it by default), quotes
with RFC 4180 doubling, writes the empty string as ``""`` and NULL as the
marker ``\\N`` (an empty field cannot tell the two apart when read back); the
reader reverses each choice and parses multi-line quoted fields. A text value
that looks like the marker gets one more backslash in the file, which the reader
takes off again. Reading always uses a declared schema, so ids with leading zeros
stay text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# How NULL is written: backslash and N, the usual marker of warehouse exports.
NULL_MARKER = "\\N"

_COMMON = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _replace_in_texts(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    """Apply a regular expression to every text column."""
    return df.withColumns({
        f.name: F.regexp_replace(F.col(f"`{f.name}`"), pattern, replacement)
        for f in df.schema.fields if isinstance(f.dataType, StringType)})


def export_csv(df: DataFrame, path: str, overwrite: bool = False,
               single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header under the folder ``path``.

    With ``overwrite`` an existing folder is replaced; otherwise writing to an
    existing folder fails. ``single_file`` funnels all rows through one task
    to give one part file, which only suits small reports; by default every
    partition writes its own part in parallel.
    """
    out = _replace_in_texts(df, r"^(\\+N)\z", r"\\$1")
    out = out.coalesce(1) if single_file else out
    writer = out.write.mode("overwrite" if overwrite else "errorifexists")
    for key, value in _COMMON.items():
        writer = writer.option(key, value)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV folder or file written by :func:`export_csv` with a declared schema."""
    reader = spark.read.schema(schema).option("multiLine", "true").option("mode", "FAILFAST")
    for key, value in _COMMON.items():
        if key == "emptyValue":
            value = ""
        reader = reader.option(key, value)
    return _replace_in_texts(reader.csv(path), r"^\\(\\+N)\z", "$1")
