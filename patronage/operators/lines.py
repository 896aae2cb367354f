"""Selecting sales lines: date windows, category scopes and snapshot checks.

Filters are plain predicates on raw columns so that Catalyst pushes them into
the Parquet scan; category scopes are semi-joins against the (fixed, small)
store catalogue, which Spark broadcasts by its own size check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage import presets
from patronage.functions.codes import is_premium
from patronage.functions.dates import month_start, month_window_bounds
from patronage.presets import CategoryTriple
from patronage.sources.schemas import LINE_KEY


def in_dates(df: DataFrame, start: dt.date, end: dt.date, col: str = "sale_date") -> DataFrame:
    """Rows whose ``col`` lies in ``start..end`` inclusive."""
    return df.filter(F.col(col).between(F.lit(start), F.lit(end)))


def month_window_lines(lines: DataFrame, as_of: dt.date, lo: int, hi: int,
                       col: str = "sale_date") -> DataFrame:
    """Lines whose month is ``lo..hi`` whole months from ``as_of``'s month, inclusive."""
    start, end = month_window_bounds(as_of, lo, hi)
    return in_dates(lines, start, end, col)


def line_filter(stores: Iterable[str] | None = None, channel: str | None = None,
                business_type: str | None = None, premium_grade: bool = False) -> Column:
    """Predicate on a sales line's store, channel, business type and grade on the line."""
    cond = F.lit(True)
    if stores is not None:
        cond = cond & F.col("store_id").isin(list(stores))
    if channel is not None:
        cond = cond & (F.col("channel") == channel)
    if business_type is not None:
        cond = cond & (F.col("business_type") == business_type)
    if premium_grade:
        cond = cond & is_premium("grade_code")
    return cond


def category_filter(triples: Sequence[CategoryTriple]) -> Column:
    """Predicate on division, team and section: one of ``triples``, whose levels may be open or lists."""
    cond = F.lit(False)
    for t in triples:
        part = F.lit(True)
        for name in ("division", "team", "section"):
            value = getattr(t, name)
            if value is None:
                continue
            values = list(value) if isinstance(value, (tuple, list, set, frozenset)) else [value]
            part = part & F.col(name).isin(values)
        cond = cond | part
    return cond


def category_items(store_item: DataFrame, triples: Sequence[CategoryTriple]) -> DataFrame:
    """Catalogue rows in any of the (division, team, section) alternatives.

    A level left as None matches anything; a level given as a tuple matches
    any of its values.
    """
    return store_item.filter(category_filter(triples))


def scope_lines(lines: DataFrame, store_item: DataFrame,
                triples: Sequence[CategoryTriple]) -> DataFrame:
    """Lines whose (store, item) the catalogue files under one of ``triples``.

    Lines with an item the store does not list are dropped. The catalogue's
    category columns are attached; (store_id, item_id) is unique there, so no
    line is multiplied.
    """
    items = category_items(store_item, triples).select("store_id", "item_id", "division",
                                                       "team", "section")
    return lines.join(items, ["store_id", "item_id"], "inner")


def in_category(lines: DataFrame, store_item: DataFrame,
                triples: Sequence[CategoryTriple]) -> DataFrame:
    """Like :func:`scope_lines`, but as a semi-join that adds no columns."""
    items = category_items(store_item, triples).select("store_id", "item_id")
    return lines.join(items, ["store_id", "item_id"], "left_semi")


def snapshot_keys(customer_month: DataFrame, start: dt.date | None = None,
                  end: dt.date | None = None) -> DataFrame:
    """(customer_id, month) keys of the snapshot, bounded to the months of a date range."""
    snap = customer_month.select("customer_id", "month")
    if start is not None:
        snap = snap.filter(F.col("month") >= F.lit(dt.date(start.year, start.month, 1)))
    if end is not None:
        snap = snap.filter(F.col("month") <= F.lit(end))
    return snap


def shuffled(df: DataFrame) -> DataFrame:
    """``df``, marked to be joined by shuffling both sides instead of copying it to every executor.

    Spark takes a table for small by the size of its files. Snapshots repeat themselves so much that their
    files hold about a byte per row, so tens of millions of rows would pass for a small table.
    """
    return df.hint("merge")


def distinct_snapshots(snapshots: DataFrame, *keys: str) -> DataFrame:
    """The distinct rows of ``snapshots``, which are dealt out by ``keys`` before they are compared.

    Spark would otherwise compare the rows of each reading task first, and hold the distinct ones in memory.
    As files of snapshots hold about a byte per row, one task may read tens of millions.
    """
    return snapshots.repartition(*keys).distinct()


def with_snapshot(df: DataFrame, customer_month: DataFrame, date_col: str = "sale_date",
                  start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Rows whose customer has a snapshot for the month of ``date_col``.

    The snapshot's (customer_id, month) keys are made distinct and joined
    with an inner join, so no row is multiplied. Callers reduce ``df`` to
    the grain they need (such as customer and day) first; unlike a
    semi-join, which Catalyst may push below that reduction, the inner join
    stays above it, so a heavy customer (such as the house account) brings
    at most one row per day into the join's shuffle.
    """
    snap = distinct_snapshots(snapshot_keys(customer_month, start, end).withColumnRenamed("month", "_snap_month"),
                              "customer_id", "_snap_month")
    keyed = df.withColumn("_snap_month", month_start(date_col))
    return keyed.join(shuffled(snap), ["customer_id", "_snap_month"], "inner").drop("_snap_month")


def salted_join(df: DataFrame, other: DataFrame, keys: Sequence[str],
                hot_customers: Sequence[str], salts: int = 64, how: str = "inner") -> DataFrame:
    """Join on ``keys`` (which include ``customer_id``), with heavy customers spread out.

    Rows of ``hot_customers`` get one of ``salts`` numbers from a hash of the row, and their few
    rows of ``other`` are repeated once for each number. A customer holding a third of all lines thus
    never lands in a single shuffle partition, and both sides are read once. ``how`` is inner or any left join.
    Neither side is copied to every executor (see :func:`shuffled`).
    """
    if not hot_customers:
        return df.join(shuffled(other), list(keys), how)
    hot = F.col("customer_id").isin(list(hot_customers))
    none = F.lit(0).cast("long")
    salted = df.withColumn("_salt", F.when(hot, F.pmod(F.xxhash64(*df.columns), F.lit(salts))).otherwise(none))
    repeated = other.withColumn("_salt", F.explode(
        F.when(hot, F.sequence(none, F.lit(salts - 1).cast("long"))).otherwise(F.array(none))))
    return salted.join(shuffled(repeated), [*keys, "_salt"], how).drop("_salt")


def attach_snapshot(lines: DataFrame, customer_month: DataFrame, date_col: str = "sale_date",
                    columns: Sequence[str] = ("grade_code", "is_primary", "sex", "age",
                                              "home_store_id"),
                    prefix: dict[str, str] | None = None,
                    hot_customers: Sequence[str] = (presets.HOUSE_ACCOUNT,)) -> DataFrame:
    """Add the customer's snapshot attributes for the month of ``date_col``.

    Lines without a snapshot are dropped. Snapshot rows with equal
    (customer_id, month) are exact copies, so distinct rows keep one of them
    and no line is multiplied. The join shuffles on (customer_id, month);
    lines of ``hot_customers`` are spread over many partitions (see :func:`salted_join`).
    """
    prefix = prefix or {}
    snap = distinct_snapshots(customer_month.select("customer_id", "month", *columns), "customer_id")
    for c in columns:
        if c in prefix:
            snap = snap.withColumnRenamed(c, prefix[c])
    keyed = lines.withColumn("month", month_start(date_col))
    return salted_join(keyed, snap, ["customer_id", "month"], hot_customers)


def distinct_lines(lines: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct receipt line, keeping the line key and ``columns``.

    Repeated loads of a line are exact copies. Projecting first means the
    deduplicating shuffle carries only the columns a report needs; map-side
    partial aggregation removes copies before the shuffle.
    """
    if columns is None:
        return lines.distinct()
    keep = list(dict.fromkeys([*LINE_KEY, *columns]))
    return lines.select(*keep).distinct()
