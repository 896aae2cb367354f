"""Exact ranks and order statistics without a single-partition window.

A global ``Window.orderBy`` moves every row into one task. Instead, values are
counted and split into order-preserving buckets (bit length of the value plus
its next nine bits, so at most about 66,000 buckets). One window partitioned
by bucket gives running counts inside each bucket and the bucket totals; the
small bucket table gives each bucket's offset, and the requested positions
are looked up in the buckets that hold them. Only the requested positions
are broadcast, a table with a fixed bound. The values are read once: the
bucket table and the lookup share the same shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TOP_BITS = 9


def order_bucket(v: Column) -> Column:
    """A long bucket id that never decreases as the long value ``v`` grows."""
    u = F.abs(v)
    bits = F.length(F.bin(u)).cast("long")
    top = F.call_function("shiftright", u,
                          F.greatest(bits - F.lit(_TOP_BITS), F.lit(0)).cast("int"))
    b = bits * F.lit(1 << (_TOP_BITS + 1)) + top
    return F.when(v < 0, -b).otherwise(b)


def values_at_positions(value_counts: DataFrame, value_col: str, count_col: str | None,
                        positions: Callable[[Column], Sequence[tuple[object, Column]]],
                        descending: bool = False) -> DataFrame:
    """The value at each requested 1-based position of the sorted multiset.

    ``value_counts`` has a long ``value_col`` and, optionally, a multiplicity
    ``count_col`` (1 per row when None). ``positions`` receives the total
    count ``N`` as a column and returns ``(label, position)`` pairs; positions
    outside ``1..N`` yield no row. The result has columns ``label``,
    ``position`` and ``value``.
    """
    key = -F.col(value_col) if descending else F.col(value_col)
    cnt = F.col(count_col) if count_col else F.lit(1)
    vc = value_counts.select(key.cast("long").alias("_key"), cnt.cast("long").alias("_cnt"))
    vc = vc.withColumn("_b", order_bucket(F.col("_key")))
    # One pass over the values: running counts inside each bucket (a bucket
    # holds at most 2^(bits-9) distinct values) and each bucket's total.
    within = Window.partitionBy("_b").orderBy("_key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = (vc.withColumn("_cum", F.sum("_cnt").over(within))
              .withColumn("_bcnt", F.sum("_cnt").over(Window.partitionBy("_b"))))
    buckets = ranked.select("_b", "_bcnt").distinct()
    # The bucket table is bounded by its construction, so one ordered task is fine.
    ordered = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = (buckets.withColumn("_end", F.sum("_bcnt").over(ordered))
               .withColumn("_n", F.sum("_bcnt").over(Window.partitionBy()))
               .withColumn("_start", F.col("_end") - F.col("_bcnt")))
    wanted = positions(F.col("_n"))
    targets = (buckets.withColumn("_t", F.explode(F.array(*[
        F.struct(F.lit(label).alias("label"), pos.cast("long").alias("position"))
        for label, pos in wanted])))
        .select("_b", "_start", "_t.label", "_t.position")
        .filter((F.col("position") > F.col("_start")) & (F.col("position") <= F.col("_end")))
        .withColumn("_local", F.col("position") - F.col("_start")))
    hit = (ranked.join(F.broadcast(targets.select("_b", "label", "position", "_local")), "_b")
           .filter((F.col("_cum") - F.col("_cnt") < F.col("_local"))
                   & (F.col("_local") <= F.col("_cum"))))
    value = -F.col("_key") if descending else F.col("_key")
    return hit.select("label", "position", value.alias("value"))


def distinct_cutpoints(df: DataFrame, col: str, percents: Sequence[int],
                       descending: bool = False) -> DataFrame:
    """Cut points over the *distinct* values of ``col``.

    With ``N`` distinct values ranked ascending (or descending), percent ``p``
    takes rank ``max(1, round(p * N / 100))`` rounded half up. Returns
    ``percent``, ``rank`` and ``value``.
    """
    values = df.select(F.col(col).cast("long").alias("v")).filter(F.col("v").isNotNull()).distinct()

    def ranks(n: Column):
        return [(p, F.greatest(F.lit(1), F.floor((F.lit(2 * p) * n + 100) / 200)))
                for p in percents]

    out = values_at_positions(values, "v", None, ranks, descending)
    return out.select(F.col("label").cast("int").alias("percent"),
                      F.col("position").alias("rank"), "value")


def tile_bounds(df: DataFrame, col: str, tiles: int = 4, descending: bool = True) -> DataFrame:
    """Split rows into ``tiles`` equal-count tiles by ``col`` and give each tile's first value.

    As with ``ntile``, the first ``N mod tiles`` tiles hold one extra row.
    Sorted descending, a tile's first value is its largest. Ties do not
    matter because only values are reported. Returns ``tile`` and ``max_value``.
    """
    counts = (df.select(F.col(col).cast("long").alias("v")).filter(F.col("v").isNotNull())
              .groupBy("v").agg(F.count(F.lit(1)).alias("c")))

    def starts(n: Column):
        size, extra = F.floor(n / tiles), F.pmod(n, F.lit(tiles))
        return [(t, F.lit(t - 1) * size + F.least(F.lit(t - 1), extra) + 1)
                for t in range(1, tiles + 1)]

    out = values_at_positions(counts, "v", "c", starts, descending)
    return out.select(F.col("label").cast("int").alias("tile"), F.col("value").alias("max_value"))
