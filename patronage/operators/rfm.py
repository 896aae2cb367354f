"""Recency, frequency and monetary (RFM) scoring of customers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage import presets
from patronage.operators import ranking
from patronage.operators.lines import distinct_lines, in_dates, line_filter, with_snapshot
from patronage.presets import RfmThresholds


def rfm_base(lines: DataFrame, customer_month: DataFrame | None, as_of: dt.date, start: dt.date,
             stores: Sequence[str] | None = ("0001",),
             channel: str | None = presets.IN_STORE_CHANNEL) -> DataFrame:
    """Per customer: last purchase day, days since it (r), purchase days (f) and spend (m).

    Distinct lines of ``start..as_of`` in the given stores and channel, for
    customers with a snapshot in the sale month (no check when
    ``customer_month`` is None). Lines are first summed per
    customer and day, so the snapshot check and the per-customer grouping
    see at most one row per customer and day.
    """
    sel = in_dates(lines, start, as_of).filter(line_filter(stores=stores, channel=channel))
    daily = (distinct_lines(sel, ["customer_id", "amount"])
             .groupBy("customer_id", "sale_date").agg(F.sum("amount").alias("amount")))
    if customer_month is not None:
        daily = with_snapshot(daily, customer_month, start=start, end=as_of)
    per = daily.groupBy("customer_id").agg(F.max("sale_date").alias("last_date"),
                                           F.count(F.lit(1)).alias("f"),
                                           F.sum("amount").alias("m"))
    return per.select("customer_id", "last_date",
                      F.datediff(F.lit(as_of), F.col("last_date")).cast("int").alias("r"),
                      F.col("f").cast("long"), F.col("m").cast("long"))


def recency_score(r: Column, bounds: Sequence[float]) -> Column:
    """4 for ``0 <= r <= b1``, 3 up to ``b2``, 2 up to ``b3``, else 1 (NULL and negatives too)."""
    b1, b2, b3 = bounds
    return (F.when((r >= 0) & (r <= b1), 4).when((r > b1) & (r <= b2), 3)
            .when((r > b2) & (r <= b3), 2).otherwise(1))


def at_least_score(x: Column, bounds: Sequence[float]) -> Column:
    """4 for ``x >= b1``, 3 for ``x >= b2``, 2 for ``x >= b3``, else 1 (NULL too)."""
    b1, b2, b3 = bounds
    return F.when(x >= b1, 4).when(x >= b2, 3).when(x >= b3, 2).otherwise(1)


def rfm_scores(base: DataFrame, thresholds: RfmThresholds = RfmThresholds(),
               weights: tuple[int, int, int] = (1, 1, 1)) -> DataFrame:
    """Scores 1-4 for r, f and m, the three-digit code and the weighted score."""
    rec = recency_score(F.col("r"), thresholds.recency).cast("int")
    fre = at_least_score(F.col("f"), thresholds.frequency).cast("int")
    mon = at_least_score(F.col("m"), thresholds.monetary).cast("int")
    scored = base.withColumns({"recency": rec, "frequency": fre, "monetary": mon})
    return scored.withColumns({
        "rfm_code": F.concat(F.col("recency").cast("string"), F.col("frequency").cast("string"),
                             F.col("monetary").cast("string")),
        "rfm_score": (F.col("recency") * weights[0] + F.col("frequency") * weights[1]
                      + F.col("monetary") * weights[2]).cast("int"),
    })


def rfm_distribution(scored: DataFrame) -> DataFrame:
    """Customers per RFM code."""
    return scored.groupBy("rfm_code").agg(F.count(F.lit(1)).alias("customers"))


def rfm_segments(scored: DataFrame,
                 rules: tuple[tuple[str, tuple[tuple[int, int], ...]], ...] = presets.RFM_SEGMENTS,
                 default: str = presets.RFM_DEFAULT_SEGMENT) -> DataFrame:
    """Segment by (recency score, frequency score) pairs; unlisted pairs get ``default``."""
    expr = None
    for name, pairs in rules:
        cond = F.lit(False)
        for r, f in pairs:
            cond = cond | ((F.col("recency") == r) & (F.col("frequency") == f))
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return scored.withColumn("segment", expr.otherwise(default))


def segment_moves(days: DataFrame, first: dt.date, last: dt.date, months: int = 3,
                  thresholds: RfmThresholds = RfmThresholds()) -> DataFrame:
    """Per store, customers by their segment at each month's end and at the one before.

    ``days`` has a row per store, customer and purchase day. Reports are dated at the ends of the months from
    ``first`` to ``last``, and each looks back ``months`` months. Every purchase day is dealt to the reports that
    see it, now or a month before, so that one pass over the sales serves all dates. A customer without a
    purchase in the window is ``absent``; those absent at both dates aren't counted.
    """
    def window(report: Column) -> Column:
        return F.col("sale_date").between(F.add_months(report, -months), report)

    ends = F.transform(F.sequence(F.lit(0), F.lit(months + 1)),
                       lambda k: F.last_day(F.add_months(F.trunc("sale_date", "month"), k)))
    before = F.last_day(F.add_months(F.trunc("report_date", "month"), -1))
    dealt = (days.select("store_id", "customer_id", "sale_date", F.explode(ends).alias("report_date"))
             .where(F.col("report_date").between(F.lit(first), F.lit(last)))
             .where(window(F.col("report_date")) | window(before)))
    sides = {"from_segment": before, "to_segment": F.col("report_date")}
    seen = dealt.groupBy("store_id", "customer_id", "report_date").agg(
        *[f(F.when(window(date), F.col("sale_date"))).alias(f"{side}_{name}")
          for side, date in sides.items() for name, f in (("last", F.max), ("f", F.count))])
    for side, date in sides.items():
        scored = seen.withColumn("recency", recency_score(F.datediff(date, f"{side}_last"), thresholds.recency)).withColumn(
            "frequency", at_least_score(F.col(f"{side}_f"), thresholds.frequency))
        seen = rfm_segments(scored).withColumn(
            side, F.when(F.col(f"{side}_f") == 0, F.lit("absent")).otherwise(F.col("segment")))
    return seen.groupBy("report_date", "store_id", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))


def rfm_members(scored: DataFrame, code: str) -> DataFrame:
    """Customers holding one RFM code."""
    return scored.filter(F.col("rfm_code") == code)


def cutpoints(base: DataFrame, percents: Sequence[int] = presets.CUT_PERCENTS) -> DataFrame:
    """Recency cuts over its distinct values ascending, frequency cuts descending."""
    r = ranking.distinct_cutpoints(base, "r", percents, descending=False)
    f = ranking.distinct_cutpoints(base, "f", percents, descending=True)
    return (r.select(F.lit("r").alias("measure"), "*")
            .unionByName(f.select(F.lit("f").alias("measure"), "*")))


def data_thresholds(base: DataFrame) -> RfmThresholds:
    """Thresholds from the data: r and f cuts at 25, 51 and 75 percent of their
    distinct values, m from the largest values of tiles 2-4 by descending spend.

    The nine numbers are fetched to the driver and become literals, so the
    scoring that follows is a plain projection.
    """
    cuts = cutpoints(base, (25, 51, 75)).select("measure", "percent", "value")
    tiles = (ranking.tile_bounds(base, "m", 4)
             .select(F.lit("m").alias("measure"), F.col("tile").alias("percent"),
                     F.col("max_value").alias("value")))
    got = {(row.measure, row.percent): row.value for row in cuts.unionByName(tiles).collect()}
    far = 2 ** 62

    def pick(measure, keys, missing):
        return tuple(got.get((measure, k), missing) for k in keys)

    return RfmThresholds(recency=pick("r", (25, 51, 75), -1),
                         frequency=pick("f", (25, 51, 75), far),
                         monetary=pick("m", (2, 3, 4), far))


def rfm_auto(base: DataFrame) -> DataFrame:
    """Score with thresholds taken from the data's own quartiles.

    Unlike :func:`rfm_scores`, recency 4 here is ``r <= r25`` with no lower bound.
    """
    th = data_thresholds(base)
    b1, b2, b3 = th.recency
    r = F.col("r")
    rec = F.when(r <= b1, 4).when(r <= b2, 3).when(r <= b3, 2).otherwise(1)
    scored = base.withColumns({
        "recency": rec.cast("int"),
        "frequency": at_least_score(F.col("f"), th.frequency).cast("int"),
        "monetary": at_least_score(F.col("m"), th.monetary).cast("int"),
    })
    return scored.withColumns({
        "rfm_code": F.concat(F.col("recency").cast("string"), F.col("frequency").cast("string"),
                             F.col("monetary").cast("string")),
        "rfm_score": (F.col("recency") + F.col("frequency") + F.col("monetary")).cast("int"),
    })


def approx_quantiles(base: DataFrame, measures: Sequence[str] = ("r", "f", "m"),
                     percents: Sequence[int] = (25, 50, 75), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles over customers, from mergeable per-partition sketches.

    ``percentile_approx`` returns a value present in the data whose rank is
    within ``N / accuracy`` of the exact one.
    """
    fr = [p / 100 for p in percents]
    agg = base.agg(*[F.percentile_approx(F.col(m).cast("long"), fr, accuracy).alias(m)
                     for m in measures])
    cells = [F.struct(F.lit(m).alias("measure"), F.lit(p).cast("int").alias("percent"),
                      F.col(m)[i].cast("long").alias("value"))
             for m in measures for i, p in enumerate(percents)]
    return agg.select(F.explode(F.array(*cells)).alias("q")).select("q.*")
