"""RFM reports for the flagship store's recent in-store customers."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage import presets
from patronage.operators import ranking
from patronage.operators import rfm as ops
from patronage.operators.lines import in_dates, line_filter, with_snapshot
from patronage.session import fresh_path
from patronage.sources import csv as csv_io
from patronage.sources.schemas import RFM_INPUT
from patronage.sources.tables import Warehouse, written

AS_OF = dt.date(2022, 12, 31)
START = dt.date(2022, 9, 30)
STORES = ("0001",)
MEMBER_CODE = "411"


def _base(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return ops.rfm_base(wh.purchase_line, wh.customer_month, AS_OF, START, STORES)


def rfm_base(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and spend of each recent in-store customer of store 0001."""
    return _base(spark, root)


def distinct_cutpoints(spark: SparkSession, root: str) -> DataFrame:
    """Cut points at 1, 25, 51, 75 and 100 percent of the distinct r and f values."""
    return ops.cutpoints(_base(spark, root))


def tile_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Largest spend in each of four equal-count tiles by descending spend."""
    return ranking.tile_bounds(_base(spark, root), "m", 4)


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Fixed-threshold scores, code and total per customer."""
    return ops.rfm_scores(_base(spark, root)).select(
        "customer_id", "recency", "frequency", "monetary", "rfm_code", "rfm_score")


def rfm_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Customers per RFM code."""
    return ops.rfm_distribution(ops.rfm_scores(_base(spark, root)))


def rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    """Best, new, at-risk and regular segments by recency and frequency scores."""
    return ops.rfm_segments(ops.rfm_scores(_base(spark, root))).select(
        "customer_id", "rfm_code", "segment")


def rfm_members(spark: SparkSession, root: str) -> DataFrame:
    """Customers with the code 411 and their r, f and m."""
    return ops.rfm_members(ops.rfm_scores(_base(spark, root)), MEMBER_CODE).select(
        "customer_id", "r", "f", "m")


def rfm_auto(spark: SparkSession, root: str) -> DataFrame:
    """Scores from the data's own quartiles."""
    return ops.rfm_auto(written(_base(spark, root), "rfm_base")).select(
        "customer_id", "recency", "frequency", "monetary", "rfm_code", "rfm_score")


def rfm_csv_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Write the RFM base as CSV, read it back with a declared schema and score it."""
    path = fresh_path(spark, "rfm_input")
    csv_io.export_csv(_base(spark, root).select("customer_id", "r", "f", "m"), path,
                      overwrite=True)
    back = csv_io.read_csv(spark, path, RFM_INPUT)
    return ops.rfm_scores(back).select("customer_id", "rfm_code", "rfm_score")


def approx_rfm_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of r, f and m over customers."""
    return ops.approx_quantiles(_base(spark, root))


def rfm_scoring_report(spark: SparkSession, root: str) -> DataFrame:
    """Every recent in-store customer of store 0001, scored from the data's quartiles.

    Uses the sales lines alone (no snapshot check), and adds the segment.
    """
    wh = Warehouse(spark, root)
    base = written(ops.rfm_base(wh.purchase_line, None, AS_OF, START, STORES), "rfm_base")
    scored = ops.rfm_segments(ops.rfm_auto(base))
    return scored.select("customer_id", "r", "f", "m", "recency", "frequency", "monetary",
                         "rfm_code", "rfm_score", "segment")


def rfm_cluster_segments(spark: SparkSession, root: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Segments learned by k-means on standardised log recency, frequency and spend.

    Spend is shifted by its minimum before the logarithm so returns keep
    their order. Training and assignment run on the executors; the model is
    ``k`` centres.
    """
    base = _base(spark, root)
    m_floor = base.agg(F.min("m")).first()[0] or 0
    feats = base.withColumns({
        "_lr": F.log1p(F.col("r").cast("double")),
        "_lf": F.log1p(F.col("f").cast("double")),
        "_lm": F.log1p((F.col("m") - F.lit(m_floor)).cast("double")),
    })
    vec = VectorAssembler(inputCols=["_lr", "_lf", "_lm"], outputCol="_raw").transform(feats)
    scaled = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True,
                            withStd=True).fit(vec).transform(vec)
    model = KMeans(featuresCol="_x", predictionCol="_seg", k=k, seed=seed, initSteps=2,
                   maxIter=15).fit(scaled)
    out = model.transform(scaled)
    return out.select("customer_id", "r", "f", "m", F.col("_seg").cast("int").alias("segment"))


def rfm_segment_moves(spark: SparkSession, root: str) -> DataFrame:
    """Per store and month end of 2021 and 2022: customers by their segment now and a month before."""
    wh = Warehouse(spark, root)
    first, last = dt.date(2021, 1, 31), dt.date(2022, 12, 31)
    start = dt.date(2020, 9, 30)
    lines = in_dates(wh.purchase_line, start, last).where(line_filter(channel=presets.IN_STORE_CHANNEL))
    days = with_snapshot(lines.select("store_id", "customer_id", "sale_date").distinct(), wh.customer_month,
                         start=start, end=last)
    return ops.segment_moves(days, first, last)
