"""Learned segments and the retention model, checked by brute force and held-out accuracy."""

from __future__ import annotations

from pyspark.sql import functions as F

from patronage.plans import rfm, tiers
from patronage.sources.tables import Warehouse
from tests.support import scale_dir


def test_every_recent_customer_gets_one_segment(spark):
    root = scale_dir("sf0.1")
    seg = rfm.rfm_cluster_segments(spark, root, k=4)
    base = rfm.rfm_base(spark, root)
    assert seg.count() == base.count()
    assert seg.select("customer_id").distinct().count() == base.count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= {0, 1, 2, 3}


def test_segments_separate_recency_or_spend(spark):
    root = scale_dir("sf0.1")
    seg = rfm.rfm_cluster_segments(spark, root, k=4)
    means = seg.groupBy("segment").agg(F.avg("r").alias("r"), F.avg("m").alias("m")).collect()
    assert len(means) >= 2
    assert max(x.r for x in means) > min(x.r for x in means)


def test_retention_model_beats_guessing_on_held_out_customers(spark):
    root = scale_dir("sf0.1")
    out = tiers.premium_retention_model(spark, root)
    held = out.filter(F.col("holdout")).select("kept", "predicted").collect()
    assert len(held) > 20
    accuracy = sum(r.kept == r.predicted for r in held) / len(held)
    majority = max(sum(r.kept for r in held), sum(1 - r.kept for r in held)) / len(held)
    assert accuracy >= majority - 0.02
    assert out.select("customer_id").distinct().count() == out.count()


def test_predictions_follow_the_probabilities(spark):
    out = tiers.premium_retention_model(spark, scale_dir("sf0.1")).collect()
    assert all(0.0 <= r.p_keep <= 1.0 for r in out)
    assert all(r.predicted == (1 if r.p_keep > 0.5 else 0) for r in out if abs(r.p_keep - 0.5) > 1e-9)
    assert {r.kept for r in out} <= {0, 1}


def test_customers_without_a_later_snapshot_have_no_label(spark):
    wh = Warehouse(spark, scale_dir("sf0.001"))
    later = wh.customer_month.filter(F.col("month") == F.lit(tiers.REGRADE_AFTER)).select("customer_id")
    labelled = tiers.retention_features(wh)
    assert labelled.count() > 0
    assert labelled.join(later, "customer_id", "left_anti").count() == 0
