"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest

from patronage.plans import  rfm, sales, tiers
from tests.support import duck, scale_dir


@pytest.fixture(scope="module")
def sf01():
    root = scale_dir("sf0.1")
    return root, duck(root)


def test_daily_buyer_estimates_within_five_percent(spark, sf01):
    root, con = sf01
    exact = dict(((s, d), n) for s, d, n in con.sql(
        "SELECT store_id, sale_date, count(DISTINCT customer_id) FROM purchase_line GROUP BY 1, 2"
    ).fetchall())
    est = {(r.store_id, r.sale_date): r.buyers_est
           for r in sales.approx_daily_buyers(spark, root).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def _rank_ok(values, value, p, tolerance):
    """The value is held by someone whose rank is within ``tolerance * n`` of the
    nearest-rank position ``ceil(p * n / 100)``."""
    values = sorted(values)
    n = len(values)
    target = max(1, -(-p * n // 100))
    lo = sum(1 for v in values if v < value) + 1
    hi = sum(1 for v in values if v <= value)
    return value in values and lo - tolerance * n <= target <= hi + tolerance * n


def test_rfm_quantiles_within_one_percent_of_rank(spark, sf01):
    root, _ = sf01
    base = rfm.rfm_base(spark, root).collect()
    for row in rfm.approx_rfm_quantiles(spark, root).collect():
        values = [getattr(b, row.measure) for b in base]
        assert _rank_ok(values, row.value, row.percent, 0.01), row


def test_tier_spend_quantiles_within_one_percent_of_rank(spark, sf01):
    root, con = sf01
    spends = con.sql("""
        WITH t AS (SELECT DISTINCT customer_id, grade_code FROM customer_month
                   WHERE month = DATE '2022-12-01'),
             s AS (SELECT customer_id, sum(amount) AS spend
                   FROM (SELECT DISTINCT * FROM purchase_line
                         WHERE sale_date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31')
                   GROUP BY customer_id)
        SELECT t.customer_id, t.grade_code, coalesce(s.spend, 0) FROM t LEFT JOIN s USING (customer_id)
    """).fetchall()
    from patronage.presets import TIER_CODES
    label = dict(TIER_CODES)
    by_tier: dict[str, list[int]] = {}
    for _, grade, spend in spends:
        by_tier.setdefault(label.get((grade or "")[:4], "NON_EXCLL"), []).append(int(spend))
    out = tiers.tier_spend_quantiles(spark, root).collect()
    assert {r.tier for r in out} == set(by_tier)
    for r in out:
        assert r.customers == len(by_tier[r.tier])
        assert _rank_ok(by_tier[r.tier], r.p50, 50, 0.01)
        assert _rank_ok(by_tier[r.tier], r.p90, 90, 0.01)
