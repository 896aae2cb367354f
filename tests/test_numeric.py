"""Exact ratios at totals beyond the exact range of doubles."""

from __future__ import annotations

import random

from patronage.functions.numeric import round_half_up_int


def test_large_ratios_round_like_integers(spark):
    rnd = random.Random(2)
    rows = [(rnd.randint(-10**17, 10**17), rnd.randint(10**3, 10**10)) for _ in range(3000)] + [(5, 0), (None, 3)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = df.select("n", "d", round_half_up_int("n", "d", 1).alias("q")).collect()
    for r in got:
        if r.n is None or r.d == 0:
            assert r.q is None
        else:
            size = (20 * abs(r.n) + r.d) // (2 * r.d)
            assert r.q == (size if r.n >= 0 else -size)
