"""Month-by-month cohort counts equal the all-at-once counts, also after a restart
and after a month is processed again."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from patronage.operators import cohorts as co
from patronage.operators.incremental import IncrementalCohorts
from patronage.operators.lines import in_dates, line_filter, with_snapshot
from patronage.sources.tables import Warehouse
from tests.support import scale_dir

FIRST, LAST = dt.date(2020, 7, 1), dt.date(2022, 12, 1)


def _batch(wh):
    lines = in_dates(wh.purchase_line, FIRST, dt.date(2022, 12, 31)).filter(line_filter(channel="1"))
    days = with_snapshot(co.active_days(lines), wh.customer_month)
    return co.cohort_counts(co.cohort_activity(days))


def _rows(df):
    return sorted(tuple(r) for r in df.select("cohort", "period_index", "customers").collect())


def test_restart_and_reprocessing_change_nothing(spark):
    wh = Warehouse(spark, scale_dir("sf0.001"))
    state = tempfile.mkdtemp(prefix="cohort-state-") + "/state"
    job = IncrementalCohorts(spark, state)
    job.run(wh.purchase_line, wh.customer_month, FIRST, dt.date(2021, 6, 1))
    assert job.completed_months()[-1] == dt.date(2021, 6, 1)
    resumed = IncrementalCohorts(spark, state)
    resumed.process_month(wh.purchase_line, wh.customer_month, dt.date(2021, 3, 1))
    out = resumed.run(wh.purchase_line, wh.customer_month, FIRST, LAST)
    assert _rows(out) == _rows(_batch(wh))
    assert out.filter(F.col("customers") <= 0).count() == 0
