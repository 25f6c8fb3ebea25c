"""Physical plans of the operators that match intervals, grids and calendars.

These joins are written as equi-joins on expanded months so that they scale
with the data; a cross join, a nested-loop join or a row-at-a-time Python
UDF in their plans would be a regression.
"""

import pytest

from mensis.operators import features, monitor, panel, prices, stats
from tests.conftest import data_dir

UNWANTED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")

QUERIES = [
    features.episode_tags,
    features.holiday_month_flags,
    features.rainfall_anomaly,
    panel.aligned_monthly_panel,
    panel.seasonal_fill,
    prices.quote_gap_months,
    stats.cross_correlation,
    stats.correlation_matrix,
    stats.driver_stability,
    monitor.regime_summary,
    monitor.parallel_premium_alerts,
    monitor.alerts,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_has_no_cross_or_nested_loop_join(spark, query):
    plan = query(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not [u for u in UNWANTED if u in plan]
