"""Surge probabilities on small invented panels, with few boosting rounds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mensis.operators.features import MODEL_FEATURES
from mensis.operators.outlook import latest_risk_probability_of, reserve_release_alerts_of
from mensis.operators.validation import complete_rows

MONTHS = 90


@pytest.fixture(scope="module")
def surges(spark):
    """Two areas whose inflation jumps to 30 three months after the exchange rate does."""
    rows = [
        (area, dt.date(2012 + i // 12, i % 12 + 1, 1), float(i % 9 < 3), 30.0 if (i - 3) % 9 < 3 else 10.0)
        for area in (1, 2) for i in range(MONTHS)
    ]
    frame = spark.createDataFrame(rows, "area_id long, month date, fx_chg_3m double, food_cpi_yoy double")
    later = {f"target_{h}m": F.expr(f"lead(food_cpi_yoy, {h}) over (partition by area_id order by month)") for h in (3, 6)}
    flat = {f: F.lit(1.0) for f in MODEL_FEATURES if f != "fx_chg_3m"}
    return frame.withColumns(later).withColumns(flat).checkpoint()


def test_release_alerts_follow_the_planted_signal(surges):
    rows = complete_rows(surges, (3,))
    alerts = reserve_release_alerts_of(rows, rounds=3).collect()
    months = sorted({r["month"] for r in rows.select("month").collect()})[-60:]
    signal = {(r["area_id"], r["month"]) for r in rows.where("fx_chg_3m = 1").collect() if r["month"] in months}
    assert {(r["area_id"], r["month"]) for r in alerts} == signal
    assert all(r["came_true"] and not r["confirmed"] and r["probability"] > 0.4 for r in alerts)


def test_folds_without_surges_score_nothing(surges):
    calm = complete_rows(surges.withColumn("target_3m", F.lit(25.0)), (3,))
    assert reserve_release_alerts_of(calm, rounds=3).count() == 0


def test_latest_probability_is_equal_for_equal_areas_and_null_without_surges(surges):
    rows = latest_risk_probability_of(surges.withColumn("target_6m", F.lit(20.0)), rounds=3).collect()
    by_horizon = {h: [r for r in rows if r["horizon"] == h] for h in (3, 6)}
    assert [len(part) for part in by_horizon.values()] == [2, 2]
    first, second = by_horizon[3]
    assert first["probability"] == second["probability"] and 0 <= first["probability"] <= 1
    assert all(r["probability"] is None and r["band"] is None for r in by_horizon[6])
