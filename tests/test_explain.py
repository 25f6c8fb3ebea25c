"""Drivers and ranges of forecasts against their sums and separate calculations."""

import datetime

import numpy as np
import pytest

from mensis.operators import explain
from mensis.operators.features import MODEL_FEATURES, feature_panel
from mensis.operators.models import latest_forecast_of
from mensis.operators.ridge import solve_ridge
from mensis.operators.validation import complete_rows
from mensis.sources.tables import cut_lineage
from tests.conftest import data_dir


def test_driver_groups_hold_every_feature_once():
    assert sorted(f for group in explain.DRIVER_GROUPS.values() for f in group) == sorted(MODEL_FEATURES)


def test_points_add_up_to_the_forecast_and_follow_the_model(spark):
    fp = cut_lineage(feature_panel(spark, data_dir("sf0.01")).where("area_id % 3 = 0"))
    rows = cut_lineage(complete_rows(fp))
    got = explain.forecast_drivers_of(fp, rows).toPandas()
    latest = latest_forecast_of(fp, rows).toPandas().set_index(["area_id", "horizon"])
    panel, train = fp.toPandas().set_index(["area_id", "month"]), rows.toPandas()
    assert len(got) == 6 * len(latest) > 0
    for key, part in got.groupby(["area_id", "horizon"]):
        want = latest.loc[key]
        assert part.forecast.tolist() == pytest.approx([want.forecast] * 6)
        assert part.base.iloc[0] + part.points.sum() == pytest.approx(want.forecast)
        own = train[(train.area_id == key[0]) & (train.horizon == key[1])]
        assert part.base.iloc[0] == pytest.approx(own.y.mean())
        mu, sd, w, _ = solve_ridge(own[MODEL_FEATURES].to_numpy(float), own.y.to_numpy(float), 10.0)
        months = want.origin.year * 12 + want.origin.month - 1 - 3
        before = panel.loc[(key[0], datetime.date(months // 12, months % 12 + 1, 1))]
        move = w * (panel.loc[(key[0], want.origin)][MODEL_FEATURES].astype(float) - before[MODEL_FEATURES].astype(float)) / sd
        for row in part.itertuples():
            # A missing feature three months earlier leaves the change unknown.
            want_move = move[explain.DRIVER_GROUPS[row.driver]].sum(skipna=False)
            assert row.change_3m == pytest.approx(want_move, abs=1e-7, nan_ok=True)


def test_ranges_and_their_coverage_match_numpy(spark):
    # Made-up forecasts and errors of one area with a long series, one with a short series and one without any.
    rng = np.random.default_rng(4)
    month = lambda i: datetime.date(2015 + i // 12, i % 12 + 1, 1)
    errors = {1: rng.normal(0, 3, 40), 2: rng.normal(0, 3, 7)}
    data = [(a, 3, month(i), month(i + 3), 20.0 + float(e), 20.0) for a, es in errors.items() for i, e in enumerate(es)]
    backtest = spark.createDataFrame(data, "area_id bigint, horizon int, month date, target_month date, actual double, prediction double")
    latest = spark.createDataFrame([(a, 3, month(60), 23.0) for a in (1, 2, 3)], "area_id bigint, horizon int, target_month date, forecast double")
    got = {r["area_id"]: r for r in explain.forecast_ranges_of(latest, backtest).collect()}
    for area, es in errors.items():
        assert got[area]["n_errors"] == len(es)
        assert [got[area]["low"], got[area]["high"]] == pytest.approx((23 + np.percentile(es, [10, 90])).tolist())
        assert got[area]["chance_high"] == pytest.approx((23 + es > 25).mean())
    held = []
    for i, e in enumerate(errors[1]):
        known = errors[1][: max(i - 2, 0)]
        if len(known) >= 12:
            low, high = np.percentile(known, [10, 90])
            held.append(low <= e <= high)
    assert got[1]["coverage"] == pytest.approx(np.mean(held)) and got[2]["coverage"] is None
    assert got[3]["n_errors"] == 0 and got[3]["low"] is None and got[3]["chance_high"] is None and got[3]["coverage"] is None
