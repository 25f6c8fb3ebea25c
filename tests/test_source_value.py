import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from mensis.operators import source_value
from mensis.operators.features import MODEL_FEATURES, feature_panel
from mensis.operators.models import ridge_backtest_of
from mensis.operators.validation import complete_rows, forecast_metrics
from tests.conftest import data_dir


def test_cases_equal_separate_backtests(spark):
    fp = feature_panel(spark, data_dir("sf0.01")).where("area_id % 3 = 0").cache()
    short = [f for f in MODEL_FEATURES if f not in source_value.SOURCE_FEATURES["fuel"]]
    got = source_value.backtest_cases(fp, {"all": MODEL_FEATURES, "short": short}).toPandas()
    keys = ["area_id", "horizon", "fold", "month"]
    want = ridge_backtest_of(complete_rows(fp)).toPandas().sort_values(keys)
    whole = got[got.case == "all"].sort_values(keys)
    assert len(whole) == len(want) and np.allclose(whole.prediction, want.prediction, atol=1e-8)
    # Fuel prices are what most areas lack, so models without them find more rows.
    assert (got.case == "short").sum() > len(whole)


def test_a_missing_source_ends_only_the_cases_that_use_it(spark, tmp_path):
    for name in ("areas", "price_quotes", "rain_gauges", "cpi_releases", "sheet_rows", "holiday_months"):
        shutil.copyfile(os.path.join(data_dir("sf0.01"), f"{name}.parquet"), tmp_path / f"{name}.parquet")
    rows = {(r["case"], r["horizon"]): r for r in source_value.source_value_backtest(spark, str(tmp_path)).collect()}
    assert len(rows) == 14
    assert rows["no_fx", 3]["n"] > 0 and rows["no_fx", 3]["mae"] > 0
    assert rows["all", 3]["n"] == 0 and rows["all", 3]["mae"] is None
    assert rows["with_parallel", 6]["n_features"] == 29 and rows["with_fertilizer", 6]["n_features"] == 30


def test_metrics_are_pooled_over_areas(spark):
    fp = feature_panel(spark, data_dir("sf0.01"))
    cases = {"all": MODEL_FEATURES}
    row = source_value.source_value_of(fp, cases, (3,)).first()
    pooled = forecast_metrics(ridge_backtest_of(complete_rows(fp, (3,))), ["horizon"]).first()
    assert row["n"] == pooled["n"] and row["rmse"] == pytest.approx(pooled["rmse"])


def test_a_series_travels_once_for_all_its_folds(spark):
    fp = feature_panel(spark, data_dir("sf0.001")).localCheckpoint()
    plan = source_value.backtest_cases(fp, {"all": MODEL_FEATURES})._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
