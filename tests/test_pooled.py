"""Models over all areas, and backtests of forecasters that a caller brings."""

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from mensis.operators import own_models, pooled
from mensis.operators.features import MODEL_FEATURES, feature_panel
from mensis.operators.models import origin_rows, pooled_folds, ridge_backtest_of
from mensis.operators.ridge import solve_ridge
from mensis.operators.validation import complete_rows
from mensis.sources.tables import cut_lineage
from tests.conftest import data_dir

CELL = ["area_id", "horizon", "fold", "month"]


@pytest.fixture(scope="module")
def panel(spark):
    """The panel with the targets of some areas removed, so that they have no training rows."""
    fp, new_area = feature_panel(spark, data_dir("sf0.01")), F.col("area_id") % 7 == 3
    targets = {f"target_{h}m": F.when(~new_area, F.col(f"target_{h}m")) for h in (3, 6)}
    return cut_lineage(fp.withColumns(targets))


@pytest.fixture(scope="module")
def rows(panel):
    return cut_lineage(complete_rows(panel))


def numpy_ridge(train, test):
    mu, sd, w, b = solve_ridge(train[MODEL_FEATURES].to_numpy(float), train.y.to_numpy(float), 10.0)
    return b + ((test[MODEL_FEATURES].to_numpy(float) - mu) / sd) @ w


def test_shared_forecasts_and_unseen_errors_match_separate_fits(panel, rows):
    got = pooled.pooled_area_forecast_of(panel).toPandas().set_index(["area_id", "horizon"])
    origins, known = origin_rows(panel).toPandas(), rows.toPandas()
    assert len(got) == len(origins) and (got.own_rows == 0).any()
    for horizon, here in origins.groupby("horizon"):
        train = known[known.horizon == horizon]
        found = got.xs(horizon, level="horizon").loc[here.area_id]
        assert np.allclose(found.forecast, numpy_ridge(train, here), atol=1e-6)
        for area, row in found.iterrows():
            own, others = train[train.area_id == area], train[train.area_id != area]
            assert row.own_rows == len(own)
            if len(own):
                assert row.unseen_mae == pytest.approx(np.abs(numpy_ridge(others, own) - own.y).mean(), abs=1e-6)
            else:
                assert np.isnan(row.unseen_mae)


def test_a_feature_that_varies_in_one_area_only_has_no_effect_on_its_unseen_model(spark):
    # Made-up rows: "b" differs in area 1 only, so the other areas' model must not use it.
    data = [(area, 3, float(a), float(a % 3) if area == 1 else 7.0, 2.0 * a + area) for area in (1, 2, 3) for a in range(6)]
    rows = spark.createDataFrame(data, "area_id bigint, horizon int, a double, b double, y double")
    sums = pooled.area_sums(rows, ["horizon"], ["a", "b"])
    fits = {r["area_id"]: r for r in pooled.fit_without_each_area(sums, pooled.added_up(sums, ["horizon"]), ["horizon"]).collect()}
    assert fits[1]["w"][1] == 0 and fits[1]["n_train"] == 12
    assert fits[2]["w"][1] != 0
    alone = pooled.area_sums(rows.where("area_id = 1"), ["horizon"], ["a", "b"])
    assert pooled.fit_without_each_area(alone, pooled.added_up(alone, ["horizon"]), ["horizon"]).count() == 0


def test_given_forecasters_run_under_the_built_in_conditions(rows):
    seen_labels = {"mean": lambda train, test: np.full(len(test), train["y"].mean() if "y" not in test else np.nan)}
    got = own_models.backtest_forecasters(
        rows,
        per_area={"ridge": own_models.ridge_forecaster, "analogue": own_models.analogue_forecaster, **seen_labels},
        pooled={
            "pooled_ridge": own_models.pooled_ridge_forecaster,
            "line": own_models.estimator_forecaster(lambda: LinearRegression(labelCol="y", regParam=0.1)),
        },
    ).toPandas()
    assert got.prediction.notna().all()
    by_model = {name: part.sort_values(CELL).reset_index(drop=True) for name, part in got.groupby("model")}
    want = ridge_backtest_of(rows).toPandas().sort_values(CELL)
    assert np.allclose(by_model["ridge"].prediction, want.prediction, atol=1e-8)
    assert (by_model["mean"].month.to_numpy() == want.month.to_numpy()).all()
    folds = pooled_folds(rows).toPandas()
    assert len(by_model["line"]) == len(by_model["pooled_ridge"]) == (folds.role == "test").sum()
    for (horizon, fold), part in folds.groupby(["horizon", "fold"]):
        test = part[part.role == "test"].sort_values(CELL)
        found = by_model["pooled_ridge"].query("horizon == @horizon and fold == @fold")
        assert np.allclose(found.prediction, numpy_ridge(part[part.role == "train"], test), atol=1e-6)


def test_analogue_takes_the_later_of_equal_months():
    import pandas as pd

    months = pd.date_range("2020-01-01", periods=8, freq="MS")
    train = pd.DataFrame({f: 1.0 for f in MODEL_FEATURES}, index=range(8)).assign(month=months.date, y=np.arange(8.0))
    assert own_models.analogue_forecaster(train, train.iloc[:1].drop(columns="y"))[0] == np.arange(3, 8).mean()
    train[MODEL_FEATURES[0]] = [0, 0, 0, 0, 0, 9, 9, 9]
    assert own_models.analogue_forecaster(train, train.iloc[:1].drop(columns="y"))[0] == np.arange(5).mean()


def test_wrong_forecasters_are_reported(rows):
    with pytest.raises(ValueError, match="given twice"):
        own_models.backtest_forecasters(rows, {"a": own_models.ridge_forecaster}, {"a": own_models.pooled_ridge_forecaster})
    short = own_models.backtest_forecasters(rows.where(F.col("horizon") == 3), {"short": lambda train, test: [1.0]})
    with pytest.raises(Exception, match="returned shape"):
        short.collect()
