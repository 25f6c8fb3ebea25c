"""Forecasts, comparisons and monitoring records against separate calculations on the same rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from mensis.functions.columns import probability_band
from mensis.operators import models, monitor, outlook, prices
from mensis.operators.boosting import fit_predict_proba
from mensis.operators.features import MODEL_FEATURES, feature_panel
from mensis.operators.ridge import solve_ridge
from mensis.operators.validation import complete_rows
from mensis.sources.monthly import food_cpi_monthly
from mensis.sources.tables import cut_lineage, table
from tests.conftest import data_dir

KEYS = ["area_id", "horizon"]


@pytest.fixture(scope="module")
def panel(spark):
    return cut_lineage(feature_panel(spark, data_dir("sf0.01")))


@pytest.fixture(scope="module")
def rows(panel):
    return cut_lineage(complete_rows(panel))


def numpy_ridge(train, test, features, alpha):
    mu, sd, w, b = solve_ridge(train[features].to_numpy(float), train.y.to_numpy(float), alpha)
    return b + ((test[features].to_numpy(float) - mu) / sd) @ w


def test_ar_forecast_matches_numpy(rows):
    got = models.ar_forecast_of(rows).toPandas()
    lags = [f"lag{k}" for k in range(1, 7)]
    checked = 0
    for key, series in rows.toPandas().sort_values("month").groupby(KEYS):
        cut = int(len(series) * 0.7)
        parts = []
        for part in (series.iloc[:cut], series.iloc[cut:]):
            parts.append(part[["month", "y"]].assign(**{f"lag{k}": part.y.shift(k) for k in range(1, 7)}).iloc[6:])
        found = got[(got.area_id == key[0]) & (got.horizon == key[1])].sort_values("month")
        if len(parts[0]) == 0:
            assert found.empty
            continue
        want = numpy_ridge(*parts, lags, 1.0) if len(parts[0]) >= 5 else np.full(len(parts[1]), parts[0].y.mean())
        assert np.allclose(found.prediction, want, atol=1e-7)
        checked += len(found)
    assert checked == len(got) > 50


def test_latest_forecast_matches_numpy(panel, rows):
    got = models.latest_forecast_of(panel, rows).toPandas().set_index(KEYS)
    whole = panel.toPandas().dropna(subset=MODEL_FEATURES).sort_values("month")
    for key, series in rows.toPandas().groupby(KEYS):
        origin = whole[whole.area_id == key[0]].iloc[-1:]
        forecast = got.loc[key]
        assert forecast.origin == origin.month.iloc[0]
        assert forecast.forecast == pytest.approx(numpy_ridge(series, origin, MODEL_FEATURES, 10.0)[0], abs=1e-7)
        assert forecast.risk_class == ("Low" if forecast.forecast < 15 else "Elevated" if forecast.forecast <= 25 else "High")
    assert len(got) == rows.select(*KEYS).distinct().count()


def test_leaderboard_best_model_and_its_file(spark, tmp_path):
    data = {"ar": [(3, 10.0, 12.0), (3, 0.0, 1.0)], "ridge": [(3, 10.0, 11.0), (3, 4.0, 2.0)], "forest": [(3, 5.0, 6.4999)], "boosting": [(6, 8.0, 6.0)]}
    predictions = {m: spark.createDataFrame(r, "horizon int, actual double, prediction double") for m, r in data.items()}
    board = models.leaderboard(predictions, dict.fromkeys(data, "walk_forward"))
    found = {(r["model"], r["horizon"]): r for r in board.collect()}
    for model, part in data.items():
        _, actual, guess = map(np.array, zip(*part))
        row = found[model, part[0][0]]
        share = np.abs(guess - actual) / np.where(actual == 0, 1, np.abs(actual))
        assert (row["n"], row["mae"], row["mape"]) == (len(part), round(np.abs(guess - actual).mean(), 3), round(100 * share.mean(), 2))
        assert row["rmse"] == round(np.sqrt(((guess - actual) ** 2).mean()), 3)
    # All three errors round to 1.5, so the order of models decides.
    assert [found[m, 3]["rank"] for m in ("ar", "ridge", "forest")] == [1, 2, 3]
    assert {(r["horizon"], r["model"], r["mae"]) for r in models.best_model_of(board).collect()} == {(3, "ar", 1.5), (6, "boosting", 2.0)}
    models.write_leaderboard(board, str(tmp_path / "board.csv"))
    stored = spark.read.option("header", True).schema(board.schema).csv(str(tmp_path / "board.csv"))
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, board.collect()))


def test_boosting_predicts_every_test_row_once_from_its_training_range(rows):
    some = rows.where("horizon = 3")
    got = models.tree_backtest_of(some, lambda: models.boosting_estimator(2), 5).toPandas()
    folds = models.pooled_folds(some).toPandas()
    tests = folds[folds.role == "test"]
    keys = ["fold", "area_id", "month"]
    merged = tests.merge(got, on=keys)
    assert len(merged) == len(tests) == len(got) and np.allclose(merged.y, merged.actual)
    for fold, part in got.groupby("fold"):
        train = folds[(folds.fold == fold) & (folds.role == "train")].y
        assert part.prediction.between(train.min() - 2, train.max() + 2).all() and part.prediction.nunique() > 1


def test_importances_sum_to_one_for_each_model(rows):
    found = models.impurity_importance_of(rows, trees=2).toPandas()
    assert set(found.groupby("model").feature.nunique()) == {27} and (found.importance >= 0).all()
    assert np.allclose(found.groupby("model").importance.sum(), 1)


def test_risk_probabilities_cover_the_folds_with_enough_surges(rows, monkeypatch):
    monkeypatch.setitem(models.CLASSIFIER, "maxIter", 5)
    got = models.risk_probability_of(rows, threshold=12.0).toPandas()
    data, expected = rows.where("horizon = 3").toPandas().sort_values("month"), {}
    for area, series in data.groupby("area_id"):
        for fold in range(5) if len(series) > 60 else ():
            cut = len(series) - (5 - fold) * 12
            if (series.y.iloc[:cut].round(9) > 12).sum() >= 3:
                for row in series.iloc[cut:cut + 12].itertuples():
                    expected[area, fold, row.month] = int(round(row.y, 9) > 12)
    assert {(r.area_id, r.fold, r.month): r.actual for r in got.itertuples()} == expected and expected
    assert got.probability.between(0, 1).all()
    assert ((got.band == "High") == (got.probability >= 0.6)).all() and ((got.band == "Low") == (got.probability < 0.3)).all()


def test_probability_bands_at_their_edges(spark):
    values = [(0.0,), (0.2999,), (0.3,), (0.5999,), (0.6,), (1.0,), (None,)]
    bands = spark.createDataFrame(values, "p double").select(probability_band("p")).collect()
    assert [b[0] for b in bands] == ["Low", "Low", "Moderate", "Moderate", "High", "High", None]


def test_both_classifiers_agree_on_the_same_rows(spark):
    """They weigh the first tree differently, so probabilities may differ by 0.1 on average, and few cross 0.40."""
    random = np.random.default_rng(4)
    x = random.normal(size=(600, 4))
    y = (x[:, 0] + 0.5 * x[:, 1] + 0.3 * random.normal(size=600) > 0.8).astype(float)
    own = fit_predict_proba(x[:400], y[:400], x[400:], rounds=60, depth=3, rate=0.05)
    frame = pd.DataFrame(x, columns=list("abcd")).assign(label=y, i=range(600))
    data = models.assemble(spark.createDataFrame(frame), list("abcd"))
    scored = outlook.surge_probability(data.where("i < 400"), data.where("i >= 400"), 60).orderBy("i").toPandas()
    assert np.abs(scored.probability - own).mean() < 0.1
    assert ((scored.probability > 0.4) == (own > 0.4)).mean() > 0.95


def test_status_records_match_the_series(spark, panel, rows):
    cpi = food_cpi_monthly(table(spark, data_dir("sf0.01"), "cpi_releases"))
    forecasts = models.latest_forecast_of(panel, rows)
    ahead = forecasts.toPandas().set_index(KEYS).forecast
    series = cpi.toPandas().dropna(subset=["food_cpi_yoy"]).sort_values("month")
    found = monitor.status_snapshot_of(cpi, forecasts).collect()
    assert len(found) == series.area_id.nunique()
    for row in found:
        own = series[series.area_id == row["area_id"]]
        assert (row["latest_month"], row["latest_value"]) == (own.month.iloc[-1], own.food_cpi_yoy.iloc[-1])
        assert [(h["month"], h["value"]) for h in row["history"]] == list(zip(own.month, own.food_cpi_yoy))[-24:]
        for horizon in (3, 6):
            assert row[f"forecast_{horizon}m"] == pytest.approx(ahead.get((row["area_id"], horizon)), abs=1e-9)


def test_scenarios_move_forecasts_by_weight_times_change(spark, panel):
    _, coefs = monitor.horizon3_model(panel)
    shocks = spark.createDataFrame([("baseline", None, None), ("rate", "fx_official", 1.1)], "scenario string, measure string, multiplier double")
    found = {(r["area_id"], r["scenario"]): r for r in monitor.scenario_forecast_of(panel, coefs, monitor.scenario_definitions(shocks)).collect()}
    fits = {r["area_id"]: r for r in coefs.collect()}
    whole = panel.toPandas().sort_values("month")
    for (area, scenario), row in found.items():
        if scenario == "baseline":
            assert row["delta"] == 0
            continue
        series = whole[whole.area_id == area].reset_index(drop=True)
        at = series.dropna(subset=MODEL_FEATURES).index[-1]
        rate = series.fx_official
        new = {"fx_official": 1.1 * rate[at]} | {f"fx_chg_{k}m": 100 * (1.1 * rate[at] / rate[at - k] - 1) for k in (3, 6)}
        new["fx_depreciation_flag"] = float(round(new["fx_chg_3m"], 9) > 10)
        fit = fits[area]
        moved = sum(fit["w"][i] / fit["sd"][i] * (new[f] - series[f][at]) for i, f in enumerate(MODEL_FEATURES) if f in new)
        assert row["delta"] == pytest.approx(moved, abs=1e-6)


def test_approximate_quantiles_lie_near_the_exact_ones(spark):
    values = [(1, "m", "maize", float(i)) for i in range(2001)] + [(1, "m", "maize", None)]
    quotes = spark.createDataFrame(values, "area_id long, market string, commodity string, price double").withColumn(
        "obs_date", F.lit("2020-01-05").cast("date")
    )
    row = prices.approx_price_quantiles_of(quotes).first()
    assert row["n_priced"] == 2001 and abs(row["p50"] - 1000) <= 10 and abs(row["p90"] - 1800) <= 10
