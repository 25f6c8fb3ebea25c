"""Forecasters against brute-force NumPy formulas and the laws their outputs must obey."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from mensis.operators.boosting import fit_predict_proba
from mensis.operators.features import MODEL_FEATURES, feature_panel
from mensis.operators.models import (
    forest_estimator,
    ridge_backtest_of,
    top_features_of,
    tree_backtest_of,
)
from mensis.operators.monitor import permutation_importance_of
from mensis.operators.ridge import fit_ridge, score_ridge, solve_ridge
from mensis.operators.validation import complete_rows
from tests.conftest import data_dir


def brute_ridge(x, y, alpha):
    """Ridge by augmented least squares on standardised columns, intercept unpenalised."""
    sd = x.std(axis=0)
    sd[sd == 0] = 1.0
    z = (x - x.mean(axis=0)) / sd
    n, p = z.shape
    a = np.vstack([np.hstack([np.ones((n, 1)), z]), np.hstack([np.zeros((p, 1)), np.sqrt(alpha) * np.eye(p)])])
    b = np.concatenate([y, np.zeros(p)])
    coef = np.linalg.lstsq(a, b, rcond=None)[0]
    return coef[0], coef[1:], z


def test_solve_ridge_matches_brute_force():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(40, 6)) * [1, 10, 100, 0.1, 1, 1]
    x[:, 4] = 3.0
    y = x @ [1, 0.2, 0.01, 5, 0, 2] + rng.normal(size=40)
    mu, sd, w, b = solve_ridge(x, y, 10.0)
    b0, w0, z = brute_ridge(x, y, 10.0)
    assert b == pytest.approx(b0, rel=1e-10) and np.allclose(w, w0, rtol=1e-9, atol=1e-12)
    assert w[4] == 0.0


def test_spark_ridge_equals_numpy_per_group(spark):
    rng = np.random.default_rng(2)
    rows = []
    for g in (1, 2):
        x = rng.normal(size=(30, 3))
        y = x @ [g, -1.0, 0.5] + rng.normal(size=30)
        rows += [(g, float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)]
    df = spark.createDataFrame(rows, "g long, f1 double, f2 double, f3 double, y double")
    coefs = fit_ridge(df, ["g"], ["f1", "f2", "f3"], "y", 10.0)
    got = score_ridge(df, coefs, ["g"], ["f1", "f2", "f3"]).toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "f1", "f2", "f3", "y"])
    for g, part in pdf.groupby("g"):
        b, w, z = brute_ridge(part[["f1", "f2", "f3"]].to_numpy(), part["y"].to_numpy(), 10.0)
        want = np.sort(b + z @ w)
        assert np.allclose(np.sort(got[got.g == g].prediction.to_numpy()), want, rtol=1e-9)


def test_ridge_falls_back_to_mean_with_few_rows(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0), (1, 2.0, 4.0), (1, 3.0, 9.0)], "g long, f double, y double")
    coefs = fit_ridge(df, ["g"], ["f"], "y", 1.0, min_rows=5)
    got = score_ridge(df, coefs, ["g"], ["f"]).select("prediction").collect()
    assert all(r[0] == pytest.approx(5.0) for r in got)


def test_booster_learns_planted_rule():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(150, 5))
    y = (x[:, 2] > 0.3).astype(float)
    xt = rng.normal(size=(60, 5))
    p = fit_predict_proba(x, y, xt)
    assert ((p >= 0) & (p <= 1)).all()
    assert np.mean((p > 0.5) == (xt[:, 2] > 0.3)) > 0.9


@pytest.fixture(scope="module")
def small_rows(spark):
    return complete_rows(feature_panel(spark, data_dir("sf0.01"))).cache()


def test_ridge_backtest_matches_numpy(spark, small_rows):
    preds = ridge_backtest_of(small_rows).toPandas()
    rows = small_rows.toPandas()
    assert len(preds) > 0
    for (area, h, fold), part in list(preds.groupby(["area_id", "horizon", "fold"]))[:6]:
        series = rows[(rows.area_id == area) & (rows.horizon == h)].sort_values("month")
        n = len(series)
        s = n - (5 - fold) * 12
        train, test = series.iloc[:s], series.iloc[s : s + 12]
        mu, sd, w, b = solve_ridge(train[MODEL_FEATURES].to_numpy(float), train.y.to_numpy(float), 10.0)
        want = b + ((test[MODEL_FEATURES].to_numpy(float) - mu) / sd) @ w
        got = part.sort_values("month").prediction.to_numpy()
        assert np.allclose(got, want, rtol=1e-8, atol=1e-8)


def test_forest_backtest_laws(spark, small_rows):
    preds = tree_backtest_of(small_rows, lambda: forest_estimator(10)).toPandas()
    rows = small_rows.toPandas()
    assert not preds.duplicated(["area_id", "horizon", "fold", "month"]).any()
    for (h, fold), part in preds.groupby(["horizon", "fold"]):
        first_test = part.month.min()
        train = rows[(rows.horizon == h) & (rows.month < first_test)]
        assert part.prediction.between(train.y.min() - 1e-9, train.y.max() + 1e-9).all()
    shifted = preds.apply(lambda r: (pd.Timestamp(r.month) + pd.DateOffset(months=int(r.horizon))).date(), axis=1)
    assert (preds.target_month == shifted).all()


def test_permutation_importance_laws(spark, small_rows):
    rows = small_rows.where(F.col("horizon") == 3)
    coefs = fit_ridge(rows, ["area_id"], MODEL_FEATURES, "y", 10.0)
    imp = permutation_importance_of(rows, coefs).toPandas()
    assert len(imp) == 27 * rows.select("area_id").distinct().count()
    w = {r.area_id: r.w for r in coefs.collect()}
    for r in imp.itertuples():
        if w[r.area_id][MODEL_FEATURES.index(r.feature)] == 0.0:
            assert r.importance == 0.0
    window = rows.toPandas().sort_values("month").groupby("area_id").tail(36)
    constant = window.groupby("area_id")[MODEL_FEATURES].nunique() == 1
    for r in imp.itertuples():
        if constant.loc[r.area_id, r.feature]:
            assert r.importance == 0.0


def test_top_features_relative(spark):
    imp = spark.createDataFrame([("m", f"f{i:02d}", float(i)) for i in range(20)], "model string, feature string, importance double")
    top = top_features_of(imp).orderBy("rank").toPandas()
    assert len(top) == 14 and top.relative.iloc[0] == 100.0 and top.relative.is_monotonic_decreasing


def test_boosting_starts_no_more_tasks_than_its_rows_need(spark):
    from mensis.operators.models import BOOSTING_TASK_ROWS, fit_boosting

    class Counting:
        def fit(self, train):
            return train.count(), train.rdd.getNumPartitions()

    assert fit_boosting(Counting(), spark.range(100, numPartitions=8)) == (100, 1)
    rows = 2 * BOOSTING_TASK_ROWS + 1
    assert fit_boosting(Counting(), spark.range(rows, numPartitions=1)) == (rows, 3)
