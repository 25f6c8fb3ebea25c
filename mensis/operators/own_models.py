"""Backtests of forecasters that the caller brings, beside the built-in ones.

A forecaster per area is a function of two pandas frames, the training and
the test rows of one area, horizon and fold, that returns one prediction per
test row. A pooled forecaster is a function of two Spark frames with the rows
of all areas in one fold, that returns the test rows with a ``prediction``.
Rows have ``area_id``, ``horizon``, ``fold``, ``month`` and the features; only
training rows have the label ``y``, so no forecaster can see what it is scored on.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mensis.operators.features import MODEL_FEATURES
from mensis.operators.models import (
    MAX_CONCURRENT_FITS,
    RIDGE_ALPHA,
    assemble,
    model_rows,
    pooled_folds,
    run_parallel,
    with_target_month,
)
from mensis.operators.panel import KEY
from mensis.operators.pooled import fit_pooled_ridge
from mensis.operators.ridge import FLAT, score_ridge, solve_ridge
from mensis.operators.validation import fold_rows, forecast_metrics
from mensis.sources.tables import cut_lineage

AreaForecaster = Callable[[pd.DataFrame, pd.DataFrame], np.ndarray]
PooledForecaster = Callable[[DataFrame, DataFrame], DataFrame]
FOLD = [KEY, "horizon", "fold"]
PREDICTIONS = f"model string, {KEY} bigint, horizon int, fold int, month date, actual double, prediction double"
NEIGHBOURS = 5


def area_predictions(rows: DataFrame, forecasters: dict[str, AreaForecaster], features: list[str]) -> DataFrame:
    """Walk-forward predictions of all forecasters per area, in one pass over the folds."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month")
        test = pdf[pdf["role"] == "test"].reset_index(drop=True)
        train = pdf[pdf["role"] == "train"].drop(columns="role").reset_index(drop=True)
        parts = []
        for name, forecast in forecasters.items():
            # Copies, so that one forecaster cannot change what the next one sees.
            found = np.asarray(forecast(train.copy(), test.drop(columns=["role", "y"])), dtype=float)
            if found.shape != (len(test),):
                raise ValueError(f"forecaster {name} returned shape {found.shape} for {len(test)} test rows")
            parts.append(test[[*FOLD, "month"]].assign(model=name, actual=test["y"], prediction=found))
        return pd.concat(parts)[["model", *FOLD, "month", "actual", "prediction"]]

    folds = fold_rows(rows).select(*FOLD, "month", "role", "y", *features)
    return folds.groupBy(*FOLD).applyInPandas(run, PREDICTIONS)


def pooled_predictions(rows: DataFrame, forecasters: dict[str, PooledForecaster], features: list[str]) -> list[DataFrame]:
    """Walk-forward predictions of each pooled forecaster, fitted anew for every horizon and fold.

    Folds are cut on months, so a month has one role for all areas. Their
    number is fixed, whatever the number of areas.
    """
    folds = cut_lineage(pooled_folds(rows).select(*FOLD, "month", "role", "y", *features))
    keys = folds.select("horizon", "fold").distinct().collect()

    def task(name: str, forecast: PooledForecaster, horizon: int, fold: int):
        def run() -> DataFrame:
            part = folds.where((F.col("horizon") == horizon) & (F.col("fold") == fold))
            test = part.where("role = 'test'").drop("role")
            found = forecast(part.where("role = 'train'").drop("role"), test.drop("y"))
            actual = test.select(*FOLD, "month", F.col("y").alias("actual"))
            # A test row without a prediction shows up as a null, not as a shorter backtest.
            return actual.join(found.select(*FOLD, "month", "prediction"), [*FOLD, "month"], "left").select(
                F.lit(name).alias("model"), *FOLD, "month", "actual", F.col("prediction").cast("double")
            )

        return run

    tasks = [task(name, f, k["horizon"], k["fold"]) for name, f in forecasters.items() for k in keys]
    return run_parallel(tasks, MAX_CONCURRENT_FITS)


def backtest_forecasters(
    rows: DataFrame,
    per_area: dict[str, AreaForecaster] | None = None,
    pooled: dict[str, PooledForecaster] | None = None,
    features: list[str] = MODEL_FEATURES,
) -> DataFrame:
    """Predictions of every forecaster given, refitted in each fold on its training rows.

    ``rows`` are complete rows with their place in the series. Returns model,
    area, horizon, fold, month, target_month, actual and prediction.
    """
    twice = set(per_area or {}) & set(pooled or {})
    if twice:
        raise ValueError(f"names given twice: {sorted(twice)}")
    parts = [area_predictions(rows, per_area, features)] if per_area else []
    parts += pooled_predictions(rows, pooled, features) if pooled else []
    out = rows.sparkSession.createDataFrame([], PREDICTIONS)
    for part in parts:
        out = out.unionByName(part)
    return with_target_month(out)


# ---------------------------------------------------------------- forecasters


def estimator_forecaster(make_estimator: Callable[[], Estimator], features: list[str] = MODEL_FEATURES) -> PooledForecaster:
    """A pooled forecaster from an MLlib regressor or pipeline that reads ``features`` and predicts ``y``.

    ``make_estimator`` returns a new estimator for every fold, with its label column set to ``y``.
    """

    def forecast(train: DataFrame, test: DataFrame) -> DataFrame:
        return make_estimator().fit(assemble(train, features)).transform(assemble(test, features))

    return forecast


def ridge_forecaster(train: pd.DataFrame, test: pd.DataFrame) -> np.ndarray:
    """The model of ``ridge_backtest``."""
    mu, sd, w, b = solve_ridge(train[MODEL_FEATURES].to_numpy(float), train["y"].to_numpy(float), RIDGE_ALPHA)
    return b + ((test[MODEL_FEATURES].to_numpy(float) - mu) / sd) @ w


def pooled_ridge_forecaster(train: DataFrame, test: DataFrame) -> DataFrame:
    """The same ridge, fitted on the rows of all areas together."""
    return score_ridge(test, fit_pooled_ridge(train, ["horizon"]), ["horizon"], MODEL_FEATURES)


def analogue_forecaster(train: pd.DataFrame, test: pd.DataFrame) -> np.ndarray:
    """Mean outcome of the most similar past months; of equally similar ones the later count."""
    x = train[MODEL_FEATURES].to_numpy(float)
    varies = np.ptp(x, axis=0) >= FLAT
    scale = x[:, varies].std(axis=0)
    past = (x[:, varies] - x[:, varies].mean(axis=0)) / scale
    now = (test[MODEL_FEATURES].to_numpy(float)[:, varies] - x[:, varies].mean(axis=0)) / scale
    age = -pd.to_datetime(train["month"]).to_numpy().astype("int64")
    y = train["y"].to_numpy(float)
    return np.array([y[np.lexsort((age, ((past - row) ** 2).sum(axis=1)))[:NEIGHBOURS]].mean() for row in now])


def own_model_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors per area of a ridge per area, a ridge over all areas and a forecast by similar months."""
    predictions = backtest_forecasters(
        model_rows(spark, tables_dir),
        per_area={"ridge": ridge_forecaster, "analogue": analogue_forecaster},
        pooled={"pooled_ridge": pooled_ridge_forecaster},
    )
    return forecast_metrics(predictions, ["model", "horizon", KEY])
