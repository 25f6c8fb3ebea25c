"""Per-series ridge regression: fit once per group, score anywhere with Spark expressions.

Fitting runs as a grouped pandas function on one group's training rows, a
series' worth of months, and returns one coefficient row per group in raw
feature units (training mean, population deviation, weights, intercept).
Scoring is then a join and a JVM-side array fold, so forecasts, scenarios
and permutation tests reuse one fit without refitting.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fewer training rows than this fall back to predicting the mean label.
MIN_TRAIN_ROWS = 5
# A feature whose training values lie closer together than this has no effect.
FLAT = 1e-9


def solve_ridge(x: np.ndarray, y: np.ndarray, alpha: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Standardise with the rows' mean and population deviation, then ridge; flat features get weight 0.

    Minimises sum((y - b - w.z)^2) + alpha * sum(w^2) with an unpenalised
    intercept; returns (mean, scale, w, b).
    """
    flat = np.ptp(x, axis=0) < FLAT
    mu = x.mean(axis=0)
    sd = np.where(flat, 1.0, x.std(axis=0))
    z = np.where(flat, 0.0, (x - mu) / sd)
    zc = z - z.mean(axis=0)
    yc = y - y.mean()
    gram = zc.T @ zc + alpha * np.eye(x.shape[1])
    w = np.linalg.solve(gram, zc.T @ yc)
    b = float(y.mean() - z.mean(axis=0) @ w)
    return mu, sd, w, b


def coefficient_schema(group: list[str], types: dict[str, str]) -> str:
    cols = [f"{g} {types[g]}" for g in group]
    return ", ".join(cols + ["n_train long", "intercept double", "mu array<double>", "sd array<double>", "w array<double>"])


def fit_ridge(
    train: DataFrame,
    group: list[str],
    features: list[str],
    label: str = "y",
    alpha: float = 10.0,
    min_rows: int = 0,
) -> DataFrame:
    """One coefficient row per group, fitted on every row given.

    With fewer than ``min_rows`` rows the model predicts the mean label
    (weights zero).
    """
    rows = train.select(*group, F.col(label).alias("y"), features_array(features).alias("x"))
    return fit_ridge_arrays(rows, group, alpha, min_rows)


def fit_ridge_arrays(train: DataFrame, group: list[str], alpha: float = 10.0, min_rows: int = 0) -> DataFrame:
    """``fit_ridge`` on an array column ``x`` and label ``y``; groups may have arrays of different lengths."""

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(pdf["x"].to_numpy()).astype(float)
        y = pdf["y"].to_numpy(dtype=float)
        if len(y) < max(min_rows, 1):
            p = x.shape[1]
            mu, sd, w, b = np.zeros(p), np.ones(p), np.zeros(p), float(y.mean())
        else:
            mu, sd, w, b = solve_ridge(x, y, alpha)
        row = {g: pdf[g].iloc[0] for g in group}
        row.update(n_train=len(y), intercept=b, mu=[mu.tolist()], sd=[sd.tolist()], w=[w.tolist()])
        return pd.DataFrame({k: v if isinstance(v, list) else [v] for k, v in row.items()})

    types = {f.name: f.dataType.simpleString() for f in train.schema.fields}
    return train.select(*group, "y", "x").groupBy(*group).applyInPandas(fit, coefficient_schema(group, types))


def backtest_ridge_arrays(rows: DataFrame, series: list[str], alpha: float, n_splits: int, test_size: int) -> DataFrame:
    """Walk-forward predictions of one ridge per series and fold, with the folds of ``fold_rows``.

    ``rows`` have ``month``, ``position``, ``n``, the array ``x`` and the label
    ``y``. A series travels once for all its folds, which are cut in its task.
    """

    def predict(table: pa.Table) -> pa.Table:
        x = table["x"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        y, position = table["y"].to_numpy(), table["position"].to_numpy()
        kept, parts = table.select([*series, "month", "y"]), []
        for fold in range(n_splits):
            start = table["n"][0].as_py() - (n_splits - fold) * test_size
            train, test = position < start, (position >= start) & (position < start + test_size)
            if train.any():
                mu, sd, w, b = solve_ridge(x[train], y[train], alpha)
                scored = kept.filter(pa.array(test)).append_column("fold", pa.array([fold] * int(test.sum()), pa.int32()))
                parts.append(scored.append_column("prediction", pa.array(b + ((x[test] - mu) / sd) @ w)))
        return pa.concat_tables(parts)

    rows = rows.where(F.col("n") > n_splits * test_size).select(*series, "month", F.col("y").cast("double"), "position", "n", "x")
    types = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    schema = ", ".join(f"`{c}` {types[c]}" for c in [*series, "month", "y"]) + ", fold int, prediction double"
    return rows.groupBy(*series).applyInArrow(predict, schema)


def features_array(features: list[str]) -> Column:
    return F.array(*[F.col(f).cast("double") for f in features])


def ridge_prediction(features: list[str]) -> Column:
    """b + sum_i w[i] * (x[i] - mu[i]) / sd[i], on rows joined to their coefficients."""
    return array_prediction(features_array(features))


def array_prediction(x: Column) -> Column:
    terms = F.zip_with(
        F.zip_with(x, F.col("mu"), lambda xi, mi: xi - mi),
        F.zip_with(F.col("w"), F.col("sd"), lambda wi, si: wi / si),
        lambda d, k: d * k,
    )
    return F.aggregate(terms, F.col("intercept"), lambda acc, t: acc + t)


def score_ridge(rows: DataFrame, coefs: DataFrame, group: list[str], features: list[str]) -> DataFrame:
    """Rows with a ``prediction`` column from their group's coefficients."""
    joined = rows.join(coefs.drop("n_train"), group)
    return joined.withColumn("prediction", ridge_prediction(features)).drop("intercept", "mu", "sd", "w")
