"""ARIMA benchmark: forecasts from past inflation alone, with the order chosen for each fold.

Models are in state-space form, so a Kalman filter gives their likelihood
and steps over missing months. All orders and folds of one area are fitted
side by side as one batch of filters, which keeps the work in a few array
operations per month. One task handles one area's series.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mensis.operators.features import feature_panel
from mensis.operators.panel import KEY
from mensis.operators.ridge import FLAT
from mensis.operators.validation import complete_rows, fold_rows
from mensis.sources.tables import cut_lineage

# Orders (p, d, q) that compete, by the corrected Akaike criterion.
ORDERS = list(product(range(3), range(2), range(3)))
SEARCH_STEPS = 25
# Prior variance of the level of a differenced series, in units of the noise.
DIFFUSE = 1e6
STATES = 4
PREDICTION_SCHEMA = (
    "area_id bigint, horizon int, fold int, month date, target_month date, actual double, prediction double, p int, d int, q int"
)


def stable_weights(free: np.ndarray) -> np.ndarray:
    """Autoregressive weights of a stationary process from two unbounded numbers."""
    first, second = np.tanh(free).T
    return np.stack([first * (1 - second), second], axis=1)


def filters(free: np.ndarray, orders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Transition, noise, observation and first variance of each model.

    The first state is the level before the month of a differenced series,
    the others hold the moving part. ``free`` has two numbers for the
    autoregressive and two for the moving-average weights.
    """
    p, d, q = orders.T
    used = np.stack([p > 0, p > 1, q > 0, q > 1], axis=1)
    free = np.where(used, free, 0.0)
    ar, ma = stable_weights(free[:, :2]), -stable_weights(free[:, 2:])
    move = np.zeros((len(free), STATES, STATES))
    move[:, 0, 0] = move[:, 0, 1] = d
    move[:, 1:3, 1] = ar
    move[:, 1, 2] = move[:, 2, 3] = 1
    shock = np.concatenate([np.zeros((len(free), 1)), np.ones((len(free), 1)), ma], axis=1)
    noise = shock[:, :, None] * shock[:, None, :]
    seen = np.zeros((len(free), STATES))
    seen[:, 0], seen[:, 1] = d, 1
    # The variance that the moving part keeps up, by doubling the number of past months.
    variance, power = noise.copy(), move.copy()
    power[:, 0] = 0
    for _ in range(12):
        variance = variance + power @ variance @ power.transpose(0, 2, 1)
        power = power @ power
    variance[:, 0, 0] = DIFFUSE * d
    return move, noise, seen, variance


def run_filters(
    free: np.ndarray, orders: np.ndarray, series: np.ndarray, means: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Criterion of each model on its months before ``ends``, states after each month, and transitions.

    ``means`` are taken off models that are not differenced. The first value
    counts for none, so that differenced and other models compare.
    """
    move, noise, _, variance = filters(free, orders)
    # The models come last, so that each step works on long rows instead of many small matrices.
    noise, variance = (np.ascontiguousarray(part.transpose(1, 2, 0)) for part in (noise, variance))
    d, first, second = (np.ascontiguousarray(part) for part in (move[:, 0, 0], move[:, 1, 1], move[:, 2, 1]))

    def moved(x: np.ndarray) -> np.ndarray:
        """The transitions applied to the first axis."""
        return np.stack([d * (x[0] + x[1]), first * x[1] + x[2], second * x[1] + x[3], np.zeros_like(x[3])])

    state = np.zeros((STATES, len(free)))
    squares, logs, n = np.zeros(len(free)), np.zeros(len(free)), np.zeros(len(free))
    known, states = np.flatnonzero(~np.isnan(series)), np.empty((len(series), len(free), STATES))
    for month, value in enumerate(series):
        if not np.isnan(value):
            gain = d * variance[:, 0] + variance[:, 1]
            spread = d * gain[0] + gain[1]
            error = value - means - d * state[0] - state[1]
            if month > known[0]:
                counted = month < ends
                squares += np.where(counted, error**2 / spread, 0)
                logs += np.where(counted, np.log(spread), 0)
                n += counted
            state = state + gain * (error / spread)
            variance = variance - gain[:, None] * (gain / spread)
        states[month] = state.T
        state = moved(state)
        variance = moved(moved(variance).swapaxes(0, 1)) + noise
    weights = orders[:, 0] + orders[:, 2] + 2 - orders[:, 1]
    rows = np.maximum(n, 1)
    penalty = 2 * weights * rows / np.maximum(rows - weights - 1, 0.5)
    return rows * np.log(squares / rows + 1e-300) + logs + penalty, states, move


def fit_orders(series: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights, order and mean for the months before each of ``ends``, by a shrinking search around the best weights so far."""
    k = len(ORDERS)
    orders, cuts = np.tile(np.array(ORDERS), (len(ends), 1)), np.repeat(ends, k)
    means = np.repeat([np.nanmean(series[:end]) for end in ends], k)
    moves = np.concatenate([np.zeros((1, 4)), np.eye(4), -np.eye(4)])
    free, step = np.full((len(orders), 4), 0.1), np.full(len(orders), 0.8)
    every = np.arange(len(orders))
    # A move of a weight that the order does not use changes nothing.
    p, _, q = orders.T
    used = np.stack([p > 0, p > 1, q > 0, q > 1], axis=1)
    model, move = np.nonzero(np.concatenate([np.ones((len(orders), 1), bool), used, used], axis=1))
    wide = [x[model] for x in (orders, np.where(orders[:, 1] == 0, means, 0.0), cuts)]
    # No weight is needed from months after the last end.
    past = series[:ends.max()]
    scores = np.full((len(orders), len(moves)), np.inf)
    for _ in range(SEARCH_STEPS):
        tried = np.clip(free[:, None] + step[:, None, None] * moves, -4, 4)
        scores[model, move], _, _ = run_filters(tried[model, move], wide[0], past, wide[1], wide[2])
        best = scores.argmin(axis=1)
        free, step = tried[every, best], np.where(best == 0, step / 2, step)
    scores, _, _ = run_filters(free, orders, series, np.where(orders[:, 1] == 0, means, 0.0), cuts)
    chosen = scores.reshape(-1, k).argmin(axis=1) + k * np.arange(len(ends))
    return free[chosen], orders[chosen], np.where(orders[chosen, 1] == 0, means[chosen], 0.0)


def arima_predictions(series: np.ndarray, ends: np.ndarray, months: np.ndarray, horizons: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forecasts ``horizons`` months after each of ``months``, and the orders used.

    The model for a forecast is fitted on the months before its entry in
    ``ends`` and then follows the series up to its month. Missing values are
    NaN. A series that is constant before the end stays at its value.
    """
    cuts, model = np.unique(ends, return_inverse=True)
    known = [series[:cut][~np.isnan(series[:cut])] for cut in cuts]
    flat = np.array([np.ptp(values) < FLAT for values in known])
    values, orders = np.empty(len(months)), np.zeros((len(months), 3), int)
    for at in np.flatnonzero(flat):
        values[model == at] = known[at][-1]
    if not flat.all():
        free, order, means = fit_orders(series, cuts[~flat])
        _, states, move = run_filters(free, order, series, means, cuts[~flat])
        place = np.cumsum(~flat) - 1
        for i in np.flatnonzero(~flat[model]):
            m = place[model[i]]
            ahead = np.linalg.matrix_power(move[m], int(horizons[i])) @ states[months[i], m]
            values[i], orders[i] = means[m] + order[m, 1] * ahead[0] + ahead[1], order[m]
    return values, orders


def arima_backtest_of(fp: DataFrame) -> DataFrame:
    """ARIMA forecasts for every test row of the walk-forward folds, from ``food_cpi_yoy`` alone."""
    folds = fold_rows(complete_rows(fp)).where("role = 'test'").select(KEY, "month", "horizon", "fold", "y")
    tests = folds.groupBy(KEY).agg(F.collect_list(F.struct("month", "horizon", "fold", "y")).alias("tests"))
    series = fp.groupBy(KEY).agg(F.sort_array(F.collect_list(F.struct("month", "food_cpi_yoy"))).alias("series"))

    def forecast(batches):
        for batch in batches:
            for area, listed, tested in zip(batch[KEY], batch["series"], batch["tests"]):
                place = {row["month"]: i for i, row in enumerate(listed)}
                values = np.array([row["food_cpi_yoy"] for row in listed], float)
                rows = pd.DataFrame(list(tested)).sort_values(["horizon", "fold", "month"], ignore_index=True)
                months = rows["month"].map(place)
                ends = months.groupby([rows["horizon"], rows["fold"]]).transform("min")
                found, orders = arima_predictions(values, ends.to_numpy(), months.to_numpy(), rows["horizon"].to_numpy())
                target = [(pd.Timestamp(m) + pd.DateOffset(months=int(h))).date() for m, h in zip(rows["month"], rows["horizon"])]
                yield pd.DataFrame({
                    KEY: area, "horizon": rows["horizon"], "fold": rows["fold"], "month": rows["month"], "target_month": target,
                    "actual": rows["y"], "prediction": found, **dict(zip("pdq", orders.T)),
                })

    # Series are small but slow to fit. Dealt by area, Spark would merge them into a few tasks.
    tasks = int(fp.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return series.join(tests, KEY).repartition(tasks).mapInPandas(forecast, PREDICTION_SCHEMA)


def arima_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest of an ARIMA benchmark with automatic order selection, 3 and 6 months ahead."""
    return arima_backtest_of(cut_lineage(feature_panel(spark, tables_dir)))
