import numpy as np

from mensis.operators import arima
from mensis.operators.features import feature_panel
from mensis.operators.models import ridge_backtest_of
from mensis.operators.validation import complete_rows
from mensis.sources.tables import cut_lineage
from tests.conftest import data_dir


def autoregression(months, weight, start, seed=0):
    random = np.random.default_rng(seed)
    values = [15.0]
    for _ in range(months - 1):
        values.append(start + weight * values[-1] + 0.3 * random.normal())
    return np.array(values)


def test_planted_autoregression_is_found_also_with_missing_months():
    for gaps in (0, 60):
        series = autoregression(600, 0.8, 3.0)
        series[np.random.default_rng(1).choice(500, gaps, replace=False) + 5] = np.nan
        months = np.arange(560, 596)
        found, orders = arima.arima_predictions(series, np.full(36, 560), months, np.full(36, 3))
        assert np.abs(found - (7.32 + 0.512 * series[months])).max() < 0.35
        assert (orders[:, 1] == 0).all()


def test_constant_series_is_exact_and_a_random_walk_stays_where_it_is():
    months, three = np.array([90, 95]), np.array([3, 6])
    found, orders = arima.arima_predictions(np.full(100, 65.3), np.array([80, 80]), months, three)
    assert (found == 65.3).all() and (orders == 0).all()
    walk = np.cumsum(np.random.default_rng(0).normal(size=300)) + 50
    found, orders = arima.arima_predictions(walk, np.array([250]), np.array([280]), np.array([3]))
    assert orders.tolist() == [[0, 1, 0]] and np.isclose(found[0], walk[280])


def test_likelihood_equals_that_of_the_joint_distribution():
    """The filter against the multivariate normal density of an autoregression with a gap."""
    series = autoregression(12, 0.5, 0.0, 3) - 15 * 0.5 ** np.arange(12)
    series[4] = np.nan
    free, orders = np.array([[np.arctanh(0.5), 0, 0, 0]]), np.array([[1, 0, 0]])
    score, _, _ = arima.run_filters(free, orders, series, np.zeros(1), np.array([12]))
    known = np.flatnonzero(~np.isnan(series))
    joint = 0.5 ** np.abs(known[:, None] - known) / (1 - 0.25)

    def parts(places):
        part = joint[np.ix_(places, places)]
        return series[known[places]] @ np.linalg.solve(part, series[known[places]]), np.linalg.slogdet(part)[1]

    (squares, log), (first, first_log) = parts(np.arange(11)), parts(np.arange(1))
    n, weights = 10, 3
    want = n * np.log((squares - first) / n) + log - first_log + 2 * weights * n / (n - weights - 1)
    assert np.isclose(score[0], want)


def test_backtest_covers_every_test_row_and_ignores_later_values(spark):
    fp = cut_lineage(feature_panel(spark, data_dir("sf0.01")))
    found = arima.arima_backtest_of(fp).toPandas()
    keys = ["area_id", "horizon", "fold", "month", "target_month"]
    want = ridge_backtest_of(complete_rows(fp)).toPandas()
    merged = found.merge(want, on=keys)
    assert len(merged) == len(found) == len(want) > 0 and np.isfinite(found.prediction).all()
    assert np.allclose(merged.actual_x, merged.actual_y)
    series = autoregression(200, 0.8, 3.0)
    changed = series.copy()
    changed[151:] += 40
    ask = np.array([140]), np.array([150]), np.array([3])
    assert arima.arima_predictions(series, *ask)[0] == arima.arima_predictions(changed, *ask)[0]


def test_areas_are_fitted_in_several_tasks(spark):
    """Series take little room, so Spark would merge them into one partition."""
    fp = cut_lineage(feature_panel(spark, data_dir("sf0.01")))
    assert arima.arima_backtest_of(fp).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
