"""Edge cases of the column helpers and panel operators on small hand-made rows."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from mensis.functions.columns import pct_change, plain_decimal, read_date, risk_class, risk_zone, safe_corr, zone_excess
from mensis.operators.features import tag_episodes
from mensis.operators.panel import month_spine
from mensis.operators.stats import autocorrelation_of, cross_correlation_of, t_test_p_value
from mensis.operators.validation import fold_rows, forecast_metrics, with_holdout_role
from mensis.sources.quotes import OBS_DATE_FORMATS


def test_plain_decimal(spark):
    texts = ["12", " 1.5 ", "1,234.50", "..", "NaN", "n/a", "", "-3.", "+4.25", "\t7\n", "1e5"]
    want = [12.0, 1.5, None, None, None, None, None, -3.0, 4.25, 7.0, None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(plain_decimal("t")).collect()]
    assert got == want


def test_read_date_formats(spark):
    texts = ["2024-01-05", "05/01/2024", "2024-01-05 10:00:00", "2023-02-30", "TBC", "", "2024-1-5", " 2020-02-29 "]
    want = [dt.date(2024, 1, 5), dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None, None, None, dt.date(2020, 2, 29)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(read_date("t", OBS_DATE_FORMATS)).collect()]
    assert got == want


def test_risk_rules_at_boundaries(spark):
    values = [14.9, 15.0, 15.1, 25.0, 25.1, None, (14.9 + 15.1) / 2]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    rows = df.select(risk_class("v"), risk_zone("v"), zone_excess("v")).collect()
    assert [r[0] for r in rows] == ["Low", "Elevated", "Elevated", "Elevated", "High", None, "Elevated"]
    assert [r[1] for r in rows] == ["Low", "Low", "Elevated", "Elevated", "High", None, "Low"]
    excess = [r[2] for r in rows]
    assert excess[0] is None and excess[1] is None and excess[5] is None
    assert excess[2] == pytest.approx(0.1) and excess[3] == pytest.approx(10.0) and excess[4] == pytest.approx(0.1)


def test_pct_change_and_safe_corr_degenerate(spark):
    df = spark.createDataFrame([(1, 5.0, 0.0), (2, 5.0, 2.0), (3, 5.0, None)], "k int, x double, base double")
    got = [r[0] for r in df.orderBy("k").select(pct_change(F.col("x"), F.col("base"))).collect()]
    assert got == [None, 150.0, None]
    assert df.agg(safe_corr("x", "base")).first()[0] is None


def t_two_sided(r, n):
    """Two-sided p-value by numerical integration of Student's t density."""
    v = n - 2
    t = abs(r) * math.sqrt(v / (1 - r * r))
    xs = np.linspace(0, t, 200001)
    dens = math.gamma((v + 1) / 2) / (math.sqrt(v * math.pi) * math.gamma(v / 2)) * (1 + xs**2 / v) ** (-(v + 1) / 2)
    return 1 - 2 * np.trapezoid(dens, xs)


@pytest.mark.parametrize("r,n", [(0.5, 20), (0.5, 21), (-0.3, 3), (0.9, 4), (0.05, 150), (0.7, 5)])
def test_p_value_series(spark, r, n):
    got = spark.range(1).select(t_test_p_value(F.lit(r), F.lit(n))).first()[0]
    assert got == pytest.approx(t_two_sided(r, n), abs=1e-7)


def test_p_value_examples_and_edges(spark):
    df = spark.createDataFrame([(0.5, 20), (0.5, 21), (1.0, 10), (None, 10), (0.4, 2)], "r double, n long")
    got = [r[0] for r in df.select(t_test_p_value(F.col("r"), F.col("n"))).collect()]
    assert round(got[0], 6) == 0.024770 and round(got[1], 6) == 0.020992
    assert got[2] == 0.0 and got[3] is None and got[4] is None


def test_acf_constant_and_short(spark):
    months = [dt.date(2020, m, 1) for m in range(1, 13)]
    rows = [(1, d, 7.1) for d in months] + [(2, d, float(i)) for i, d in enumerate(months[:3])]
    df = spark.createDataFrame(rows, "area_id long, month date, food_cpi_yoy double")
    acf = {(r.area_id, r.lag): r.acf for r in autocorrelation_of(df).collect()}
    assert all(acf[(1, k)] == 0.0 for k in range(25))
    assert acf[(2, 0)] == pytest.approx(1.0) and all(acf[(2, k)] == 0.0 for k in range(3, 25))
    assert len(acf) == 50


def test_planted_lead_is_recovered(spark):
    rng = np.random.default_rng(7)
    y = np.cumsum(rng.normal(size=80))
    start = dt.date(2010, 1, 1)
    months = [dt.date(start.year + (start.month - 1 + i) // 12, (start.month - 1 + i) % 12 + 1, 1) for i in range(80)]
    # the indicator moves three months ahead of the target
    ind = [float(y[i + 3]) if i + 3 < 80 else None for i in range(80)]
    rows = [(1, m, float(y[i]), ind[i]) for i, m in enumerate(months)]
    panel = spark.createDataFrame(rows, "area_id long, month date, food_cpi_yoy double, lead_ind double")
    areas = spark.createDataFrame([(1,), (2,)], "area_id long")
    xc = cross_correlation_of(panel, areas, ["lead_ind"])
    best = xc.where("area_id = 1").orderBy(F.abs("r").desc()).first()
    assert best.lag == -3 and best.r == pytest.approx(1.0)
    assert xc.where("area_id = 2").count() == 19
    assert xc.where("area_id = 2 and r is not null").count() == 0


def test_holdout_and_folds(spark):
    rows = spark.createDataFrame([(1, p, 90) for p in range(90)] + [(2, p, 100) for p in range(100)] + [(3, p, 60) for p in range(60)],
                                 "area_id long, position int, n long")
    split = with_holdout_role(rows)
    assert split.where("area_id = 1 and role = 'train'").count() == 62
    folds = fold_rows(rows)
    starts = sorted(r[0] for r in folds.where("area_id = 2 and role = 'test'").groupBy("fold").agg(F.min("position")).select("min(position)").collect())
    assert starts == [40, 52, 64, 76, 88]
    assert folds.where("area_id = 3").count() == 0
    assert folds.where("area_id = 2 and fold = 0 and role = 'train'").count() == 40


def test_forecast_metrics_example(spark):
    preds = spark.createDataFrame([(1, 0.0, 1.0), (1, 10.0, 12.0), (1, 20.0, 17.0)], "g int, actual double, prediction double")
    m = forecast_metrics(preds, ["g"]).first()
    assert m.n == 3 and m.mae == pytest.approx(2.0) and m.rmse == pytest.approx(2.160247, abs=1e-6) and m.mape == pytest.approx(45.0)


def test_episode_tags_overlap(spark):
    areas = spark.createDataFrame([(1,), (2,)], "area_id long")
    spine = month_spine(areas, "2020-01-01", "2020-06-01")
    episodes = spark.createDataFrame(
        [(10, 1, "a", dt.date(2020, 1, 1), dt.date(2020, 3, 1)), (11, 1, "b", dt.date(2020, 3, 1), dt.date(2020, 4, 1)),
         (12, None, "all", dt.date(2020, 6, 1), dt.date(2020, 6, 1))],
        "episode_id long, area_id long, label string, start_month date, end_month date",
    )
    tags = tag_episodes(spine, episodes)
    march = tags.where("area_id = 1 and month = '2020-03-01'").select("episode_id").collect()
    assert sorted(r[0] for r in march) == [10, 11]
    assert tags.where("month = '2020-06-01' and episode_id = 12").count() == 2
    assert tags.where("area_id = 2 and month = '2020-01-01'").first().episode_id is None
    assert tags.count() == 12 + 1


def test_parallel_premium_runs(spark):
    from mensis.operators.monitor import parallel_premium_alerts_of

    # made-up monthly premiums for two areas
    rows = [
        (1, dt.date(2020, 1, 1), 60.0), (1, dt.date(2020, 2, 1), 55.0), (1, dt.date(2020, 3, 1), 70.0),
        (1, dt.date(2020, 4, 1), 50.0),  # exactly at the threshold ends the run
        (1, dt.date(2020, 5, 1), 51.0), (1, dt.date(2020, 6, 1), 52.0),  # two months only
        (1, dt.date(2020, 8, 1), 90.0),  # July has no rates, so this is a new run
        (1, dt.date(2020, 9, 1), 80.0), (1, dt.date(2020, 10, 1), None),
        (2, dt.date(2021, 11, 1), 65.0), (2, dt.date(2021, 12, 1), 66.0), (2, dt.date(2022, 1, 1), 67.0),
        (2, dt.date(2022, 2, 1), 68.0),
    ]
    fx = spark.createDataFrame(rows, "area_id long, month date, parallel_premium double")
    got = sorted(tuple(r) for r in parallel_premium_alerts_of(fx).collect())
    assert got == [
        (1, dt.date(2020, 1, 1), dt.date(2020, 3, 1), 3, 70.0, pytest.approx(185.0 / 3)),
        (2, dt.date(2021, 11, 1), dt.date(2022, 2, 1), 4, 68.0, pytest.approx(66.5)),
    ]
