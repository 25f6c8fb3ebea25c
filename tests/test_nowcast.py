import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from mensis.operators.nowcast import FOODS, early_estimates_of
from mensis.operators.prices import local_price_inflation_of
from mensis.operators.ridge import solve_ridge
from mensis.sources.monthly import food_cpi_monthly
from mensis.sources.quotes import clean_quotes, monthly_price_table
from mensis.sources.tables import cut_lineage, table
from tests.conftest import data_dir

KEYS = ["area_id", "month"]


@pytest.fixture(scope="module")
def sources(spark):
    """Quotes and releases of some areas, with the figures of all of them."""
    folder = data_dir("sf0.01")
    quotes = cut_lineage(clean_quotes(table(spark, folder, "price_quotes").where("area_id % 3 = 0")))
    releases = cut_lineage(table(spark, folder, "cpi_releases").where("area_id % 3 = 0"))
    return quotes, releases, early_estimates_of(quotes, releases).toPandas().set_index(KEYS).sort_index()


def known(sources, cutoff: str):
    quotes, releases, _ = sources
    return quotes.where(F.col("received_at") < F.lit(f"{cutoff} 00:00:00+00:00").cast("timestamp")), releases.where(
        F.col("released_on") < F.lit(cutoff).cast("date")
    )


@pytest.mark.parametrize("month, cutoff", [("2016-02-01", "2016-03-01"), ("2023-12-01", "2024-01-01")])
def test_estimates_equal_those_made_on_the_day(sources, month, cutoff):
    quotes, releases = known(sources, cutoff)
    at, got = dt.date.fromisoformat(month), sources[2]
    changes = local_price_inflation_of(monthly_price_table(quotes)).where(F.col("month") == month).toPandas()
    changes = changes[changes.commodity.isin(FOODS) & changes.yoy.notna()].groupby("area_id").yoy
    official = food_cpi_monthly(releases).where("food_cpi_yoy is not null").toPandas().set_index(KEYS).food_cpi_yoy.sort_index()
    rows = got.xs(at, level="month")
    assert rows.n_foods.to_dict() == changes.count().to_dict() and len(rows) > 3
    assert np.allclose(rows.price_inflation, changes.median().loc[rows.index])
    fitted = 0
    for area, row in rows.iterrows():
        past = official.loc[area] if area in official.index.levels[0] else official.iloc[:0]
        assert np.isnan(row.last_official) if past.empty else row.last_official == pytest.approx(past.iloc[-1])
        train = got.loc[area].dropna(subset=["last_official"])
        train = train[[m < at and m in past.index for m in train.index]]
        if len(train) < 20 or past.empty:
            assert np.isnan(row.estimate)
            continue
        signals = ["price_inflation", "last_official"]
        mu, sd, w, b = solve_ridge(train[signals].to_numpy(), past.loc[list(train.index)].to_numpy(), 10.0)
        assert row.estimate == pytest.approx(b + ((row[signals].to_numpy(float) - mu) / sd) @ w, abs=1e-9)
        fitted += 1
    assert fitted > 2


def test_later_arrivals_change_no_estimate(sources):
    before = early_estimates_of(*known(sources, "2019-01-01"), last="2018-12-01").toPandas().set_index(KEYS).sort_index()
    after = sources[2].loc[[month < dt.date(2019, 1, 1) for _, month in sources[2].index]]
    assert before.index.equals(after.index) and before.estimate.notna().sum() > 50
    assert np.allclose(before.estimate, after.estimate, equal_nan=True, atol=1e-9)


def test_empty_sources_give_no_rows(sources):
    quotes, releases, _ = sources
    assert early_estimates_of(quotes.limit(0), releases).count() == 0
    rows = early_estimates_of(quotes, releases.limit(0))
    assert rows.count() > 0 and rows.where("estimate is not null or official is not null").count() == 0
