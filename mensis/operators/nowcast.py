"""Food inflation estimated on the day a month ends, weeks before the official figure.

The job replays the past: every month is estimated from the quotes and
releases that had arrived by its end. A quote counts towards its own month if
it came before that month ended, and as the base of next year's comparison if
it came before next year's month ended. Two conditional means in one
aggregate therefore give every month as it stood, without a pass per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mensis.functions.columns import month_start, pct_change
from mensis.operators.models import RIDGE_ALPHA
from mensis.operators.panel import KEY, PANEL_END, PANEL_START
from mensis.operators.prices import SERIES, month_index
from mensis.operators.retraining import monthly_views, utc_day
from mensis.operators.ridge import fit_ridge, score_ridge
from mensis.sources.monthly import cpi_figures, food_cpi_monthly
from mensis.sources.quotes import load_clean_quotes
from mensis.sources.tables import cut_lineage, table

# Local staples whose prices stand for food.
FOODS = ["maize", "rice", "sorghum", "cassava_flour", "beans", "palm_oil"]
SIGNALS = ["price_inflation", "last_official"]
# Fewer complete earlier months than this give no estimate.
MIN_MONTHS = 20


def food_price_inflation(quotes: DataFrame, foods: list[str] = FOODS) -> DataFrame:
    """Median yearly price change over the foods per area and month, from quotes received before the month ended."""

    def known_after(months: int) -> Column:
        return F.avg(F.when(utc_day("received_at") < F.add_months(month_start("obs_date"), months), F.col("price")))

    monthly = quotes.where(F.col("commodity").isin(foods)).groupBy(*SERIES, month_start("obs_date").alias("month")).agg(
        known_after(1).alias("price"), known_after(13).alias("as_base")
    )
    year_before = Window.partitionBy(*SERIES).orderBy(month_index()).rangeBetween(-12, -12)
    changes = monthly.select(KEY, "month", pct_change(F.col("price"), F.max("as_base").over(year_before)).alias("yoy"))
    return changes.where(F.col("yoy").isNotNull()).groupBy(KEY, "month").agg(
        F.count("yoy").cast("int").alias("n_foods"), F.median("yoy").alias("price_inflation")
    )


def early_estimates_of(
    quotes: DataFrame, cpi_releases: DataFrame, first: str = PANEL_START, last: str = PANEL_END
) -> DataFrame:
    """One estimate per area and month from ``first`` to ``last`` that has a yearly price change.

    Each month has its own ridge fit over the area's earlier months: their
    signals as they stood at the time, against the official figures known by now.
    """
    ends = [F.add_months(F.lit(day).cast("date"), 1) for day in (first, last)]
    released = cpi_figures(cpi_releases).select(KEY, "month", F.col("released_on").alias("known"), "food_cpi_yoy")
    official = cut_lineage(
        monthly_views(released, KEY, ["food_cpi_yoy"], *ends, every=1, ahead=True).where(F.col("food_cpi_yoy").isNotNull())
    )
    newest = official.groupBy(KEY, F.add_months("cutoff", -1).alias("month")).agg(
        F.max_by("food_cpi_yoy", "month").alias("last_official")
    )
    prices = food_price_inflation(quotes).where(F.col("month").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    rows = cut_lineage(prices.join(newest, [KEY, "month"], "left"))
    complete = rows.where(F.col("last_official").isNotNull())
    # Every month comes with all later cut-offs, far more rows than Spark expects, so they must not be broadcast.
    earlier = complete.join(official.hint("merge"), [KEY, "month"]).where(F.col("cutoff") > F.add_months("month", 1)).select(
        KEY, F.add_months("cutoff", -1).alias("month"), *SIGNALS, "food_cpi_yoy"
    )
    coefs = fit_ridge(earlier, [KEY, "month"], SIGNALS, "food_cpi_yoy", RIDGE_ALPHA).where(F.col("n_train") >= MIN_MONTHS)
    estimates = score_ridge(complete, coefs, [KEY, "month"], SIGNALS).select(KEY, "month", F.col("prediction").alias("estimate"))
    outcome = food_cpi_monthly(cpi_releases).select(KEY, "month", F.col("food_cpi_yoy").alias("official"))
    return rows.join(estimates, [KEY, "month"], "left").join(outcome, [KEY, "month"], "left").select(
        KEY, "month", "n_foods", *SIGNALS, "estimate", "official"
    )


def early_inflation_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every month's food inflation as estimated from market prices on its last day, beside the official figure."""
    return early_estimates_of(load_clean_quotes(spark, tables_dir), table(spark, tables_dir, "cpi_releases"))
