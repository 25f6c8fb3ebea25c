"""What stands behind a forecast: the drivers that move it and the errors of earlier forecasts."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mensis.functions.columns import settled
from mensis.operators.features import MODEL_FEATURES, feature_panel
from mensis.operators.models import (
    HIGH_RISK,
    fit_latest,
    latest_forecast_of,
    origin_rows,
    ridge_backtest_of,
)
from mensis.operators.panel import KEY
from mensis.operators.ridge import features_array, ridge_prediction
from mensis.operators.source_value import SOURCE_FEATURES
from mensis.operators.validation import complete_rows
from mensis.sources.tables import cut_lineage

DRIVER_GROUPS = {
    "persistence": [f for f in MODEL_FEATURES if f.startswith("food_cpi")],
    "exchange_rate": SOURCE_FEATURES["fx"],
    "fuel": SOURCE_FEATURES["fuel"],
    "world_prices": SOURCE_FEATURES["world_food"],
    "climate": SOURCE_FEATURES["rainfall"],
    "calendar": ["month_of_year", "quarter", "planting_season", "harvest_season", "holiday_flag"],
}
# Months over which a driver's movement is reported.
MOVE_MONTHS = 3
# The range leaves out a tenth of the past errors on each side.
RANGE = (0.1, 0.9)
# Fewer past errors than this give no range to test.
LEAST_ERRORS = 12


def group_points(x: str, features: list[str]) -> Column:
    """Points that ``features`` add to the prediction, on rows joined to their coefficients; null if one is null."""
    places = [MODEL_FEATURES.index(f) for f in features]
    return reduce(add, [F.col("w")[i] * (F.col(x)[i] - F.col("mu")[i]) / F.col("sd")[i] for i in places])


def forecast_drivers_of(fp: DataFrame, rows: DataFrame) -> DataFrame:
    """Each latest forecast as the mean outcome (``base``) plus the points of six groups of drivers.

    ``change_3m`` applies the same model to the panel month three months
    earlier; it is null where that month is missing or lacks a feature.
    """
    earlier = fp.select(KEY, F.add_months("month", MOVE_MONTHS).alias("month"), features_array(MODEL_FEATURES).alias("before"))
    scored = (
        origin_rows(fp).join(fit_latest(rows), [KEY, "horizon"]).join(earlier, [KEY, "month"], "left")
        .withColumns({"now": features_array(MODEL_FEATURES), "forecast": ridge_prediction(MODEL_FEATURES)})
    )
    drivers = F.array(*[
        F.struct(
            F.lit(name).alias("driver"), group_points("now", features).alias("points"),
            (group_points("now", features) - group_points("before", features)).alias("change_3m"),
        )
        for name, features in DRIVER_GROUPS.items()
    ])
    return scored.select(
        KEY, F.col("horizon").cast("int"), "forecast", F.col("intercept").alias("base"), F.inline(drivers)
    ).select(KEY, "horizon", "driver", "forecast", "base", "points", "change_3m")


def forecast_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many points each group of drivers adds to or takes from each latest forecast."""
    fp = cut_lineage(feature_panel(spark, tables_dir))
    return forecast_drivers_of(fp, complete_rows(fp))


def percentile_of(ordered: Column, share: float) -> Column:
    """Value at ``share`` of the way through an ascending array, interpolated; null if it is empty."""
    position = (F.size(ordered) - 1) * F.lit(share)
    below = F.floor(position).cast("int")
    low, high = F.get(ordered, below), F.get(ordered, F.ceil(position).cast("int"))
    return low + (position - below) * (high - low)


def forecast_ranges_of(latest: DataFrame, backtest: DataFrame) -> DataFrame:
    """A range and a chance of high inflation around each forecast, from the errors of its own backtest.

    ``coverage`` repeats this at every backtest row with the errors known by
    then and gives the share of outcomes inside the range. A series has as
    many errors as its folds have test rows, so they travel as one array.
    """
    series = [KEY, "horizon"]
    error = (F.col("actual") - F.col("prediction")).alias("error")
    errors = backtest.groupBy(*series).agg(F.array_sort(F.collect_list(F.struct(error, "month", "target_month"))).alias("past"))
    known = F.filter("past", lambda e: e["target_month"] <= F.col("row.month"))["error"]
    tests = errors.select(*series, "past", F.explode("past").alias("row")).select(
        *series, F.col("row.error").alias("error"), known.alias("known")
    )
    inside = settled("error").between(*[settled(percentile_of(F.col("known"), share)) for share in RANGE])
    coverage = tests.where(F.size("known") >= LEAST_ERRORS).groupBy(*series).agg(F.avg(inside.cast("double")).alias("coverage"))
    joined = latest.join(errors, series, "left").join(coverage, series, "left").withColumn(
        "errors", F.coalesce(F.col("past")["error"], F.array().cast("array<double>"))
    )
    high = F.filter("errors", lambda e: settled(F.col("forecast") + e) > HIGH_RISK)
    return joined.select(
        *series, "target_month", "forecast", F.size("errors").cast("bigint").alias("n_errors"),
        *[(F.col("forecast") + percentile_of(F.col("errors"), s)).alias(n) for n, s in zip(("low", "high"), RANGE)],
        F.when(F.size("errors") > 0, F.size(high) / F.size("errors")).alias("chance_high"), "coverage",
    )


def forecast_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely range and chance of high inflation for each latest forecast, and how often such ranges held."""
    fp = cut_lineage(feature_panel(spark, tables_dir))
    rows = cut_lineage(complete_rows(fp))
    return forecast_ranges_of(latest_forecast_of(fp, rows), cut_lineage(ridge_backtest_of(rows)))
