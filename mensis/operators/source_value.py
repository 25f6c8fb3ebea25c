"""What a source is worth: forecast errors with and without it.

A case is a list of features. Every case has its own complete rows and
folds, because a row that lacks a feature is of use to models without it.
The cases travel as arrays of different lengths beside each other, so one
pass over one panel fits and scores them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mensis.functions.columns import pct_change
from mensis.operators.features import HORIZONS, MODEL_FEATURES, series_window, with_features
from mensis.operators.models import RIDGE_ALPHA, with_target_month
from mensis.operators.panel import KEY, build_aligned_panel, in_span, load_panel_inputs
from mensis.operators.ridge import backtest_ridge_arrays, features_array
from mensis.operators.validation import N_SPLITS, TEST_SIZE, forecast_metrics
from mensis.sources.monthly import fx_monthly
from mensis.sources.tables import cut_lineage, source_table

# Features that go when a source goes.
SOURCE_FEATURES = {
    "fx": ["fx_official", "fx_chg_3m", "fx_chg_6m", "fx_depreciation_flag"],
    "fuel": ["pms_price", "diesel_price", "fuel_shock_3m", "diesel_shock_3m", "fuel_shock_flag"],
    "world_food": ["world_food_index", "cereals", "oils", "global_food_shock_3m", "cereals_shock_3m", "oils_shock_3m"],
    "rainfall": ["rainfall_anomaly", "drought_flag"],
}
# Features that come with a recommended source.
ADDED_FEATURES = {
    "parallel": ["fx_parallel", "fx_parallel_chg_3m"],
    "fertilizer": ["urea_price_usd", "npk_price_usd", "fertilizer_shock_3m"],
}


def source_cases() -> dict[str, list[str]]:
    """All model features, then each source taken away, then each recommended source added."""
    without = {f"no_{name}": [f for f in MODEL_FEATURES if f not in gone] for name, gone in SOURCE_FEATURES.items()}
    added = {f"with_{name}": MODEL_FEATURES + more for name, more in ADDED_FEATURES.items()}
    return {"all": MODEL_FEATURES, **without, **added}


def backtest_cases(fp: DataFrame, cases: dict[str, list[str]], horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Walk-forward ridge predictions per area for every list of features."""
    lists = F.array(*[F.struct(F.lit(case).alias("case"), F.lit(i).alias("list")) for i, case in enumerate(cases)])
    targets = F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"target_{h}m").alias("y")) for h in horizons])
    x = F.lit(None).cast("array<double>")
    for i, features in enumerate(cases.values()):
        x = F.when(F.col("list") == i, features_array(features)).otherwise(x)
    rows = (
        fp.select("*", F.inline(targets)).where("y is not null").select("*", F.inline(lists))
        .select("case", KEY, "horizon", "month", "y", x.alias("x"))
        .where(F.forall("x", lambda value: value.isNotNull()))
    )
    series = Window.partitionBy("case", KEY, "horizon")
    rows = rows.withColumns({
        "position": F.row_number().over(series.orderBy("month")) - 1, "n": F.count(F.lit(1)).over(series),
    })
    scored = backtest_ridge_arrays(rows, ["case", KEY, "horizon"], RIDGE_ALPHA, N_SPLITS, TEST_SIZE)
    return with_target_month(scored).select(
        "case", KEY, "horizon", "fold", "month", "target_month", F.col("y").alias("actual"), "prediction"
    )


def source_value_of(fp: DataFrame, cases: dict[str, list[str]], horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Pooled errors per case and horizon; a case without predictions has ``n`` 0 and null errors."""
    listed = fp.sparkSession.createDataFrame(
        [(case, h, len(features)) for case, features in cases.items() for h in horizons], "case string, horizon int, n_features int"
    )
    metrics = forecast_metrics(backtest_cases(fp, cases, horizons), ["case", "horizon"])
    return listed.join(metrics, ["case", "horizon"], "left").withColumn("n", F.coalesce("n", F.lit(0)))


def source_value_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How forecast errors change when a source is missing, or a recommended one is added.

    A source that is missing or damaged leaves its columns empty. Cases that
    use it have no predictions and all others go on.
    """
    inputs = load_panel_inputs(spark, tables_dir)
    parallel = in_span(fx_monthly(inputs["fx_rates"], inputs["areas"]).select(KEY, "month", "fx_parallel"))
    fp = with_features(build_aligned_panel(**inputs), inputs["areas"], source_table(spark, tables_dir, "holiday_months"))
    fp = fp.join(parallel, [KEY, "month"], "left").withColumn(
        "fx_parallel_chg_3m", pct_change(F.col("fx_parallel"), F.lag("fx_parallel", 3).over(series_window()))
    )
    return source_value_of(cut_lineage(fp), source_cases())
