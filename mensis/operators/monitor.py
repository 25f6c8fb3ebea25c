"""Monitoring outputs: alerts, episode summaries, status records, drivers and what-if scenarios.

Forecast-based outputs reuse one per-area ridge fit (a coefficient table)
and score by joins, so scenarios and permutation tests never refit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mensis.functions.columns import (
    flag,
    months_between_starts,
    pct_change,
    risk_class,
    risk_zone,
    settled,
)
from mensis.operators.features import (
    DROUGHT,
    FUEL_SHOCK,
    FX_SHOCK,
    MODEL_FEATURES,
    PCT_CHANGES,
    feature_panel,
    pct_change_columns,
    seasonal_anomaly,
    shock_flag_columns,
)
from mensis.operators.models import RIDGE_ALPHA, latest_forecast_of
from mensis.operators.panel import KEY, aligned_monthly_panel, last_n_months
from mensis.operators.ridge import fit_ridge, ridge_prediction, score_ridge
from mensis.operators.validation import complete_rows
from mensis.sources.monthly import food_cpi_monthly, fx_monthly
from mensis.sources.tables import cut_lineage, table

DRY_SEASON = (4, 5, 6, 7, 8, 9)
PLANTING_SEASON = (4, 5, 6)
CEREALS_SHOCK = 10.0
PERMUTATION_WINDOW = 36
PERMUTATION_REPEATS = 10
PERMUTATION_SEED = 42
GAUGE_CEILING = 45.0


# ---------------------------------------------------------------- alerts


def alert_rules() -> list[tuple[str, str, Column]]:
    """(rule, tested column, firing condition); null never fires."""
    m = F.month("month")
    dry = settled("rainfall_anomaly") < DROUGHT
    return [
        ("fx_3m", "fx_chg_3m", settled("fx_chg_3m") > FX_SHOCK),
        ("petrol_3m", "fuel_shock_3m", settled("fuel_shock_3m") > FUEL_SHOCK),
        ("diesel_3m", "diesel_shock_3m", settled("diesel_shock_3m") > FUEL_SHOCK),
        ("cereals_3m", "cereals_shock_3m", settled("cereals_shock_3m") > CEREALS_SHOCK),
        ("dry_season", "rainfall_anomaly", dry & m.isin(*DRY_SEASON)),
        ("planting_dry", "rainfall_anomaly", dry & m.isin(*PLANTING_SEASON)),
    ]


def alerts_of(fp: DataFrame) -> DataFrame:
    """One row per (area, month, rule) fired, with the tested value."""
    pressure = F.coalesce(settled("fx_chg_3m") > FX_SHOCK, F.lit(False))
    fired = F.array_compact(
        F.array(
            *[
                F.when(
                    cond,
                    F.struct(
                        F.lit(rule).alias("rule"),
                        F.col(column).alias("value"),
                        (pressure if rule == "cereals_3m" else F.lit(None).cast("boolean")).alias("fx_pressure"),
                    ),
                )
                for rule, column, cond in alert_rules()
            ]
        )
    )
    return fp.select(KEY, "month", F.explode(fired).alias("a")).select(KEY, "month", "a.*")


def alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert row per rule that fires in a panel month."""
    panel = aligned_monthly_panel(spark, tables_dir)
    fp = panel.withColumns(pct_change_columns()).withColumn("rainfall_anomaly", seasonal_anomaly("rainfall_mm"))
    return alerts_of(fp)


# ---------------------------------------------------------------- regimes

LEAD_WINDOW = 6


def month_calendar(areas: DataFrame, first, last) -> DataFrame:
    """Every (area, month start) from ``first`` to ``last`` inclusive."""
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month"))
    return areas.select(KEY).distinct().withColumn("month", F.explode(months))


def regime_summary_of(panel_flags: DataFrame, episodes: DataFrame, areas: DataFrame) -> DataFrame:
    """Duration, peak and early-warning lead of each episode for each area it applies to.

    Episodes are expanded to their months (plus the six before the start)
    and matched by equality on month; an episode without an area reaches
    every area through an area-by-month calendar covering the episode span,
    so no range or cross join is needed.
    """
    span = F.sequence(F.add_months("start_month", -LEAD_WINDOW), F.col("end_month"), F.expr("interval 1 month"))
    ep = episodes.select(
        F.col("area_id").alias("_ep_area"), "episode_id", "label", "start_month", "end_month",
        F.explode(span).alias("month"),
    )
    local = ep.where(F.col("_ep_area").isNotNull()).withColumnRenamed("_ep_area", KEY)
    shared = ep.where(F.col("_ep_area").isNull()).drop("_ep_area")
    bounds = episodes.where(F.col("area_id").isNull()).agg(
        F.min(F.add_months("start_month", -LEAD_WINDOW)).alias("lo"), F.max("end_month").alias("hi")
    ).first()
    if bounds["lo"] is None:
        rows = local
    else:
        cal = month_calendar(areas, bounds["lo"], bounds["hi"])
        spread = cal.join(shared, "month")
        rows = local.unionByName(spread.select(*local.columns))
    joined = rows.join(panel_flags, [KEY, "month"], "left")
    inside = F.col("month").between(F.col("start_month"), F.col("end_month"))
    any_flag = (F.col("fx_depreciation_flag") == 1) | (F.col("fuel_shock_flag") == 1) | (F.col("drought_flag") == 1)
    before = F.col("month") < F.col("start_month")
    value = F.when(inside, F.col("food_cpi_yoy"))
    summary = joined.groupBy(KEY, "episode_id", "label", "start_month", "end_month").agg(
        F.max(value).alias("peak_value"),
        F.min_by(
            F.when(value.isNotNull(), F.col("month")),
            F.when(value.isNotNull(), F.struct((-value).alias("v"), F.col("month").alias("m"))),
        ).alias("peak_month"),
        F.min(F.when(before & F.coalesce(any_flag, F.lit(False)), F.col("month"))).alias("_first_flag"),
    )
    return summary.select(
        KEY, "episode_id", "label",
        (months_between_starts(F.col("end_month"), F.col("start_month")) + 1).alias("duration_months"),
        "peak_month", "peak_value",
        months_between_starts(F.col("start_month"), F.col("_first_flag")).alias("lead_months"),
    )


def regime_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak, duration and early-warning lead of each stress episode of each area."""
    panel = aligned_monthly_panel(spark, tables_dir)
    fp = panel.withColumns(pct_change_columns()).withColumn("rainfall_anomaly", seasonal_anomaly("rainfall_mm"))
    flags = fp.withColumns(shock_flag_columns()).select(
        KEY, "month", "food_cpi_yoy", "fx_depreciation_flag", "fuel_shock_flag", "drought_flag"
    )
    return regime_summary_of(flags, table(spark, tables_dir, "episodes"), table(spark, tables_dir, "areas"))


# ---------------------------------------------------------------- parallel-market premium

# Percent premium of the parallel over the official rate that counts as
# pressure, and the consecutive months it must last to raise an alert.
PREMIUM_ALERT = 50.0
PREMIUM_MIN_MONTHS = 3


def parallel_premium_alerts_of(
    fx: DataFrame, threshold: float = PREMIUM_ALERT, min_months: int = PREMIUM_MIN_MONTHS
) -> DataFrame:
    """Runs of consecutive calendar months in which an area's parallel premium exceeds ``threshold``.

    The months above the threshold are numbered in order within each area;
    a calendar month index minus that number stays constant along an
    unbroken run, and a month without rates or at or below the threshold
    breaks it. Runs of at least ``min_months`` months are reported with
    their first and last month, length, peak and mean premium. The window
    holds one area's monthly rows, so it stays small whatever the data size.
    """
    above = fx.where(settled("parallel_premium") > threshold).select(KEY, "month", "parallel_premium")
    calendar_index = F.year("month") * 12 + F.month("month")
    runs = above.withColumn("_run", calendar_index - F.row_number().over(Window.partitionBy(KEY).orderBy("month")))
    summary = runs.groupBy(KEY, "_run").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count(F.lit(1)).cast("int").alias("months"),
        F.max("parallel_premium").alias("peak_premium"),
        F.avg("parallel_premium").alias("mean_premium"),
    )
    return summary.where(F.col("months") >= min_months).drop("_run")


def parallel_premium_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas whose parallel exchange-rate premium stays above 50% for three or more months running."""
    fx = fx_monthly(table(spark, tables_dir, "fx_rates"), table(spark, tables_dir, "areas"))
    return parallel_premium_alerts_of(fx)


# ---------------------------------------------------------------- forecasting views


def horizon3_model(fp: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(complete 3-month rows, per-area ridge coefficients fitted on all of them)."""
    rows = complete_rows(fp, (3,))
    coefs = fit_ridge(rows, [KEY], MODEL_FEATURES, "y", RIDGE_ALPHA)
    return rows, cut_lineage(coefs)


def status_snapshot_of(cpi: DataFrame, forecasts: DataFrame) -> DataFrame:
    observed = cpi.where(F.col("food_cpi_yoy").isNotNull())
    latest = observed.groupBy(KEY).agg(
        F.max("month").alias("latest_month"), F.max_by("food_cpi_yoy", "month").alias("latest_value")
    )
    history = (
        last_n_months(observed, "food_cpi_yoy", 24)
        .groupBy(KEY)
        .agg(F.sort_array(F.collect_list(F.struct(F.col("month"), F.col("food_cpi_yoy").alias("value")))).alias("history"))
    )
    fc = forecasts.groupBy(KEY).agg(
        F.max(F.when(F.col("horizon") == 3, F.col("forecast"))).alias("forecast_3m"),
        F.max(F.when(F.col("horizon") == 6, F.col("forecast"))).alias("forecast_6m"),
        F.max(F.when(F.col("horizon") == 3, F.col("risk_class"))).alias("risk_class_3m"),
    )
    return latest.join(fc, KEY, "left").join(history, KEY, "left").select(
        KEY, "latest_month", "latest_value", "forecast_3m", "forecast_6m", "risk_class_3m", "history"
    )


def status_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per area: latest inflation, 3- and 6-month forecasts, risk class, 24-month history."""
    fp = cut_lineage(feature_panel(spark, tables_dir))
    forecasts = latest_forecast_of(fp, complete_rows(fp))
    cpi = food_cpi_monthly(table(spark, tables_dir, "cpi_releases"))
    return status_snapshot_of(cpi, forecasts)


def permutation_importance_of(
    rows: DataFrame,
    coefs: DataFrame,
    window: int = PERMUTATION_WINDOW,
    repeats: int = PERMUTATION_REPEATS,
    seed: int = PERMUTATION_SEED,
) -> DataFrame:
    """Mean rise in MAE when one feature is shuffled among an area's latest ``window`` rows.

    The shuffle is a seeded hash order per (area, feature, repeat), applied by
    an equi-join on position. The model is linear, so a shuffled feature
    moves the prediction by w / sd times the change in its value.
    """
    recent = Window.partitionBy(KEY).orderBy(F.col("month").desc())
    scored = score_ridge(rows, coefs, [KEY], MODEL_FEATURES)
    win = scored.withColumn("_k", F.row_number().over(recent)).where(F.col("_k") <= window)
    win = win.withColumn("p", F.row_number().over(Window.partitionBy(KEY).orderBy("month")) - 1)
    cells = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for i, f in enumerate(MODEL_FEATURES)])
    long = win.select(KEY, "month", "p", "y", "prediction", F.explode(cells).alias("c")).select(
        KEY, "month", "p", "y", "prediction", "c.*"
    ).withColumn("r", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    order = Window.partitionBy(KEY, "feature", "r").orderBy(F.xxhash64(F.lit(seed), KEY, "feature", "r", "month"), "month")
    donors = long.withColumn("p", F.row_number().over(order) - 1).select(KEY, "feature", "r", "p", F.col("x").alias("x_new"))
    moved = long.join(donors, [KEY, "feature", "r", "p"]).join(coefs.select(KEY, "w", "sd"), KEY)
    delta = (F.col("w")[F.col("i")] / F.col("sd")[F.col("i")]) * (F.col("x_new") - F.col("x"))
    per_repeat = moved.withColumn("_pp", F.col("prediction") + delta).groupBy(KEY, "feature", "r").agg(
        F.avg(F.abs(F.col("_pp") - F.col("y"))).alias("_mae"),
        F.avg(F.abs(F.col("prediction") - F.col("y"))).alias("_base"),
    )
    return per_repeat.groupBy(KEY, "feature").agg(
        F.first("_base").alias("base_mae"), F.avg(F.col("_mae") - F.col("_base")).alias("importance")
    )


def permutation_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss of accuracy on each area's latest 36 complete months when one feature is shuffled."""
    fp = cut_lineage(feature_panel(spark, tables_dir))
    rows, coefs = horizon3_model(fp)
    return permutation_importance_of(rows, coefs)


# ---------------------------------------------------------------- scenarios

def scenario_definitions(scenarios: DataFrame) -> DataFrame:
    """One row per ``scenario`` with ``shocks``, a map from measure to combined multiplier.

    A row without a measure or multiplier shocks nothing.
    """
    shock = F.when(
        F.col("measure").isNotNull() & F.col("multiplier").isNotNull(), F.struct("measure", F.col("_product"))
    )
    combined = scenarios.select("scenario", "measure", "multiplier").distinct().groupBy("scenario", "measure").agg(
        F.product("multiplier").alias("_product"), F.max("multiplier").alias("multiplier")
    )
    return combined.groupBy("scenario").agg(F.map_from_entries(F.collect_list(shock)).alias("shocks"))


def scenario_forecast_of(fp: DataFrame, coefs: DataFrame, defs: DataFrame) -> DataFrame:
    """Re-score each area's latest feature-complete month under each scenario.

    Named measures are scaled in the origin month only; the percent changes,
    flags and rainfall anomaly of that month are recomputed from the scaled
    values against unscaled history and unscaled calendar-month means.
    """
    w = Window.partitionBy(KEY).orderBy("month")
    sources = sorted({src for src, _ in PCT_CHANGES.values()} | {"rainfall_mm"})
    bases = {f"_base_{out}": F.lag(src, k).over(w) for out, (src, k) in PCT_CHANGES.items()}
    with_bases = fp.withColumns(bases).withColumn(
        "_rain_mean", F.avg("rainfall_mm").over(Window.partitionBy(KEY, F.month("month")))
    )
    complete = F.lit(True)
    for f in MODEL_FEATURES:
        complete = complete & F.col(f).isNotNull()
    origins = with_bases.where(complete)
    latest = origins.groupBy(KEY).agg(F.max("month").alias("month"))
    origin_rows = origins.join(latest, [KEY, "month"])
    # The result holds every area under every scenario, so this product is the result itself.
    exploded = origin_rows.crossJoin(defs)
    shocked = {
        src: F.col(src) * F.coalesce(F.try_element_at("shocks", F.lit(src)), F.lit(1.0)) for src in sources if src in fp.columns
    }
    recomputed = {out: pct_change(shocked[src], F.col(f"_base_{out}")) for out, (src, _) in PCT_CHANGES.items()}
    anomaly = F.try_divide(shocked["rainfall_mm"] - F.col("_rain_mean"), F.when(F.col("_rain_mean") != 0, F.col("_rain_mean")))
    stage1 = exploded.withColumns({**shocked, **recomputed, "rainfall_anomaly": anomaly})
    stage2 = stage1.withColumns(
        {
            "fx_depreciation_flag": flag(settled("fx_chg_3m") > FX_SHOCK),
            "fuel_shock_flag": flag(settled("fuel_shock_3m") > FUEL_SHOCK),
            "drought_flag": flag(settled("rainfall_anomaly") < DROUGHT),
        }
    )
    scored = stage2.join(coefs.drop("n_train"), KEY).withColumn("forecast", ridge_prediction(MODEL_FEATURES))
    base = origin_rows.join(coefs.drop("n_train"), KEY).select(KEY, ridge_prediction(MODEL_FEATURES).alias("_baseline"))
    out = scored.join(base, KEY).withColumn("delta", F.col("forecast") - F.col("_baseline"))
    return out.select(
        KEY, "scenario", "forecast", "delta",
        F.when(F.col("delta") > 0, "up").otherwise("down").alias("direction"),
        risk_zone("forecast").alias("zone"),
        F.least(F.lit(100.0), F.col("forecast") / GAUGE_CEILING * 100).alias("gauge"),
    )


def scenario_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What-if forecasts of each area's latest month under shocks to raw measures."""
    fp = cut_lineage(feature_panel(spark, tables_dir))
    _, coefs = horizon3_model(fp)
    defs = scenario_definitions(table(spark, tables_dir, "scenarios"))
    return scenario_forecast_of(fp, coefs, defs)
