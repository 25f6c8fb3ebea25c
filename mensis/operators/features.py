"""Derived columns of the monthly panel.

All shifts count rows of one area's series ordered by month. That equals
calendar months because the panel sits on a dense month spine, so always
align on the spine before deriving. Every window here shares the same
partitioning by area, so the panel is shuffled once for all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mensis.functions.columns import flag, pct_change, risk_class, risk_zone, settled, zone_excess
from mensis.operators.panel import KEY, aligned_monthly_panel, month_spine
from mensis.sources.tables import source_table, table

# Percent-change features: output -> (panel column, months back).
PCT_CHANGES = {
    "fx_chg_3m": ("fx_official", 3),
    "fx_chg_6m": ("fx_official", 6),
    "fuel_shock_3m": ("pms_price", 3),
    "diesel_shock_3m": ("diesel_price", 3),
    "fertilizer_shock_3m": ("urea_price_usd", 3),
    "global_food_shock_3m": ("world_food_index", 3),
    "cereals_shock_3m": ("cereals", 3),
    "oils_shock_3m": ("oils", 3),
    "wheat_mom_3m": ("wheat_price_usd", 3),
    "rice_mom_3m": ("rice_price_usd", 3),
    "maize_mom_3m": ("maize_price_usd", 3),
    "palm_oil_mom_3m": ("palm_oil_price_usd", 3),
}
CPI_LAGS = (1, 3, 6, 12)
HORIZONS = (3, 6)
# Shock thresholds: 3-month FX change above 10%, petrol change above 15%,
# rainfall anomaly below -0.20 (a fraction of the calendar-month mean).
FX_SHOCK, FUEL_SHOCK, DROUGHT = 10.0, 15.0, -0.20
PLANTING_MONTHS = (4, 5, 6)
HARVEST_MONTHS = (10, 11, 12)

# The 27 model features, in model order.
MODEL_FEATURES = [
    "food_cpi_lag1", "food_cpi_lag3", "food_cpi_lag6", "food_cpi_lag12", "food_cpi_mom",
    "fx_official", "fx_chg_3m", "fx_chg_6m", "fx_depreciation_flag",
    "pms_price", "diesel_price", "fuel_shock_3m", "diesel_shock_3m", "fuel_shock_flag",
    "world_food_index", "cereals", "oils", "global_food_shock_3m", "cereals_shock_3m", "oils_shock_3m",
    "rainfall_anomaly", "drought_flag",
    "month_of_year", "quarter", "planting_season", "harvest_season", "holiday_flag",
]


def series_window(keys: tuple[str, ...] = (KEY,)) -> Window:
    return Window.partitionBy(*keys).orderBy("month")


def pct_change_columns(keys: tuple[str, ...] = (KEY,)) -> dict[str, Column]:
    w = series_window(keys)
    return {
        out: pct_change(F.col(src), F.lag(src, k).over(w)) for out, (src, k) in PCT_CHANGES.items()
    }


def seasonal_anomaly(column: str, keys: tuple[str, ...] = (KEY,)) -> Column:
    """(x - m) / m with m the series' mean for the same calendar month, all years."""
    m = F.avg(column).over(Window.partitionBy(*keys, F.month("month")))
    return F.try_divide(F.col(column) - m, F.when(m != 0, m))


def cpi_lag_columns(target: str = "food_cpi_yoy", keys: tuple[str, ...] = (KEY,)) -> dict[str, Column]:
    w = series_window(keys)
    cols = {f"food_cpi_lag{k}": F.lag(target, k).over(w) for k in CPI_LAGS}
    cols["food_cpi_mom"] = F.col(target) - F.lag(target, 1).over(w)
    return cols


def lead_target_columns(target: str = "food_cpi_yoy", keys: tuple[str, ...] = (KEY,)) -> dict[str, Column]:
    w = series_window(keys)
    return {f"target_{h}m": F.lead(target, h).over(w) for h in HORIZONS}


def shock_flag_columns() -> dict[str, Column]:
    return {
        "fx_depreciation_flag": flag(settled("fx_chg_3m") > FX_SHOCK),
        "fuel_shock_flag": flag(settled("fuel_shock_3m") > FUEL_SHOCK),
        "drought_flag": flag(settled("rainfall_anomaly") < DROUGHT),
    }


def calendar_columns() -> dict[str, Column]:
    m = F.month("month")
    return {
        "month_of_year": m.cast("int"),
        "quarter": F.quarter("month").cast("int"),
        "planting_season": flag(m.isin(*PLANTING_MONTHS)),
        "harvest_season": flag(m.isin(*HARVEST_MONTHS)),
    }


def with_holiday_flag(frame: DataFrame, areas: DataFrame, holiday_months: DataFrame) -> DataFrame:
    """1 where the area's moving-holiday calendar falls in the row's month, else 0."""
    calendars = areas.select(KEY, "holiday_calendar")
    holidays = holiday_months.select(
        F.col("calendar").alias("holiday_calendar"),
        F.col("year").alias("_h_year"),
        F.col("month").alias("_h_month"),
    ).distinct()
    tagged = frame.join(calendars, KEY, "left").withColumns(
        {"_h_year": F.year("month"), "_h_month": F.month("month")}
    )
    joined = tagged.join(
        holidays.withColumn("_hit", F.lit(1)), ["holiday_calendar", "_h_year", "_h_month"], "left"
    )
    return joined.withColumn("holiday_flag", F.coalesce("_hit", F.lit(0)).cast("int")).drop(
        "holiday_calendar", "_h_year", "_h_month", "_hit"
    )


def with_features(
    panel: DataFrame, areas: DataFrame, holiday_months: DataFrame, keys: tuple[str, ...] = (KEY,)
) -> DataFrame:
    """The full feature panel: changes, anomaly, flags, lags, targets, class and calendar.

    ``keys`` tell one series from another where the panel holds several per area.
    """
    out = panel.withColumns(pct_change_columns(keys))
    out = out.withColumn("rainfall_anomaly", seasonal_anomaly("rainfall_mm", keys))
    out = out.withColumns(shock_flag_columns())
    out = out.withColumns(cpi_lag_columns(keys=keys))
    out = out.withColumns(lead_target_columns(keys=keys))
    out = out.withColumn("risk_class", risk_class("food_cpi_yoy"))
    out = out.withColumns(calendar_columns())
    return with_holiday_flag(out, areas, holiday_months)


def feature_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned panel plus every derived column (not cached)."""
    return with_features(
        aligned_monthly_panel(spark, tables_dir),
        table(spark, tables_dir, "areas"),
        source_table(spark, tables_dir, "holiday_months"),
    )


def price_pct_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent changes of prices and rates over 3 and 6 months."""
    panel = aligned_monthly_panel(spark, tables_dir)
    return panel.select(KEY, "month", *[c.alias(n) for n, c in pct_change_columns().items()])


def cpi_lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Food inflation 1, 3, 6 and 12 months earlier and its month-on-month difference."""
    panel = aligned_monthly_panel(spark, tables_dir).select(KEY, "month", "food_cpi_yoy")
    return panel.select(KEY, "month", *[c.alias(n) for n, c in cpi_lag_columns().items()])


def cpi_lead_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Food inflation 3 and 6 months after each month: the forecast targets."""
    panel = aligned_monthly_panel(spark, tables_dir).select(KEY, "month", "food_cpi_yoy")
    return panel.select(KEY, "month", *[c.alias(n) for n, c in lead_target_columns().items()])


def rainfall_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rainfall as a fraction above or below the area's same-calendar-month mean."""
    panel = aligned_monthly_panel(spark, tables_dir).select(KEY, "month", "rainfall_mm")
    return panel.select(KEY, "month", seasonal_anomaly("rainfall_mm").alias("rainfall_anomaly"))


def shock_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currency depreciation, petrol shock and drought flags (0/1, never null)."""
    panel = aligned_monthly_panel(spark, tables_dir).select(KEY, "month", "fx_official", "pms_price", "rainfall_mm")
    w = series_window()
    derived = panel.select(
        KEY,
        "month",
        pct_change(F.col("fx_official"), F.lag("fx_official", 3).over(w)).alias("fx_chg_3m"),
        pct_change(F.col("pms_price"), F.lag("pms_price", 3).over(w)).alias("fuel_shock_3m"),
        seasonal_anomaly("rainfall_mm").alias("rainfall_anomaly"),
    )
    return derived.select(KEY, "month", *[c.alias(n) for n, c in shock_flag_columns().items()])


def risk_class_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk class of each month's food inflation (exactly 15 and 25 are Elevated)."""
    panel = aligned_monthly_panel(spark, tables_dir).select(KEY, "month", "food_cpi_yoy")
    return panel.withColumn("risk_class", risk_class("food_cpi_yoy"))


def risk_zone_excess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting zone of each month (exactly 15 is Low) and the excess over its floor."""
    panel = aligned_monthly_panel(spark, tables_dir).select(KEY, "month", "food_cpi_yoy")
    return panel.select(
        KEY, "month", risk_zone("food_cpi_yoy").alias("zone"), zone_excess("food_cpi_yoy").alias("excess")
    )


def area_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return month_spine(table(spark, tables_dir, "areas").select(KEY))


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month number, quarter and planting/harvest season flags for every spine month."""
    return area_spine(spark, tables_dir).withColumns(calendar_columns())


def holiday_month_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 in the months where an area's moving holiday falls, else 0."""
    spine = area_spine(spark, tables_dir)
    flagged = with_holiday_flag(spine, table(spark, tables_dir, "areas"), source_table(spark, tables_dir, "holiday_months"))
    return flagged.select(KEY, "month", "holiday_flag")


def tag_episodes(spine: DataFrame, episodes: DataFrame) -> DataFrame:
    """Every (spine row, containing episode); months in no episode keep one null-tagged row.

    Episodes are expanded to their months and matched by equality, so there
    is no range or cross join. Episodes without an area apply to every area
    and match on the month alone.
    """
    months = episodes.select(
        F.col("area_id").alias("_ep_area"),
        "episode_id",
        "label",
        F.explode(F.sequence("start_month", "end_month", F.expr("interval 1 month"))).alias("month"),
    )
    local = months.where(F.col("_ep_area").isNotNull()).withColumnRenamed("_ep_area", KEY)
    shared = months.where(F.col("_ep_area").isNull()).drop("_ep_area")
    hits = spine.join(local, [KEY, "month"]).unionByName(spine.join(shared, ["month"]))
    tagged_keys = hits.select(KEY, "month").distinct()
    untagged = spine.join(tagged_keys, [KEY, "month"], "left_anti").withColumns(
        {"episode_id": F.lit(None).cast("bigint"), "label": F.lit(None).cast("string")}
    )
    return hits.select(KEY, "month", "episode_id", "label").unionByName(untagged.select(KEY, "month", "episode_id", "label"))


def episode_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each spine month labelled with every stress episode that contains it."""
    return tag_episodes(area_spine(spark, tables_dir), table(spark, tables_dir, "episodes"))
