"""The aligned monthly panel: one row per area and calendar month.

Every source is reduced to monthly rows first and only then joined to the
month spine, so the joins move one row per area and month, never raw
observations. Missing months stay null; nothing is filled here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mensis.sources.monthly import fx_monthly, food_cpi_monthly, rainfall_monthly
from mensis.functions.columns import strip
from mensis.sources.quotes import clean_quotes
from mensis.sources.sheets import WORLD_COLUMNS, world_monthly
from mensis.sources.tables import source_table, table

KEY = "area_id"
PANEL_START = "2010-01-01"
PANEL_END = "2024-12-01"

# The 14 measures of the aligned panel, in output order.
MEASURES = [
    "food_cpi_yoy", "fx_official", "pms_price", "diesel_price", "rainfall_mm",
    "world_food_index", "cereals", "oils", "wheat_price_usd", "rice_price_usd",
    "maize_price_usd", "palm_oil_price_usd", "urea_price_usd", "npk_price_usd",
]
PANEL_COLUMNS = [KEY, "month", *MEASURES]


def month_spine(keys: DataFrame, start: str = PANEL_START, end: str = PANEL_END) -> DataFrame:
    """Every month start from ``start`` to ``end`` inclusive for each distinct key row."""
    months = F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("interval 1 month"))
    return keys.distinct().withColumn("month", F.explode(months))


def in_span(df: DataFrame, start: str = PANEL_START, end: str = PANEL_END) -> DataFrame:
    return df.where(F.col("month").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))


FUELS = ("pms", "ago")


def fuel_monthly(quotes: DataFrame) -> DataFrame:
    """Monthly petrol (pms) and diesel (ago) prices per area from cleaned quotes."""
    fuel = quotes.where(F.col("commodity").isin(*FUELS))
    return fuel.groupBy(KEY, F.trunc("obs_date", "month").alias("month")).agg(
        F.avg(F.when(F.col("commodity") == "pms", F.col("price"))).alias("pms_price"),
        F.avg(F.when(F.col("commodity") == "ago", F.col("price"))).alias("diesel_price"),
    )


def align_sources(
    spine: DataFrame,
    keyed: list[DataFrame],
    by_month: list[DataFrame],
    start: str = PANEL_START,
    end: str = PANEL_END,
) -> DataFrame:
    """Left-join monthly sources onto the spine.

    ``keyed`` sources join on (area, month); ``by_month`` sources hold one row
    per calendar month and apply to every area. They are clipped to the span
    first, which bounds them by the number of months, so they are broadcast.
    """
    out = spine
    seen = set(spine.columns)
    for src in keyed + by_month:
        clash = (set(src.columns) - {KEY, "month"}) & seen
        if clash:
            raise ValueError(f"columns supplied twice: {sorted(clash)}")
        seen |= set(src.columns)
    for src in keyed:
        out = out.join(in_span(src, start, end), [KEY, "month"], "left")
    for src in by_month:
        out = out.join(F.broadcast(in_span(src, start, end)), ["month"], "left")
    return out


def build_aligned_panel(
    areas: DataFrame,
    quotes: DataFrame,
    fx_rates: DataFrame,
    rain_gauges: DataFrame,
    cpi_releases: DataFrame,
    sheet_rows: DataFrame,
    start: str = PANEL_START,
    end: str = PANEL_END,
) -> DataFrame:
    """The aligned panel from raw tables (``quotes`` already cleaned)."""
    spine = month_spine(areas.select(KEY), start, end)
    cpi = food_cpi_monthly(cpi_releases).select(KEY, "month", "food_cpi_yoy")
    fx = fx_monthly(fx_rates, areas).select(KEY, "month", "fx_official")
    fuel = fuel_monthly(quotes)
    rain = rainfall_monthly(rain_gauges).select(KEY, "month", "rainfall_mm")
    world = world_monthly(sheet_rows)
    panel = align_sources(spine, [cpi, fx, fuel, rain], [world], start, end)
    return panel.select(*PANEL_COLUMNS)


def load_panel_inputs(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The raw tables of the panel; a source that cannot be opened has no rows, only ``areas`` must exist."""
    names = ["fx_rates", "rain_gauges", "cpi_releases", "sheet_rows"]
    inputs = {name: source_table(spark, tables_dir, name) for name in names}
    inputs["areas"] = table(spark, tables_dir, "areas")
    quotes = source_table(spark, tables_dir, "price_quotes")
    inputs["quotes"] = clean_quotes(quotes.where(F.lower(strip("commodity")).isin(*FUELS)))
    return inputs


def aligned_monthly_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every monthly source aligned on a full month spine per area, 2010-01 to 2024-12."""
    return build_aligned_panel(**load_panel_inputs(spark, tables_dir))


def missing_profile_of(panel: DataFrame, columns: list[str] = MEASURES) -> DataFrame:
    """Percent of an area's rows where each column is null, gaps only."""
    stats = panel.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns],
    )
    long = stats.unpivot([KEY, "_rows"], columns, "column_name", "_missing")
    return long.where(F.col("_missing") > 0).select(
        KEY, "column_name", (F.col("_missing") * 100.0 / F.col("_rows")).alias("pct_missing")
    )


def missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of missing months per area and panel measure, gaps only."""
    return missing_profile_of(aligned_monthly_panel(spark, tables_dir))


def panel_summary_of(panel: DataFrame, target: str = "food_cpi_yoy") -> DataFrame:
    n_columns = len([c for c in panel.columns if c not in (KEY, "month")])
    return panel.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(n_columns).cast("int").alias("n_columns"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.min(F.when(F.col(target).isNotNull(), F.col("month"))).alias("first_target"),
        F.max(F.when(F.col(target).isNotNull(), F.col("month"))).alias("last_target"),
    )


def panel_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and span of each area's panel and of its observed target."""
    return panel_summary_of(aligned_monthly_panel(spark, tables_dir))


def seasonal_fill_of(
    panel: DataFrame, column: str = "rainfall_mm", baseline_start: str = "2010-01-01", baseline_end: str = "2020-12-01"
) -> DataFrame:
    """Extend a series past its last observation with baseline calendar-month means.

    Interior gaps are left alone; filled rows carry ``imputed = true``.
    """
    by_area = Window.partitionBy(KEY)
    by_calendar = Window.partitionBy(KEY, F.month("month"))
    in_base = F.col("month").between(F.to_date(F.lit(baseline_start)), F.to_date(F.lit(baseline_end)))
    last_seen = F.max(F.when(F.col(column).isNotNull(), F.col("month"))).over(by_area)
    base_mean = F.avg(F.when(in_base, F.col(column))).over(by_calendar)
    tail = last_seen.isNotNull() & (F.col("month") > last_seen)
    return panel.select(
        KEY,
        "month",
        F.when(tail, base_mean).otherwise(F.col(column)).alias(column),
        F.coalesce(tail, F.lit(False)).alias("imputed"),
    )


def seasonal_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rainfall extended past each area's last report with 2010-2020 calendar-month means."""
    panel = aligned_monthly_panel(spark, tables_dir).select(KEY, "month", "rainfall_mm")
    return seasonal_fill_of(panel)


def constant_backfill_of(
    panel: DataFrame, column: str = "pms_price", before: str = "2011-04-01", value: float = 65.0
) -> DataFrame:
    """Fill nulls before a cutoff month with a known value, flagging filled rows."""
    fill = (F.col("month") < F.to_date(F.lit(before))) & F.col(column).isNull()
    return panel.select(
        KEY,
        "month",
        F.when(fill, F.lit(value)).otherwise(F.col(column)).alias(column),
        fill.alias("filled"),
    )


def constant_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Petrol prices before April 2011 filled with the regulated 65.0 where missing."""
    panel = aligned_monthly_panel(spark, tables_dir).select(KEY, "month", "pms_price")
    return constant_backfill_of(panel)


def last_n_months(series: DataFrame, column: str, n: int = 24) -> DataFrame:
    """The latest ``n`` non-null rows per area; recency 1 is the newest."""
    w = Window.partitionBy(KEY).orderBy(F.col("month").desc())
    return (
        series.where(F.col(column).isNotNull())
        .withColumn("recency", F.row_number().over(w))
        .where(F.col("recency") <= n)
        .select(KEY, "month", column, F.col("recency").cast("int"))
    )


def last_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest 24 observed months of food inflation for each area."""
    cpi = food_cpi_monthly(table(spark, tables_dir, "cpi_releases")).select(KEY, "month", "food_cpi_yoy")
    return last_n_months(cpi, "food_cpi_yoy", 24)
