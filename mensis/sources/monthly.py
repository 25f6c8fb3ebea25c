"""Monthly series from the exchange-rate, rainfall and inflation feeds.

Each reader removes whole-row repeats, parses the feed's own date spelling,
reads numbers as plain decimals and averages per calendar month. Months
without any row get no row here; the month spine supplies them later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mensis.functions.columns import month_start, nan_to_null, plain_decimal, read_date, strip
from mensis.sources.tables import table

# Day spellings of an exchange-rate quote; two-digit years mean 20yy.
FX_DATE_FORMATS = ["yyyy-MM-dd", "yy-MM-dd"]
# Month spellings of a statistical release's reference period.
CPI_PERIOD_FORMATS = ["yyyy-MM-dd", "yyyy-MM"]


def fx_quotes(fx_rates: DataFrame) -> DataFrame:
    """Distinct exchange-rate quotes with their month, rate and lower-case type."""
    return (
        fx_rates.select("currency_code", "rate_date", "rate_text", "rate_type", "published_at")
        .dropDuplicates()
        .select(
            "currency_code",
            month_start(read_date("rate_date", FX_DATE_FORMATS)).alias("month"),
            plain_decimal("rate_text").alias("rate"),
            F.lower(strip("rate_type")).alias("rate_type"),
            "published_at",
        )
        .where(F.col("month").isNotNull())
    )


def fx_monthly(fx_rates: DataFrame, areas: DataFrame) -> DataFrame:
    """Official and parallel rate per area and month.

    Rates are averaged per currency first, then spread to every area using
    that currency, so the join moves monthly rows rather than raw quotes.
    """
    rates = fx_quotes(fx_rates)
    per_currency = rates.groupBy("currency_code", "month").agg(
        F.avg(F.when(F.col("rate_type") == "official", F.col("rate"))).alias("fx_official"),
        F.avg(F.when(F.col("rate_type") == "parallel", F.col("rate"))).alias("fx_parallel"),
    )
    area_currency = areas.select("area_id", "currency_code")
    joined = per_currency.join(area_currency, "currency_code")
    premium = (F.try_divide(F.col("fx_parallel"), F.when(F.col("fx_official") != 0, F.col("fx_official"))) - 1) * 100
    return joined.select(
        "area_id", "month", "fx_official", "fx_parallel", premium.alias("parallel_premium")
    )


def rain_readings(rain_gauges: DataFrame) -> DataFrame:
    """Distinct station reports with their month and rainfall in mm; every quality flag is kept."""
    rows = rain_gauges.select("station_id", "area_id", "reading_date", "rainfall_mm", "quality").dropDuplicates()
    return rows.select(
        "area_id", "station_id", month_start("reading_date").alias("month"), nan_to_null("rainfall_mm").alias("mm"), "reading_date"
    )


def rainfall_monthly(rain_gauges: DataFrame) -> DataFrame:
    """Mean station rainfall per area and month."""
    return (
        rain_readings(rain_gauges)
        .groupBy("area_id", "month")
        .agg(
            F.avg("mm").alias("rainfall_mm"),
            F.count_distinct(F.when(F.col("mm").isNotNull(), F.col("station_id"))).alias("n_stations"),
        )
    )


def cpi_figures(cpi_releases: DataFrame) -> DataFrame:
    """Distinct released inflation figures with their reference month."""
    rows = cpi_releases.select("area_id", "period", "food_cpi_yoy", "headline_cpi_yoy", "released_on").dropDuplicates()
    return rows.select(
        "area_id",
        month_start(read_date("period", CPI_PERIOD_FORMATS)).alias("month"),
        plain_decimal("food_cpi_yoy").alias("food_cpi_yoy"),
        plain_decimal("headline_cpi_yoy").alias("headline_cpi_yoy"),
        "released_on",
    ).where(F.col("month").isNotNull())


def food_cpi_monthly(cpi_releases: DataFrame) -> DataFrame:
    """Food and headline inflation per area and reference month."""
    return (
        cpi_figures(cpi_releases)
        .groupBy("area_id", "month")
        .agg(
            F.avg("food_cpi_yoy").alias("food_cpi_yoy"),
            F.avg("headline_cpi_yoy").alias("headline_cpi_yoy"),
            F.max("released_on").alias("released_on"),
        )
    )


def ingest_fx_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly official and parallel exchange rates per area, with the parallel premium."""
    return fx_monthly(table(spark, tables_dir, "fx_rates"), table(spark, tables_dir, "areas"))


def ingest_rainfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly rainfall per area from station reports."""
    return rainfall_monthly(table(spark, tables_dir, "rain_gauges"))


def ingest_food_cpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly food and headline inflation per area from raw releases."""
    return food_cpi_monthly(table(spark, tables_dir, "cpi_releases"))
