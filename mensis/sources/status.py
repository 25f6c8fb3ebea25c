"""Load status of every panel source.

A source that fails to load (missing or unreadable table) is reported as not
loaded with zero rows; the other sources are still counted.
"""

from __future__ import annotations

from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mensis.operators.panel import fuel_monthly
from mensis.sources.monthly import fx_monthly, food_cpi_monthly, rainfall_monthly
from mensis.sources.quotes import clean_quotes
from mensis.sources.sheets import COMMODITY_SHEET, WORLD_FOOD_SHEET, data_lines
from mensis.sources.tables import table

STATUS_SCHEMA = "source string, loaded boolean, rows bigint, first_month date, last_month date"


def month_rows(name: str, monthly: DataFrame) -> DataFrame:
    """Status row of one source from its monthly rows (one per key and month)."""
    return monthly.agg(
        F.lit(name).alias("source"),
        (F.count(F.lit(1)) > 0).alias("loaded"),
        F.count(F.lit(1)).alias("rows"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    )


def source_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per panel source: loaded or not, monthly rows, first and last month.

    Each source is counted on its own, so one that is missing or cannot be
    read is reported and the others still count.
    """

    def t(name: str) -> DataFrame:
        return table(spark, tables_dir, name)

    builders: dict[str, Callable[[], DataFrame]] = {
        "food_cpi": lambda: food_cpi_monthly(t("cpi_releases")).select("month"),
        "fx": lambda: fx_monthly(t("fx_rates"), t("areas")).select("month"),
        "fuel": lambda: fuel_monthly(clean_quotes(t("price_quotes"))).select("month"),
        "rainfall": lambda: rainfall_monthly(t("rain_gauges")).select("month"),
        "world_food": lambda: data_lines(t("sheet_rows"), WORLD_FOOD_SHEET).select("month").distinct(),
        "commodities": lambda: data_lines(t("sheet_rows"), COMMODITY_SHEET).select("month").distinct(),
    }
    parts = []
    for name, build in builders.items():
        try:
            parts.append(tuple(month_rows(name, build()).first()))
        except (PySparkException, Py4JJavaError):
            parts.append((name, False, 0, None, None))
    return spark.createDataFrame(parts, STATUS_SCHEMA)
