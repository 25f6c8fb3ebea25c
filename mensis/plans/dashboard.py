"""The publishing job: one dashboard record per area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mensis.operators.features import feature_panel
from mensis.operators.models import CLASSIFIER, fit_latest, latest_forecast_of
from mensis.operators.monitor import (
    permutation_importance_of,
    scenario_definitions,
    scenario_forecast_of,
    status_snapshot_of,
)
from mensis.operators.outlook import latest_risk_probability_of
from mensis.operators.panel import KEY
from mensis.operators.validation import complete_rows
from mensis.sources.documents import publish_documents, published_documents
from mensis.sources.monthly import food_cpi_monthly
from mensis.sources.tables import cut_lineage, new_work_dir, source_table, table

TOP_DRIVERS = 8
RECORD_SCHEMA = (
    "area_id bigint, latest_month date, latest_value double, forecast_3m double, forecast_6m double, risk_class_3m string, "
    "risk_probability double, scenarios map<string,double>, top_drivers map<string,double>, "
    "history array<struct<month:date,value:double>>"
)


def map_per_area(rows: DataFrame, name: str, value: str, output: str) -> DataFrame:
    """One map per area from the names and values of its rows."""
    return rows.groupBy(KEY).agg(F.map_from_entries(F.collect_list(F.struct(name, value))).alias(output))


def main_drivers(importances: DataFrame, k: int = TOP_DRIVERS) -> DataFrame:
    """The ``k`` most important features of each area, equal ones by name."""
    order = Window.partitionBy(KEY).orderBy(F.desc("importance"), "feature")
    return importances.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k).drop("_rank")


def dashboard_records(
    fp: DataFrame, cpi_releases: DataFrame, scenarios: DataFrame, rounds: int = CLASSIFIER["maxIter"]
) -> DataFrame:
    """Latest inflation, forecasts, surge chance, scenario forecasts, main drivers and history per area.

    One fit per area and horizon serves forecasts, scenarios and drivers, so
    the baseline scenario is the forecast itself. ``fp`` is read several
    times and should be materialised.
    """
    rows = complete_rows(fp)
    coefs = cut_lineage(fit_latest(rows))
    forecasts = cut_lineage(latest_forecast_of(fp, rows, coefs))
    in_3_months = F.col("horizon") == 3
    coefs_3m = coefs.where(in_3_months).drop("horizon")
    chance = latest_risk_probability_of(fp, rounds, (3,), forecasts.where(in_3_months)).select(
        KEY, F.col("probability").alias("risk_probability")
    )
    what_if = scenario_forecast_of(fp, coefs_3m, scenario_definitions(scenarios))
    drivers = main_drivers(permutation_importance_of(rows.where(in_3_months), coefs_3m))
    return (
        status_snapshot_of(food_cpi_monthly(cpi_releases), forecasts)
        .join(chance, KEY, "left")
        .join(map_per_area(what_if, "scenario", "forecast", "scenarios"), KEY, "left")
        .join(map_per_area(drivers, "feature", "importance", "top_drivers"), KEY, "left")
        .select(*[field.split()[0] for field in RECORD_SCHEMA.split(", ")])
    )


def publish_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish one JSON document per area and return the documents as readers get them."""
    path = new_work_dir(spark, "dashboard")
    fp = cut_lineage(feature_panel(spark, tables_dir))
    records = dashboard_records(fp, source_table(spark, tables_dir, "cpi_releases"), table(spark, tables_dir, "scenarios"))
    publish_documents(records, path)
    return published_documents(spark, path, RECORD_SCHEMA)
