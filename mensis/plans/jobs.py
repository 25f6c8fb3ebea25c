"""End-to-end jobs that a scheduler runs; each writes its tables and returns a catalogue.

Each job builds its inputs once, cuts the lineage with a reliable
checkpoint in the shared folder, and derives every output from that copy,
so the raw sources are read and cleaned a single time per run. The
returned frame lists every table written, its location and its row count.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mensis.operators import models, monitor, stats, validation
from mensis.operators.features import with_features
from mensis.operators.panel import (
    KEY,
    build_aligned_panel,
    load_panel_inputs,
    missing_profile_of,
    panel_summary_of,
)
from mensis.sources.status import source_status
from mensis.sources.tables import cut_lineage, new_work_dir, source_table, table

CATALOGUE_SCHEMA = "table string, path string, rows bigint"


def write_tables(spark: SparkSession, out_dir: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Write each table as parquet under ``out_dir`` and list what was written."""
    rows = []
    for name, df in tables.items():
        path = os.path.join(out_dir, name)
        df.write.mode("overwrite").parquet(path)
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, CATALOGUE_SCHEMA)


def feature_panel_job(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(aligned panel, feature panel), both checkpointed once."""
    panel = cut_lineage(build_aligned_panel(**load_panel_inputs(spark, tables_dir)))
    fp = cut_lineage(
        with_features(panel, table(spark, tables_dir, "areas"), source_table(spark, tables_dir, "holiday_months"))
    )
    return panel, fp


def build_feature_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every source, align on the month spine, derive all features and write the panel.

    Writes the feature panel (partitioned by month), the source status, the
    missing-value profile and the panel summary.
    """
    out = new_work_dir(spark, "feature-panel")
    panel, fp = feature_panel_job(spark, tables_dir)
    fp.write.mode("overwrite").partitionBy("month").parquet(os.path.join(out, "feature_panel"))
    written = spark.read.parquet(os.path.join(out, "feature_panel"))
    catalogue = write_tables(
        spark, out,
        {
            "source_status": source_status(spark, tables_dir),
            "missing_profile": missing_profile_of(panel),
            "panel_summary": panel_summary_of(panel),
        },
    )
    head = spark.createDataFrame([("feature_panel", os.path.join(out, "feature_panel"), written.count())], CATALOGUE_SCHEMA)
    return head.unionByName(catalogue)


def exploration_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead-lag, correlation, persistence, driver, class and episode tables from one panel build."""
    out = new_work_dir(spark, "exploration")
    panel, fp = feature_panel_job(spark, tables_dir)
    areas = table(spark, tables_dir, "areas")
    xcorr = cut_lineage(stats.cross_correlation_of(fp, areas))
    leads = stats.best_lead_of(xcorr)
    acf = cut_lineage(stats.autocorrelation_of(panel.select(KEY, "month", "food_cpi_yoy")))
    drivers = cut_lineage(stats.driver_regression_of(fp))
    peaks = stats.series_peak_of(panel)
    flags = fp.select(KEY, "month", "food_cpi_yoy", "fx_depreciation_flag", "fuel_shock_flag", "drought_flag")
    return write_tables(
        spark, out,
        {
            "cross_correlation": xcorr,
            "best_lead": leads,
            "best_strict_lead": stats.best_strict_lead_of(xcorr),
            "driver_stability": stats.driver_stability_of(fp, areas),
            "rank_indicators": stats.rank_indicators_of(leads),
            "correlation_matrix": stats.correlation_matrix_of(fp),
            "autocorrelation": acf,
            "acf_half_life": stats.acf_half_life_of(acf),
            "driver_regression": drivers,
            "correlation_significance": stats.correlation_significance_of(drivers),
            "trend_line": stats.trend_line_of(drivers),
            "class_distribution": stats.class_distribution_of(panel),
            "series_peak": peaks,
            "report_labels": stats.report_labels_of(peaks),
            "regime_summary": monitor.regime_summary_of(flags, table(spark, tables_dir, "episodes"), areas),
        },
    )


def model_evaluation_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest four forecasters at two horizons, score, explain, estimate risk and forecast."""
    out = new_work_dir(spark, "evaluation")
    _, fp = feature_panel_job(spark, tables_dir)
    rows = cut_lineage(validation.complete_rows(fp))
    preds = {
        "ar": cut_lineage(models.ar_forecast_of(rows)),
        "ridge": cut_lineage(models.ridge_backtest_of(rows)),
        **{name: cut_lineage(p) for name, p in models.pooled_tree_backtests(rows).items()},
    }
    protocols = {"ar": "holdout", "ridge": "walk_forward", "forest": "walk_forward", "boosting": "walk_forward"}
    board = cut_lineage(models.leaderboard(preds, protocols))
    models.write_leaderboard(board, os.path.join(out, "leaderboard.csv"))
    importances = cut_lineage(models.impurity_importance_of(rows.where(F.col("horizon") == 3)))
    h3, coefs = monitor.horizon3_model(fp)
    forecasts = cut_lineage(models.latest_forecast_of(fp, rows))
    tables = {f"{name}_predictions": p for name, p in preds.items()}
    tables.update(
        {
            "leaderboard": board,
            "best_model": models.best_model_of(board),
            "impurity_importance": importances,
            "top_features": models.top_features_of(importances),
            "permutation_importance": monitor.permutation_importance_of(h3, coefs),
            "risk_probability": models.risk_probability_of(rows.where(F.col("horizon") == 3)),
            "latest_forecast": forecasts,
            "scenario_forecast": monitor.scenario_forecast_of(
                fp, coefs, monitor.scenario_definitions(table(spark, tables_dir, "scenarios"))
            ),
            "alerts": monitor.alerts_of(fp),
        }
    )
    return write_tables(spark, out, tables)
