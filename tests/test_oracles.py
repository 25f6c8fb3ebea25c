"""Each query against an independent DuckDB statement of what it returns.

Runs on the smallest scale and on the copy with nulls, repeated rows and
repeated keys.
"""

import pytest

from mensis.operators import features, monitor, oracle_sql as psql, outlook, panel, prices, stats, validation
from mensis.sources import monthly, oracle_sql as ssql, quotes, sheets, status, store
from mensis.streaming import feeds
from tests.compare import assert_same_rows, duck_over
from tests.conftest import data_dir

CASES = [
    (quotes.ingest_price_quotes, ssql.INGEST_PRICE_QUOTES_SQL),
    (quotes.quote_quarantine, ssql.QUOTE_QUARANTINE_SQL),
    (quotes.monthly_prices, ssql.MONTHLY_PRICES_SQL),
    (quotes.quotes_in_window, ssql.QUOTES_IN_WINDOW_SQL),
    (quotes.late_quote_profile, ssql.LATE_QUOTE_PROFILE_SQL),
    (monthly.ingest_fx_rates, ssql.INGEST_FX_RATES_SQL),
    (monthly.ingest_rainfall, ssql.INGEST_RAINFALL_SQL),
    (monthly.ingest_food_cpi, ssql.INGEST_FOOD_CPI_SQL),
    (sheets.ingest_world_sheets, ssql.INGEST_WORLD_SHEETS_SQL),
    (status.source_status, ssql.SOURCE_STATUS_SQL),
    (prices.local_price_inflation, ssql.LOCAL_PRICE_INFLATION_SQL),
    (prices.quote_gap_months, ssql.QUOTE_GAP_MONTHS_SQL),
    (prices.local_price_shocks, ssql.LOCAL_PRICE_SHOCKS_SQL),
    (prices.price_typo_screen, ssql.PRICE_TYPO_SCREEN_SQL),
    (outlook.alert_scorecard, psql.ALERT_SCORECARD_SQL),
    (store.panel_roundtrip, psql.ALIGNED_MONTHLY_PANEL_SQL),
    (store.restart_quote_ingest, ssql.INGEST_PRICE_QUOTES_SQL),
    (feeds.stream_monthly_prices, ssql.STREAM_MONTHLY_PRICES_SQL),
    (feeds.stream_fx_jump_alerts, ssql.STREAM_FX_JUMP_ALERTS_SQL),
    (panel.aligned_monthly_panel, psql.ALIGNED_MONTHLY_PANEL_SQL),
    (panel.missing_profile, psql.MISSING_PROFILE_SQL),
    (panel.panel_summary, psql.PANEL_SUMMARY_SQL),
    (panel.seasonal_fill, psql.SEASONAL_FILL_SQL),
    (panel.constant_backfill, psql.CONSTANT_BACKFILL_SQL),
    (panel.last_months, psql.LAST_MONTHS_SQL),
    (features.price_pct_changes, psql.PRICE_PCT_CHANGES_SQL),
    (features.cpi_lag_features, psql.CPI_LAG_FEATURES_SQL),
    (features.cpi_lead_targets, psql.CPI_LEAD_TARGETS_SQL),
    (features.rainfall_anomaly, psql.RAINFALL_ANOMALY_SQL),
    (features.shock_flags, psql.SHOCK_FLAGS_SQL),
    (features.risk_class_months, psql.RISK_CLASS_MONTHS_SQL),
    (features.risk_zone_excess, psql.RISK_ZONE_EXCESS_SQL),
    (features.calendar_features, psql.CALENDAR_FEATURES_SQL),
    (features.holiday_month_flags, psql.HOLIDAY_MONTH_FLAGS_SQL),
    (features.episode_tags, psql.EPISODE_TAGS_SQL),
    (stats.cross_correlation, psql.CROSS_CORRELATION_SQL),
    (stats.best_lead, psql.BEST_LEAD_SQL),
    (stats.best_strict_lead, psql.BEST_STRICT_LEAD_SQL),
    (stats.rank_indicators, psql.RANK_INDICATORS_SQL),
    (stats.correlation_matrix, psql.CORRELATION_MATRIX_SQL),
    (stats.autocorrelation, psql.AUTOCORRELATION_SQL),
    (stats.acf_half_life, psql.ACF_HALF_LIFE_SQL),
    (stats.driver_regression, psql.DRIVER_REGRESSION_SQL),
    (stats.driver_stability, psql.DRIVER_STABILITY_SQL),
    (stats.trend_line, psql.TREND_LINE_SQL),
    (stats.class_distribution, psql.CLASS_DISTRIBUTION_SQL),
    (stats.series_peak, psql.SERIES_PEAK_SQL),
    (stats.report_labels, psql.REPORT_LABELS_SQL),
    (validation.complete_cases_by_horizon, psql.COMPLETE_CASES_BY_HORIZON_SQL),
    (validation.holdout_split, psql.HOLDOUT_SPLIT_SQL),
    (validation.walk_forward_folds, psql.WALK_FORWARD_FOLDS_SQL),
    (validation.lag_matrix, psql.LAG_MATRIX_SQL),
    (validation.standardize_folds, psql.STANDARDIZE_FOLDS_SQL),
    (validation.naive_forecast_metrics, psql.NAIVE_FORECAST_METRICS_SQL),
    (validation.naive_forecast_errors, psql.NAIVE_FORECAST_ERRORS_SQL),
    (monitor.alerts, psql.ALERTS_SQL),
    (monitor.regime_summary, psql.REGIME_SUMMARY_SQL),
    (monitor.parallel_premium_alerts, psql.PARALLEL_PREMIUM_ALERTS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request):
    folder = data_dir(request.param)
    return folder, duck_over(folder)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, scale, query, sql):
    folder, con = scale
    assert_same_rows(query(spark, folder), con, sql)
