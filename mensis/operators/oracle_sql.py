"""Reference SQL (DuckDB dialect) for the panel, its features and the panel reports.

Built on the source fragments, so each constant is a complete query over
the raw tables registered as views under their own names.
"""

from mensis.sources.oracle_sql import (
    CLEAN_QUOTES_CTE,
    CPI_MONTHLY_CTE,
    FX_MONTHLY_CTE,
    RAIN_MONTHLY_CTE,
    WORLD_MONTHLY_CTE,
)

SPINE_CTE = """
spine AS (
  SELECT a.area_id, CAST(t.m AS DATE) AS month
  FROM (SELECT DISTINCT area_id FROM areas) a,
       generate_series(TIMESTAMP '2010-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) t(m)
)
"""

ALIGNED_PANEL_CTE = f"""
{CLEAN_QUOTES_CTE}, {FX_MONTHLY_CTE}, {RAIN_MONTHLY_CTE}, {CPI_MONTHLY_CTE}, {WORLD_MONTHLY_CTE}, {SPINE_CTE},
fuel_monthly AS (
  SELECT area_id, CAST(date_trunc('month', obs_date) AS DATE) AS month,
         avg(price) FILTER (WHERE commodity = 'pms') AS pms_price,
         avg(price) FILTER (WHERE commodity = 'ago') AS diesel_price
  FROM clean_quotes WHERE commodity IN ('pms', 'ago') GROUP BY ALL
),
panel AS (
  SELECT s.area_id, s.month, c.food_cpi_yoy, f.fx_official, u.pms_price, u.diesel_price, r.rainfall_mm,
         w.world_food_index, w.cereals, w.oils, w.wheat_price_usd, w.rice_price_usd, w.maize_price_usd,
         w.palm_oil_price_usd, w.urea_price_usd, w.npk_price_usd
  FROM spine s
  LEFT JOIN cpi_monthly c ON c.area_id = s.area_id AND c.month = s.month
  LEFT JOIN fx_monthly f ON f.area_id = s.area_id AND f.month = s.month
  LEFT JOIN fuel_monthly u ON u.area_id = s.area_id AND u.month = s.month
  LEFT JOIN rain_monthly r ON r.area_id = s.area_id AND r.month = s.month
  LEFT JOIN world_monthly w ON w.month = s.month
)
"""

ALIGNED_MONTHLY_PANEL_SQL = f"WITH {ALIGNED_PANEL_CTE} SELECT * FROM panel"

FEATURES_CTE = f"""
{ALIGNED_PANEL_CTE},
derived AS (
  SELECT *,
    (fx_official / NULLIF(lag(fx_official, 3) OVER w, 0) - 1) * 100 AS fx_chg_3m,
    (fx_official / NULLIF(lag(fx_official, 6) OVER w, 0) - 1) * 100 AS fx_chg_6m,
    (pms_price / NULLIF(lag(pms_price, 3) OVER w, 0) - 1) * 100 AS fuel_shock_3m,
    (diesel_price / NULLIF(lag(diesel_price, 3) OVER w, 0) - 1) * 100 AS diesel_shock_3m,
    (urea_price_usd / NULLIF(lag(urea_price_usd, 3) OVER w, 0) - 1) * 100 AS fertilizer_shock_3m,
    (world_food_index / NULLIF(lag(world_food_index, 3) OVER w, 0) - 1) * 100 AS global_food_shock_3m,
    (cereals / NULLIF(lag(cereals, 3) OVER w, 0) - 1) * 100 AS cereals_shock_3m,
    (oils / NULLIF(lag(oils, 3) OVER w, 0) - 1) * 100 AS oils_shock_3m,
    (wheat_price_usd / NULLIF(lag(wheat_price_usd, 3) OVER w, 0) - 1) * 100 AS wheat_mom_3m,
    (rice_price_usd / NULLIF(lag(rice_price_usd, 3) OVER w, 0) - 1) * 100 AS rice_mom_3m,
    (maize_price_usd / NULLIF(lag(maize_price_usd, 3) OVER w, 0) - 1) * 100 AS maize_mom_3m,
    (palm_oil_price_usd / NULLIF(lag(palm_oil_price_usd, 3) OVER w, 0) - 1) * 100 AS palm_oil_mom_3m,
    (rainfall_mm - avg(rainfall_mm) OVER (PARTITION BY area_id, month(month)))
      / NULLIF(avg(rainfall_mm) OVER (PARTITION BY area_id, month(month)), 0) AS rainfall_anomaly,
    lag(food_cpi_yoy, 1) OVER w AS food_cpi_lag1,
    lag(food_cpi_yoy, 3) OVER w AS food_cpi_lag3,
    lag(food_cpi_yoy, 6) OVER w AS food_cpi_lag6,
    lag(food_cpi_yoy, 12) OVER w AS food_cpi_lag12,
    food_cpi_yoy - lag(food_cpi_yoy, 1) OVER w AS food_cpi_mom,
    lead(food_cpi_yoy, 3) OVER w AS target_3m,
    lead(food_cpi_yoy, 6) OVER w AS target_6m
  FROM panel
  WINDOW w AS (PARTITION BY area_id ORDER BY month)
),
features AS (
  SELECT *,
    CASE WHEN round(fx_chg_3m, 9) > 10.0::DOUBLE THEN 1 ELSE 0 END AS fx_depreciation_flag,
    CASE WHEN round(fuel_shock_3m, 9) > 15.0::DOUBLE THEN 1 ELSE 0 END AS fuel_shock_flag,
    CASE WHEN round(rainfall_anomaly, 9) < -0.2::DOUBLE THEN 1 ELSE 0 END AS drought_flag
  FROM derived
)
"""

PRICE_PCT_CHANGES_SQL = f"""
WITH {FEATURES_CTE}
SELECT area_id, month, fx_chg_3m, fx_chg_6m, fuel_shock_3m, diesel_shock_3m, fertilizer_shock_3m,
       global_food_shock_3m, cereals_shock_3m, oils_shock_3m, wheat_mom_3m, rice_mom_3m, maize_mom_3m, palm_oil_mom_3m
FROM features
"""

CPI_LAG_FEATURES_SQL = f"""
WITH {FEATURES_CTE}
SELECT area_id, month, food_cpi_lag1, food_cpi_lag3, food_cpi_lag6, food_cpi_lag12, food_cpi_mom FROM features
"""

CPI_LEAD_TARGETS_SQL = f"WITH {FEATURES_CTE} SELECT area_id, month, target_3m, target_6m FROM features"

RAINFALL_ANOMALY_SQL = f"WITH {FEATURES_CTE} SELECT area_id, month, rainfall_anomaly FROM features"

SHOCK_FLAGS_SQL = f"""
WITH {FEATURES_CTE} SELECT area_id, month, fx_depreciation_flag, fuel_shock_flag, drought_flag FROM features
"""

RISK_CLASS_MONTHS_SQL = f"""
WITH {ALIGNED_PANEL_CTE}
SELECT area_id, month, food_cpi_yoy,
  CASE WHEN round(food_cpi_yoy, 9) < 15 THEN 'Low' WHEN round(food_cpi_yoy, 9) <= 25 THEN 'Elevated' WHEN round(food_cpi_yoy, 9) > 25 THEN 'High' END AS risk_class
FROM panel
"""

RISK_ZONE_EXCESS_SQL = f"""
WITH {ALIGNED_PANEL_CTE}
SELECT area_id, month,
  CASE WHEN round(food_cpi_yoy, 9) <= 15 THEN 'Low' WHEN round(food_cpi_yoy, 9) <= 25 THEN 'Elevated' WHEN round(food_cpi_yoy, 9) > 25 THEN 'High' END AS zone,
  CASE WHEN round(food_cpi_yoy, 9) > 25 THEN food_cpi_yoy - 25 WHEN round(food_cpi_yoy, 9) > 15 THEN food_cpi_yoy - 15 END AS excess
FROM panel
"""

CALENDAR_FEATURES_SQL = f"""
WITH {SPINE_CTE}
SELECT area_id, month, month(month) AS month_of_year, quarter(month) AS quarter,
  CASE WHEN month(month) BETWEEN 4 AND 6 THEN 1 ELSE 0 END AS planting_season,
  CASE WHEN month(month) BETWEEN 10 AND 12 THEN 1 ELSE 0 END AS harvest_season
FROM spine
"""

HOLIDAY_MONTH_FLAGS_SQL = f"""
WITH {SPINE_CTE}
SELECT s.area_id, s.month,
  CASE WHEN EXISTS (SELECT 1 FROM holiday_months h WHERE h.calendar = a.holiday_calendar
                    AND h.year = year(s.month) AND h.month = month(s.month)) THEN 1 ELSE 0 END AS holiday_flag
FROM spine s JOIN areas a ON a.area_id = s.area_id
"""

EPISODE_TAGS_SQL = f"""
WITH {SPINE_CTE}
SELECT s.area_id, s.month, e.episode_id, e.label
FROM spine s LEFT JOIN episodes e
  ON (e.area_id = s.area_id OR e.area_id IS NULL) AND s.month BETWEEN e.start_month AND e.end_month
"""

MISSING_PROFILE_SQL = f"""
WITH {ALIGNED_PANEL_CTE},
long AS (
  SELECT * FROM panel UNPIVOT INCLUDE NULLS (v FOR column_name IN (food_cpi_yoy, fx_official, pms_price, diesel_price,
    rainfall_mm, world_food_index, cereals, oils, wheat_price_usd, rice_price_usd, maize_price_usd, palm_oil_price_usd,
    urea_price_usd, npk_price_usd))
)
SELECT area_id, column_name, 100.0 * count(*) FILTER (WHERE v IS NULL) / count(*) AS pct_missing
FROM long GROUP BY ALL HAVING count(*) FILTER (WHERE v IS NULL) > 0
"""

PANEL_SUMMARY_SQL = f"""
WITH {ALIGNED_PANEL_CTE}
SELECT area_id, count(*) AS n_rows, 14 AS n_columns, min(month) AS first_month, max(month) AS last_month,
  min(month) FILTER (WHERE food_cpi_yoy IS NOT NULL) AS first_target,
  max(month) FILTER (WHERE food_cpi_yoy IS NOT NULL) AS last_target
FROM panel GROUP BY area_id
"""

SEASONAL_FILL_SQL = f"""
WITH {ALIGNED_PANEL_CTE},
marked AS (
  SELECT area_id, month, rainfall_mm,
    max(CASE WHEN rainfall_mm IS NOT NULL THEN month END) OVER (PARTITION BY area_id) AS last_seen,
    avg(CASE WHEN month BETWEEN DATE '2010-01-01' AND DATE '2020-12-01' THEN rainfall_mm END)
      OVER (PARTITION BY area_id, month(month)) AS base_mean
  FROM panel
)
SELECT area_id, month,
  CASE WHEN last_seen IS NOT NULL AND month > last_seen THEN base_mean ELSE rainfall_mm END AS rainfall_mm,
  COALESCE(last_seen IS NOT NULL AND month > last_seen, false) AS imputed
FROM marked
"""

CONSTANT_BACKFILL_SQL = f"""
WITH {ALIGNED_PANEL_CTE}
SELECT area_id, month,
  CASE WHEN month < DATE '2011-04-01' AND pms_price IS NULL THEN 65.0 ELSE pms_price END AS pms_price,
  (month < DATE '2011-04-01' AND pms_price IS NULL) AS filled
FROM panel
"""

LAST_MONTHS_SQL = f"""
WITH {CPI_MONTHLY_CTE},
ranked AS (
  SELECT area_id, month, food_cpi_yoy, row_number() OVER (PARTITION BY area_id ORDER BY month DESC) AS recency
  FROM cpi_monthly WHERE food_cpi_yoy IS NOT NULL
)
SELECT area_id, month, food_cpi_yoy, CAST(recency AS INTEGER) AS recency FROM ranked WHERE recency <= 24
"""

# Indicators screened for lead-lag correlation, in ranking tie order.
_INDICATORS = [
    "fx_official", "fx_chg_3m", "pms_price", "diesel_price", "fuel_shock_3m", "world_food_index",
    "cereals", "oils", "global_food_shock_3m", "rainfall_mm", "rainfall_anomaly",
]
_MATRIX = [
    "food_cpi_yoy", "fx_official", "fx_chg_3m", "fx_chg_6m", "pms_price", "diesel_price", "fuel_shock_3m",
    "world_food_index", "cereals", "oils", "global_food_shock_3m", "rainfall_mm", "rainfall_anomaly",
    "food_cpi_lag1", "food_cpi_lag3", "food_cpi_lag6",
]
_DRIVERS = ["fx_chg_3m", "fuel_shock_3m", "global_food_shock_3m", "rainfall_anomaly", "fx_chg_6m", "cereals_shock_3m"]

CROSS_CORRELATION_CTE = f"""
{FEATURES_CTE},
xc_long AS (
  SELECT area_id, month, y, indicator, x FROM (
    SELECT area_id, month, food_cpi_yoy AS y, {", ".join(_INDICATORS)} FROM features
  ) UNPIVOT (x FOR indicator IN ({", ".join(_INDICATORS)}))
  WHERE y IS NOT NULL AND x IS NOT NULL
),
xc_pos AS (
  SELECT *, row_number() OVER (PARTITION BY area_id, indicator ORDER BY month) - 1 AS p FROM xc_long
),
xc_lags AS (SELECT CAST(range AS INTEGER) AS lag FROM range(-6, 13)),
xc_pairs AS (
  SELECT a.area_id, a.indicator, l.lag, a.y, b.x
  FROM xc_pos a CROSS JOIN xc_lags l
  JOIN xc_pos b ON b.area_id = a.area_id AND b.indicator = a.indicator AND b.p = a.p + l.lag
),
xc_stats AS (
  SELECT area_id, indicator, lag, count(*) AS n_pairs,
    CASE WHEN count(*) >= 20 AND var_pop(y) > 0 AND var_pop(x) > 0 THEN greatest(-1.0, least(1.0, corr(y, x))) END AS r
  FROM xc_pairs GROUP BY ALL
),
xc_grid AS (
  SELECT a.area_id, i.indicator, l.lag
  FROM (SELECT DISTINCT area_id FROM areas) a
  CROSS JOIN (SELECT unnest([{", ".join(repr(i) for i in _INDICATORS)}]) AS indicator) i
  CROSS JOIN xc_lags l
),
cross_correlation AS (
  SELECT g.area_id, g.indicator, g.lag, COALESCE(s.n_pairs, 0) AS n_pairs, s.r
  FROM xc_grid g LEFT JOIN xc_stats s USING (area_id, indicator, lag)
),
best_lead AS (
  SELECT area_id, indicator, lag AS best_lag, r FROM (
    SELECT *, row_number() OVER (PARTITION BY area_id, indicator ORDER BY abs(r) DESC, lag ASC) AS k
    FROM cross_correlation WHERE lag BETWEEN -6 AND 0 AND r IS NOT NULL
  ) WHERE k = 1
)
"""

CROSS_CORRELATION_SQL = f"WITH {CROSS_CORRELATION_CTE} SELECT * FROM cross_correlation"

BEST_LEAD_SQL = f"WITH {CROSS_CORRELATION_CTE} SELECT * FROM best_lead"

BEST_STRICT_LEAD_SQL = f"""
WITH {CROSS_CORRELATION_CTE}
SELECT area_id, indicator, lag AS best_lag, r FROM (
  SELECT *, row_number() OVER (PARTITION BY area_id, indicator ORDER BY abs(r) DESC, r DESC, lag DESC) AS k
  FROM cross_correlation WHERE lag BETWEEN -6 AND -1 AND r IS NOT NULL
) WHERE k = 1
"""

RANK_INDICATORS_SQL = f"""
WITH {CROSS_CORRELATION_CTE},
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY area_id ORDER BY abs(r) DESC,
    list_position([{", ".join(repr(i) for i in _INDICATORS)}], indicator)) AS INTEGER) AS rank
  FROM best_lead
)
SELECT area_id, rank, indicator, best_lag, r, CASE WHEN best_lag < 0 THEN 'leads' ELSE 'lags' END AS direction
FROM ranked WHERE rank <= 8
"""

_MATRIX_CELLS = ", ".join(
    f"{{'col_a': '{a}', 'col_b': '{b}', 'xa': CAST({a} AS DOUBLE), 'xb': CAST({b} AS DOUBLE)}}"
    for i, a in enumerate(_MATRIX)
    for b in _MATRIX[: i + 1]
)

CORRELATION_MATRIX_SQL = f"""
WITH {FEATURES_CTE},
cells AS (SELECT area_id, unnest([{_MATRIX_CELLS}]) AS c FROM features),
flat AS (SELECT area_id, c.col_a, c.col_b, c.xa, c.xb FROM cells)
SELECT area_id, col_a, col_b,
  count(*) FILTER (WHERE xa IS NOT NULL AND xb IS NOT NULL) AS n,
  CASE WHEN count(*) FILTER (WHERE xa IS NOT NULL AND xb IS NOT NULL) >= 2
        AND var_pop(xa) FILTER (WHERE xb IS NOT NULL) > 0 AND var_pop(xb) FILTER (WHERE xa IS NOT NULL) > 0
       THEN greatest(-1.0, least(1.0, corr(xa, xb))) END AS r
FROM flat GROUP BY ALL
"""

AUTOCORRELATION_CTE = f"""
{ALIGNED_PANEL_CTE},
ac_x AS (
  SELECT area_id, month, food_cpi_yoy AS x FROM panel WHERE food_cpi_yoy IS NOT NULL
),
ac_c AS (
  SELECT area_id, x - avg(x) OVER (PARTITION BY area_id) AS d,
    row_number() OVER (PARTITION BY area_id ORDER BY month) - 1 AS p,
    count(*) OVER (PARTITION BY area_id) AS n,
    min(x) OVER (PARTITION BY area_id) = max(x) OVER (PARTITION BY area_id) AS const
  FROM ac_x
),
ac_k AS (SELECT CAST(range AS INTEGER) AS k FROM range(0, 25)),
ac_num AS (
  SELECT a.area_id, k.k, sum(a.d * b.d) AS num
  FROM ac_c a CROSS JOIN ac_k k JOIN ac_c b ON b.area_id = a.area_id AND b.p = a.p - k.k
  GROUP BY ALL
),
ac_den AS (
  SELECT area_id, sum(d * d) AS den, any_value(n) AS n, bool_or(const) AS const FROM ac_c GROUP BY area_id
),
autocorrelation AS (
  SELECT d.area_id, k.k AS lag,
    CASE WHEN d.const THEN 0.0 ELSE COALESCE(num.num / NULLIF(d.den, 0), 0.0) END AS acf,
    1.96 / sqrt(d.n) AS band
  FROM ac_den d CROSS JOIN ac_k k LEFT JOIN ac_num num ON num.area_id = d.area_id AND num.k = k.k
)
"""

AUTOCORRELATION_SQL = f"""
WITH {AUTOCORRELATION_CTE}
SELECT area_id, lag, acf, band, abs(acf) > band AS significant FROM autocorrelation
"""

ACF_HALF_LIFE_SQL = f"""
WITH {AUTOCORRELATION_CTE}
SELECT area_id, CAST(min(lag) FILTER (WHERE lag >= 1 AND acf < 0.5) AS INTEGER) AS half_life,
       max(acf) FILTER (WHERE lag = 12) AS acf_12
FROM autocorrelation GROUP BY area_id
"""

DRIVER_REGRESSION_CTE = f"""
{FEATURES_CTE},
dr_long AS (
  SELECT area_id, y, driver, x FROM (
    SELECT area_id, food_cpi_yoy AS y, {", ".join(_DRIVERS)} FROM features
  ) UNPIVOT INCLUDE NULLS (x FOR driver IN ({", ".join(_DRIVERS)}))
),
driver_regression AS (
  SELECT area_id, driver,
    count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n,
    CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
         THEN greatest(-1.0, least(1.0, corr(y, x))) END AS r,
    CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 THEN regr_slope(y, x) END AS slope,
    CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 THEN regr_intercept(y, x) END AS intercept,
    min(x) FILTER (WHERE y IS NOT NULL) AS x_min,
    max(x) FILTER (WHERE y IS NOT NULL) AS x_max
  FROM dr_long GROUP BY ALL
)
"""

DRIVER_REGRESSION_SQL = f"WITH {DRIVER_REGRESSION_CTE} SELECT * FROM driver_regression"

TREND_LINE_SQL = f"""
WITH {DRIVER_REGRESSION_CTE}
SELECT area_id, driver, CAST(j.range AS INTEGER) AS point, x_min + j.range * (x_max - x_min) / 99 AS x,
       intercept + slope * (x_min + j.range * (x_max - x_min) / 99) AS fitted
FROM driver_regression CROSS JOIN range(0, 100) j WHERE slope IS NOT NULL
"""

CLASS_DISTRIBUTION_SQL = f"""
WITH {ALIGNED_PANEL_CTE},
classes AS (
  SELECT area_id,
    CASE WHEN round(food_cpi_yoy, 9) < 15 THEN 'Low' WHEN round(food_cpi_yoy, 9) <= 25 THEN 'Elevated' WHEN round(food_cpi_yoy, 9) > 25 THEN 'High' END AS risk_class
  FROM panel
),
counted AS (SELECT area_id, risk_class, count(*) AS months FROM classes WHERE risk_class IS NOT NULL GROUP BY area_id, risk_class)
SELECT area_id, risk_class, months, 100.0 * months / sum(months) OVER (PARTITION BY area_id) AS pct FROM counted
"""

SERIES_PEAK_CTE = f"""
{ALIGNED_PANEL_CTE},
series_peak AS (
  SELECT area_id, month AS peak_month, food_cpi_yoy AS peak_value FROM (
    SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY food_cpi_yoy DESC, month ASC) AS k
    FROM panel WHERE food_cpi_yoy IS NOT NULL
  ) WHERE k = 1
)
"""

SERIES_PEAK_SQL = f"WITH {SERIES_PEAK_CTE} SELECT * FROM series_peak"

REPORT_LABELS_SQL = f"""
WITH {SERIES_PEAK_CTE}
SELECT area_id, strftime(peak_month, '%b %Y') AS peak_label, printf('%.1f%%', round(peak_value, 1)) AS value_label
FROM series_peak
"""

# The 27 model features; calendar and holiday columns are never null.
_MODEL_FEATURES = [
    "food_cpi_lag1", "food_cpi_lag3", "food_cpi_lag6", "food_cpi_lag12", "food_cpi_mom",
    "fx_official", "fx_chg_3m", "fx_chg_6m", "fx_depreciation_flag",
    "pms_price", "diesel_price", "fuel_shock_3m", "diesel_shock_3m", "fuel_shock_flag",
    "world_food_index", "cereals", "oils", "global_food_shock_3m", "cereals_shock_3m", "oils_shock_3m",
    "rainfall_anomaly", "drought_flag",
    "month_of_year", "quarter", "planting_season", "harvest_season", "holiday_flag",
]
_ALL_PRESENT = " AND ".join(f"{f} IS NOT NULL" for f in _MODEL_FEATURES)

MODEL_ROWS_CTE = f"""
{FEATURES_CTE},
model_panel AS (
  SELECT f.*, month(f.month) AS month_of_year, quarter(f.month) AS quarter,
    CASE WHEN month(f.month) BETWEEN 4 AND 6 THEN 1 ELSE 0 END AS planting_season,
    CASE WHEN month(f.month) BETWEEN 10 AND 12 THEN 1 ELSE 0 END AS harvest_season,
    CASE WHEN EXISTS (SELECT 1 FROM holiday_months h JOIN areas a ON h.calendar = a.holiday_calendar
                      WHERE a.area_id = f.area_id AND h.year = year(f.month) AND h.month = month(f.month)) THEN 1 ELSE 0 END AS holiday_flag
  FROM features f
),
complete AS (
  SELECT *, row_number() OVER (PARTITION BY area_id, horizon ORDER BY month) - 1 AS position,
         count(*) OVER (PARTITION BY area_id, horizon) AS n
  FROM (
    SELECT *, 3 AS horizon, target_3m AS y FROM model_panel WHERE {_ALL_PRESENT} AND target_3m IS NOT NULL
    UNION ALL
    SELECT *, 6 AS horizon, target_6m AS y FROM model_panel WHERE {_ALL_PRESENT} AND target_6m IS NOT NULL
  )
),
holdout AS (
  SELECT *, CASE WHEN position < floor(n * 0.7::DOUBLE) THEN 'train' ELSE 'test' END AS role FROM complete
),
folds AS (
  SELECT c.*, CAST(f.fold AS INTEGER) AS fold,
    CASE WHEN c.position < c.n - (5 - f.fold) * 12 THEN 'train' ELSE 'test' END AS role
  FROM complete c CROSS JOIN (SELECT range AS fold FROM range(0, 5)) f
  WHERE c.n > 60 AND c.position < c.n - (5 - f.fold) * 12 + 12
)
"""

COMPLETE_CASES_BY_HORIZON_SQL = f"""
WITH {MODEL_ROWS_CTE}
SELECT a.area_id, CAST(h.horizon AS INTEGER) AS horizon, count(c.month) AS n_complete,
       min(c.month) AS first_month, max(c.month) AS last_month
FROM (SELECT DISTINCT area_id FROM areas) a CROSS JOIN (VALUES (3), (6)) h(horizon)
LEFT JOIN complete c ON c.area_id = a.area_id AND c.horizon = h.horizon
GROUP BY ALL
"""

HOLDOUT_SPLIT_SQL = f"""
WITH {MODEL_ROWS_CTE}
SELECT area_id, CAST(horizon AS INTEGER) AS horizon, month, CAST(position AS INTEGER) AS position, role FROM holdout
"""

WALK_FORWARD_FOLDS_SQL = f"""
WITH {MODEL_ROWS_CTE}
SELECT area_id, CAST(horizon AS INTEGER) AS horizon, fold, month, role FROM folds
"""

LAG_MATRIX_SQL = f"""
WITH {MODEL_ROWS_CTE},
lagged AS (
  SELECT area_id, role, month, y,
    [lag(y, 1) OVER w, lag(y, 2) OVER w, lag(y, 3) OVER w, lag(y, 4) OVER w, lag(y, 5) OVER w, lag(y, 6) OVER w] AS lags,
    row_number() OVER w AS j
  FROM holdout WHERE horizon = 3
  WINDOW w AS (PARTITION BY area_id, role ORDER BY month)
)
SELECT area_id, role, month, y, lags FROM lagged WHERE j > 6
"""

STANDARDIZE_FOLDS_SQL = f"""
WITH {MODEL_ROWS_CTE},
long AS (
  SELECT area_id, fold, month, role, feature, CAST(x AS DOUBLE) AS x FROM (
    SELECT area_id, fold, month, role, {", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in _MODEL_FEATURES)}
    FROM folds WHERE horizon = 3
  ) UNPIVOT (x FOR feature IN ({", ".join(_MODEL_FEATURES)}))
),
scaled AS (
  SELECT *, avg(x) FILTER (WHERE role = 'train') OVER g AS mu, stddev_pop(x) FILTER (WHERE role = 'train') OVER g AS sd
  FROM long WINDOW g AS (PARTITION BY area_id, fold, feature)
)
SELECT area_id, fold, month, role, feature, (x - mu) / CASE WHEN sd = 0 THEN 1.0 ELSE sd END AS z FROM scaled
"""

PERSISTENCE_CTE = f"""
{FEATURES_CTE},
persistence AS (
  SELECT area_id, 3 AS horizon, month, target_3m AS actual, food_cpi_yoy AS prediction FROM features
  WHERE target_3m IS NOT NULL AND food_cpi_yoy IS NOT NULL
  UNION ALL
  SELECT area_id, 6, month, target_6m, food_cpi_yoy FROM features WHERE target_6m IS NOT NULL AND food_cpi_yoy IS NOT NULL
)
"""

NAIVE_FORECAST_METRICS_SQL = f"""
WITH {PERSISTENCE_CTE}
SELECT area_id, CAST(horizon AS INTEGER) AS horizon, count(*) AS n, avg(abs(prediction - actual)) AS mae,
  sqrt(avg((prediction - actual) * (prediction - actual))) AS rmse,
  100 * avg(abs(prediction - actual) / CASE WHEN actual = 0 THEN 1.0 ELSE abs(actual) END) AS mape
FROM persistence GROUP BY ALL
"""

NAIVE_FORECAST_ERRORS_SQL = f"""
WITH {PERSISTENCE_CTE}
SELECT area_id, month, actual, prediction, prediction - actual AS residual,
       round(abs(prediction - actual), 9) > 3.0::DOUBLE AS large
FROM persistence WHERE horizon = 3
"""

ALERTS_SQL = f"""
WITH {FEATURES_CTE}
SELECT area_id, month, rule, value, fx_pressure FROM (
  SELECT area_id, month, 'fx_3m' AS rule, fx_chg_3m AS value, NULL::BOOLEAN AS fx_pressure FROM features WHERE round(fx_chg_3m, 9) > 10.0::DOUBLE
  UNION ALL SELECT area_id, month, 'petrol_3m', fuel_shock_3m, NULL FROM features WHERE round(fuel_shock_3m, 9) > 15.0::DOUBLE
  UNION ALL SELECT area_id, month, 'diesel_3m', diesel_shock_3m, NULL FROM features WHERE round(diesel_shock_3m, 9) > 15.0::DOUBLE
  UNION ALL SELECT area_id, month, 'cereals_3m', cereals_shock_3m, COALESCE(round(fx_chg_3m, 9) > 10.0::DOUBLE, false)
    FROM features WHERE round(cereals_shock_3m, 9) > 10.0::DOUBLE
  UNION ALL SELECT area_id, month, 'dry_season', rainfall_anomaly, NULL FROM features
    WHERE round(rainfall_anomaly, 9) < -0.2::DOUBLE AND month(month) BETWEEN 4 AND 9
  UNION ALL SELECT area_id, month, 'planting_dry', rainfall_anomaly, NULL FROM features
    WHERE round(rainfall_anomaly, 9) < -0.2::DOUBLE AND month(month) BETWEEN 4 AND 6
)
"""

REGIME_SUMMARY_SQL = f"""
WITH {FEATURES_CTE},
applies AS (
  SELECT e.episode_id, e.label, e.start_month, e.end_month, e.area_id FROM episodes e WHERE e.area_id IS NOT NULL
  UNION ALL
  SELECT e.episode_id, e.label, e.start_month, e.end_month, a.area_id FROM episodes e CROSS JOIN (SELECT DISTINCT area_id FROM areas) a
  WHERE e.area_id IS NULL
),
peaks AS (
  SELECT p.area_id, p.episode_id, f.month, f.food_cpi_yoy,
    row_number() OVER (PARTITION BY p.area_id, p.episode_id ORDER BY f.food_cpi_yoy DESC, f.month) AS k
  FROM applies p JOIN features f ON f.area_id = p.area_id AND f.month BETWEEN p.start_month AND p.end_month
  WHERE f.food_cpi_yoy IS NOT NULL
),
leads AS (
  SELECT p.area_id, p.episode_id, min(f.month) AS first_flag
  FROM applies p JOIN features f ON f.area_id = p.area_id
   AND f.month >= CAST(p.start_month - INTERVAL 6 MONTH AS DATE) AND f.month < p.start_month
  WHERE f.fx_depreciation_flag = 1 OR f.fuel_shock_flag = 1 OR f.drought_flag = 1
  GROUP BY ALL
)
SELECT p.area_id, p.episode_id, p.label,
  CAST(date_diff('month', p.start_month, p.end_month) + 1 AS INTEGER) AS duration_months,
  k.month AS peak_month, k.food_cpi_yoy AS peak_value,
  CAST(date_diff('month', l.first_flag, p.start_month) AS INTEGER) AS lead_months
FROM applies p
LEFT JOIN peaks k ON k.area_id = p.area_id AND k.episode_id = p.episode_id AND k.k = 1
LEFT JOIN leads l ON l.area_id = p.area_id AND l.episode_id = p.episode_id
"""


# Runs of at least three consecutive months with a parallel premium above 50%:
# a run starts where the month before is not above and ends where the month
# after is not; each start pairs with the nearest end at or after it.
PARALLEL_PREMIUM_ALERTS_SQL = f"""
WITH {FX_MONTHLY_CTE},
above AS (SELECT area_id, month, parallel_premium FROM fx_monthly WHERE round(parallel_premium, 9) > 50.0),
starts AS (
  SELECT a.area_id, a.month FROM above a
  WHERE NOT EXISTS (SELECT 1 FROM above b WHERE b.area_id = a.area_id AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE))
),
ends AS (
  SELECT a.area_id, a.month FROM above a
  WHERE NOT EXISTS (SELECT 1 FROM above b WHERE b.area_id = a.area_id AND b.month = CAST(a.month + INTERVAL 1 MONTH AS DATE))
),
runs AS (
  SELECT s.area_id, s.month AS first_month, min(e.month) AS last_month
  FROM starts s JOIN ends e ON e.area_id = s.area_id AND e.month >= s.month
  GROUP BY s.area_id, s.month
)
SELECT r.area_id, r.first_month, r.last_month, CAST(count(*) AS INTEGER) AS months,
       max(a.parallel_premium) AS peak_premium, avg(a.parallel_premium) AS mean_premium
FROM runs r JOIN above a ON a.area_id = r.area_id AND a.month BETWEEN r.first_month AND r.last_month
GROUP BY r.area_id, r.first_month, r.last_month
HAVING count(*) >= 3
"""

# Best lead (lags -6..0, at least 20 pairs, largest |r|, most negative lag on a
# tie) within five-year periods of the target month from 2010, beside the
# whole-series best lead.
DRIVER_STABILITY_SQL = f"""
WITH {CROSS_CORRELATION_CTE},
ds_lags AS (SELECT CAST(range AS INTEGER) AS lag FROM range(-6, 1)),
ds_pairs AS (
  SELECT a.area_id, a.indicator, l.lag, a.y, b.x,
         make_date(2010 + CAST(floor((year(a.month) - 2010) / 5) AS INTEGER) * 5, 1, 1) AS period_start
  FROM xc_pos a CROSS JOIN ds_lags l
  JOIN xc_pos b ON b.area_id = a.area_id AND b.indicator = a.indicator AND b.p = a.p + l.lag
),
ds_stats AS (
  SELECT area_id, indicator, period_start, lag, count(*) AS n_pairs,
    CASE WHEN count(*) >= 20 AND var_pop(y) > 0 AND var_pop(x) > 0 THEN greatest(-1.0, least(1.0, corr(y, x))) END AS r
  FROM ds_pairs GROUP BY ALL
),
ds_best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY area_id, indicator, period_start ORDER BY abs(r) DESC, lag ASC) AS k
    FROM ds_stats WHERE r IS NOT NULL
  ) WHERE k = 1
)
SELECT d.area_id, d.indicator, d.period_start, CAST(d.period_start + INTERVAL 59 MONTH AS DATE) AS period_end,
       d.lag AS best_lag, d.r, d.n_pairs, b.best_lag AS whole_best_lag, d.lag = b.best_lag AS holds
FROM ds_best d LEFT JOIN best_lead b USING (area_id, indicator)
"""

ALERT_SCORECARD_SQL = f"""
WITH fired AS ({ALERTS_SQL}), months AS ({ALIGNED_MONTHLY_PANEL_SQL}),
surges AS (
    SELECT now.area_id, now.month
    FROM months now JOIN months before ON now.area_id = before.area_id AND now.month = before.month + INTERVAL 1 MONTH
    WHERE round(now.food_cpi_yoy, 9) > 25 AND round(before.food_cpi_yoy, 9) <= 25
),
known AS (
    SELECT m.area_id, m.month
    FROM months m JOIN months later
        ON m.area_id = later.area_id AND later.month BETWEEN m.month + INTERVAL 2 MONTH AND m.month + INTERVAL 6 MONTH
    GROUP BY ALL HAVING count(later.food_cpi_yoy) = 5
),
outcomes AS (
    SELECT k.area_id, k.month, count(s.month) > 0 AS hit
    FROM known k LEFT JOIN surges s
        ON k.area_id = s.area_id AND s.month BETWEEN k.month + INTERVAL 3 MONTH AND k.month + INTERVAL 6 MONTH
    GROUP BY ALL
),
rules(rule) AS (VALUES ('fx_3m'), ('petrol_3m'), ('diesel_3m'), ('cereals_3m'), ('dry_season'), ('planting_dry')),
judged AS (
    SELECT f.rule, count(*) AS n_alerts, count_if(o.hit) AS n_hits
    FROM fired f JOIN outcomes o USING (area_id, month) GROUP BY f.rule
),
warned AS (
    SELECT f.rule, count(DISTINCT (s.area_id, s.month)) AS n_warned
    FROM surges s JOIN fired f
        ON s.area_id = f.area_id AND s.month BETWEEN f.month + INTERVAL 3 MONTH AND f.month + INTERVAL 6 MONTH
    WHERE s.month >= DATE '2010-07-01' GROUP BY f.rule
),
totals AS (
    SELECT (SELECT count_if(hit) / nullif(count(*), 0) FROM outcomes) AS base_rate,
        (SELECT count(*) FROM surges WHERE month >= DATE '2010-07-01') AS n_surges
)
SELECT rule, coalesce(n_alerts, 0) AS n_alerts, coalesce(n_hits, 0) AS n_hits, n_hits / n_alerts AS precision,
    base_rate, n_surges, coalesce(n_warned, 0) AS n_warned, coalesce(n_warned, 0) / nullif(n_surges, 0) AS recall
FROM rules LEFT JOIN judged USING (rule) LEFT JOIN warned USING (rule) CROSS JOIN totals
"""
