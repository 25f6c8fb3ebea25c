"""Reference SQL (DuckDB dialect) stating what the source readers return.

Each constant is a complete query over the raw tables registered as views
under their own names. Tests run it beside the Spark job and compare rows.
The building blocks are CTE fragments named for what they compute.
"""

# Trimmed text, a plain-decimal reading and the accepted date spellings.
CLEAN_QUOTES_CTE = r"""
raw_quotes AS (
  SELECT DISTINCT ON (quote_id) quote_id, area_id, market, commodity, obs_date, price_text, source, received_at
  FROM price_quotes
),
read_quotes AS (
  SELECT *,
    regexp_replace(obs_date, '^\s+|\s+$', '', 'g') AS _d,
    regexp_replace(price_text, '^\s+|\s+$', '', 'g') AS _p
  FROM raw_quotes
),
parsed_quotes AS (
  SELECT *,
    COALESCE(
      CASE WHEN regexp_full_match(_d, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(_d, '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_full_match(_d, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(_d, '%d/%m/%Y') AS DATE) END,
      CASE WHEN regexp_full_match(_d, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN CAST(try_strptime(_d, '%Y-%m-%d %H:%M:%S') AS DATE) END
    ) AS day,
    CASE WHEN regexp_full_match(_p, '[+-]?[0-9]+(\.[0-9]*)?') THEN CAST(_p AS DOUBLE) END AS price
  FROM read_quotes
),
clean_quotes AS (
  SELECT quote_id, area_id, market, lower(regexp_replace(commodity, '^\s+|\s+$', '', 'g')) AS commodity,
         day AS obs_date, price, source, received_at
  FROM parsed_quotes WHERE day IS NOT NULL
)
"""

INGEST_PRICE_QUOTES_SQL = f"WITH {CLEAN_QUOTES_CTE} SELECT * FROM clean_quotes"

QUOTE_QUARANTINE_SQL = f"""
WITH {CLEAN_QUOTES_CTE}
SELECT quote_id, area_id, commodity, obs_date, price_text,
       CASE WHEN day IS NULL THEN 'bad_date' ELSE 'bad_price' END AS reason
FROM parsed_quotes WHERE day IS NULL OR price IS NULL
"""

MONTHLY_PRICES_CTE = """
monthly_prices AS (
  SELECT area_id, commodity, CAST(date_trunc('month', obs_date) AS DATE) AS month,
         avg(price) AS price, count(*) AS n_quotes, count(price) AS n_priced
  FROM clean_quotes GROUP BY ALL
)
"""

MONTHLY_PRICES_SQL = f"WITH {CLEAN_QUOTES_CTE}, {MONTHLY_PRICES_CTE} SELECT * FROM monthly_prices"

QUOTES_IN_WINDOW_SQL = f"""
WITH {CLEAN_QUOTES_CTE}
SELECT area_id, commodity, CAST(date_trunc('month', obs_date) AS DATE) AS month,
       avg(price) AS price, count(*) AS n_quotes
FROM clean_quotes WHERE obs_date BETWEEN DATE '2010-01-01' AND DATE '2024-12-01'
GROUP BY ALL
"""

LATE_QUOTE_PROFILE_SQL = f"""
WITH {CLEAN_QUOTES_CTE}
SELECT CAST(date_trunc('month', obs_date) AS DATE) AS month, count(*) AS n_quotes,
       count(*) FILTER (WHERE epoch(received_at) >= epoch(CAST(date_trunc('month', obs_date) + INTERVAL 1 MONTH AS DATE)::TIMESTAMP)) AS n_after_month,
       max((epoch(received_at) - epoch(obs_date::TIMESTAMP)) / 86400.0) AS max_delay_days
FROM clean_quotes GROUP BY ALL
"""

FX_MONTHLY_CTE = r"""
fx_rows AS (
  SELECT DISTINCT currency_code, rate_date, rate_text, rate_type, published_at FROM fx_rates
),
fx_read AS (
  SELECT currency_code,
    regexp_replace(rate_date, '^\s+|\s+$', '', 'g') AS _d,
    regexp_replace(rate_text, '^\s+|\s+$', '', 'g') AS _r,
    lower(regexp_replace(rate_type, '^\s+|\s+$', '', 'g')) AS rate_type
  FROM fx_rows
),
fx_parsed AS (
  SELECT currency_code, rate_type,
    CAST(date_trunc('month', COALESCE(
      CASE WHEN regexp_full_match(_d, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(_d, '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_full_match(_d, '\d{2}-\d{2}-\d{2}') THEN CAST(try_strptime('20' || _d, '%Y-%m-%d') AS DATE) END
    )) AS DATE) AS month,
    CASE WHEN regexp_full_match(_r, '[+-]?[0-9]+(\.[0-9]*)?') THEN CAST(_r AS DOUBLE) END AS rate
  FROM fx_read
),
fx_currency AS (
  SELECT currency_code, month,
    avg(rate) FILTER (WHERE rate_type = 'official') AS fx_official,
    avg(rate) FILTER (WHERE rate_type = 'parallel') AS fx_parallel
  FROM fx_parsed WHERE month IS NOT NULL GROUP BY ALL
),
fx_monthly AS (
  SELECT a.area_id, f.month, f.fx_official, f.fx_parallel,
    (f.fx_parallel / NULLIF(f.fx_official, 0) - 1) * 100 AS parallel_premium
  FROM fx_currency f JOIN areas a ON a.currency_code = f.currency_code
)
"""

INGEST_FX_RATES_SQL = f"WITH {FX_MONTHLY_CTE} SELECT * FROM fx_monthly"

RAIN_MONTHLY_CTE = """
rain_rows AS (
  SELECT DISTINCT station_id, area_id, reading_date, rainfall_mm, quality FROM rain_gauges
),
rain_monthly AS (
  SELECT area_id, CAST(date_trunc('month', reading_date) AS DATE) AS month,
    avg(CASE WHEN NOT isnan(rainfall_mm) THEN rainfall_mm END) AS rainfall_mm,
    count(DISTINCT CASE WHEN NOT isnan(rainfall_mm) THEN station_id END) AS n_stations
  FROM rain_rows GROUP BY ALL
)
"""

INGEST_RAINFALL_SQL = f"WITH {RAIN_MONTHLY_CTE} SELECT * FROM rain_monthly"

CPI_MONTHLY_CTE = r"""
cpi_rows AS (
  SELECT DISTINCT area_id, period, food_cpi_yoy, headline_cpi_yoy, released_on FROM cpi_releases
),
cpi_read AS (
  SELECT area_id, released_on,
    regexp_replace(period, '^\s+|\s+$', '', 'g') AS _m,
    regexp_replace(food_cpi_yoy, '^\s+|\s+$', '', 'g') AS _f,
    regexp_replace(headline_cpi_yoy, '^\s+|\s+$', '', 'g') AS _h
  FROM cpi_rows
),
cpi_parsed AS (
  SELECT area_id, released_on,
    CAST(date_trunc('month', COALESCE(
      CASE WHEN regexp_full_match(_m, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(_m, '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_full_match(_m, '\d{4}-\d{2}') THEN CAST(try_strptime(_m || '-01', '%Y-%m-%d') AS DATE) END
    )) AS DATE) AS month,
    CASE WHEN regexp_full_match(_f, '[+-]?[0-9]+(\.[0-9]*)?') THEN CAST(_f AS DOUBLE) END AS food_cpi_yoy,
    CASE WHEN regexp_full_match(_h, '[+-]?[0-9]+(\.[0-9]*)?') THEN CAST(_h AS DOUBLE) END AS headline_cpi_yoy
  FROM cpi_read
),
cpi_monthly AS (
  SELECT area_id, month, avg(food_cpi_yoy) AS food_cpi_yoy, avg(headline_cpi_yoy) AS headline_cpi_yoy,
         max(released_on) AS released_on
  FROM cpi_parsed WHERE month IS NOT NULL GROUP BY ALL
)
"""

INGEST_FOOD_CPI_SQL = f"WITH {CPI_MONTHLY_CTE} SELECT * FROM cpi_monthly"

# Header positions are located in SQL too: leftmost header cell containing the pattern.
WORLD_MONTHLY_CTE = r"""
sheet_lines AS (
  SELECT DISTINCT ON (sheet, line_no) sheet, line_no, cells FROM sheet_rows
),
headers AS (
  SELECT sheet, cells AS header FROM sheet_lines
  WHERE (sheet = 'world_food_index' AND line_no = 2) OR (sheet = 'commodity_prices' AND line_no = 4)
),
header_cells AS (
  SELECT sheet, i, lower(header[i]) AS h FROM headers, range(1, len(header) + 1) t(i)
),
positions AS (
  SELECT
    (SELECT min(i) FROM header_cells WHERE sheet = 'world_food_index' AND contains(h, 'food')) AS p_food,
    (SELECT min(i) FROM header_cells WHERE sheet = 'world_food_index' AND contains(h, 'cereal')) AS p_cereal,
    (SELECT min(i) FROM header_cells WHERE sheet = 'world_food_index' AND contains(h, 'oil')) AS p_oil,
    COALESCE((SELECT min(i) FROM header_cells WHERE sheet = 'commodity_prices' AND contains(h, 'wheat, us hrw')),
             (SELECT min(i) FROM header_cells WHERE sheet = 'commodity_prices' AND contains(h, 'wheat, us srw'))) AS p_wheat,
    (SELECT min(i) FROM header_cells WHERE sheet = 'commodity_prices' AND contains(h, 'rice, thai 5%')) AS p_rice,
    (SELECT min(i) FROM header_cells WHERE sheet = 'commodity_prices' AND contains(h, 'maize')) AS p_maize,
    (SELECT min(i) FROM header_cells WHERE sheet = 'commodity_prices' AND contains(h, 'palm oil')) AS p_palm,
    (SELECT min(i) FROM header_cells WHERE sheet = 'commodity_prices' AND contains(h, 'urea, e. europe, bulk')) AS p_urea,
    (SELECT min(i) FROM header_cells WHERE sheet = 'commodity_prices' AND contains(h, 'dap')) AS p_dap
),
dated_lines AS (
  SELECT sheet, cells,
    CAST(date_trunc('month', COALESCE(
      CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_full_match(d, '\d{4}-\d{2}') THEN CAST(try_strptime(d || '-01', '%Y-%m-%d') AS DATE) END
    )) AS DATE) AS month
  FROM (SELECT sheet, cells, regexp_replace(cells[1], '^\s+|\s+$', '', 'g') AS d, line_no FROM sheet_lines
        WHERE (sheet = 'world_food_index' AND line_no > 2) OR (sheet = 'commodity_prices' AND line_no > 4))
),
cell_values AS (
  SELECT sheet, month, p.*, list_transform(cells, lambda c: CASE WHEN regexp_full_match(regexp_replace(c, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?')
       THEN CAST(regexp_replace(c, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS v
  FROM dated_lines, positions p WHERE month IS NOT NULL
),
food_monthly AS (
  SELECT month, avg(v[p_food]) AS world_food_index, avg(v[p_cereal]) AS cereals, avg(v[p_oil]) AS oils
  FROM cell_values WHERE sheet = 'world_food_index' GROUP BY month
),
price_monthly AS (
  SELECT month, avg(v[p_wheat]) AS wheat_price_usd, avg(v[p_rice]) AS rice_price_usd, avg(v[p_maize]) AS maize_price_usd,
         avg(v[p_palm]) AS palm_oil_price_usd, avg(v[p_urea]) AS urea_price_usd, avg(v[p_dap]) AS npk_price_usd
  FROM cell_values WHERE sheet = 'commodity_prices' GROUP BY month
),
world_monthly AS (
  SELECT COALESCE(f.month, p.month) AS month, world_food_index, cereals, oils, wheat_price_usd, rice_price_usd,
         maize_price_usd, palm_oil_price_usd, urea_price_usd, npk_price_usd
  FROM food_monthly f FULL JOIN price_monthly p ON f.month = p.month
)
"""

INGEST_WORLD_SHEETS_SQL = f"WITH {WORLD_MONTHLY_CTE} SELECT * FROM world_monthly"

LOCAL_PRICE_INFLATION_SQL = f"""
WITH {CLEAN_QUOTES_CTE}, {MONTHLY_PRICES_CTE}
SELECT m.area_id, m.commodity, m.month, m.price, (m.price / NULLIF(e.price, 0) - 1) * 100 AS yoy
FROM monthly_prices m LEFT JOIN monthly_prices e
  ON e.area_id = m.area_id AND e.commodity = m.commodity AND e.month = CAST(m.month - INTERVAL 12 MONTH AS DATE)
"""

QUOTE_GAP_MONTHS_SQL = f"""
WITH {CLEAN_QUOTES_CTE}, {MONTHLY_PRICES_CTE},
spans AS (
  SELECT area_id, commodity, min(month) AS lo, max(month) AS hi FROM monthly_prices WHERE price IS NOT NULL GROUP BY ALL
),
months AS (
  SELECT area_id, commodity, CAST(unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 MONTH)) AS DATE) AS month FROM spans
)
SELECT m.area_id, m.commodity, m.month FROM months m
WHERE NOT EXISTS (SELECT 1 FROM monthly_prices p WHERE p.area_id = m.area_id AND p.commodity = m.commodity
                  AND p.month = m.month AND p.price IS NOT NULL)
"""

SOURCE_STATUS_SQL = f"""
WITH {CLEAN_QUOTES_CTE}, {FX_MONTHLY_CTE}, {RAIN_MONTHLY_CTE}, {CPI_MONTHLY_CTE}, {WORLD_MONTHLY_CTE},
fuel AS (SELECT DISTINCT area_id, CAST(date_trunc('month', obs_date) AS DATE) AS month FROM clean_quotes WHERE commodity IN ('pms', 'ago')),
counted AS (
  SELECT 'food_cpi' AS source, count(*) AS rows, min(month) AS first_month, max(month) AS last_month FROM cpi_monthly
  UNION ALL SELECT 'fx', count(*), min(month), max(month) FROM fx_monthly
  UNION ALL SELECT 'fuel', count(*), min(month), max(month) FROM fuel
  UNION ALL SELECT 'rainfall', count(*), min(month), max(month) FROM rain_monthly
  UNION ALL SELECT 'world_food', count(DISTINCT month), min(month), max(month) FROM cell_values WHERE sheet = 'world_food_index'
  UNION ALL SELECT 'commodities', count(DISTINCT month), min(month), max(month) FROM cell_values WHERE sheet = 'commodity_prices'
)
SELECT source, rows > 0 AS loaded, rows, first_month, last_month FROM counted
"""

STREAM_MONTHLY_PRICES_SQL = f"""
WITH {CLEAN_QUOTES_CTE},
on_time AS (
  SELECT * FROM clean_quotes
  WHERE epoch_us(received_at) < CAST(epoch(CAST(date_trunc('month', obs_date) + INTERVAL 2 MONTH AS DATE)::TIMESTAMP) AS BIGINT) * 1000000
)
SELECT area_id, commodity, CAST(date_trunc('month', obs_date) AS DATE) AS month,
       avg(price) AS price, count(*) AS n_quotes, count(price) AS n_priced
FROM on_time GROUP BY ALL
"""

STREAM_FX_JUMP_ALERTS_SQL = f"""
WITH {FX_MONTHLY_CTE}
SELECT m.area_id, m.month, m.fx_official, (m.fx_official / e.fx_official - 1) * 100 AS change
FROM fx_monthly m JOIN fx_monthly e
  ON e.area_id = m.area_id AND e.month = CAST(m.month - INTERVAL 3 MONTH AS DATE)
WHERE m.fx_official IS NOT NULL AND e.fx_official IS NOT NULL AND e.fx_official <> 0
  AND round((m.fx_official / e.fx_official - 1) * 100, 9) > 10.0::DOUBLE
"""

LOCAL_PRICE_SHOCKS_SQL = f"""
WITH {CLEAN_QUOTES_CTE}, {MONTHLY_PRICES_CTE},
changed AS (
  SELECT m.area_id, m.commodity, m.month, m.price, (m.price / NULLIF(e.price, 0) - 1) * 100 AS change_3m
  FROM monthly_prices m LEFT JOIN monthly_prices e
    ON e.area_id = m.area_id AND e.commodity = m.commodity AND e.month = CAST(m.month - INTERVAL 3 MONTH AS DATE)
)
SELECT *, COALESCE(round(change_3m, 9) > 15.0::DOUBLE, false) AS shock FROM changed
"""

PRICE_TYPO_SCREEN_SQL = f"""
WITH {CLEAN_QUOTES_CTE},
priced AS (
    SELECT quote_id, area_id, commodity, obs_date, price,
        median(price) OVER (PARTITION BY area_id, commodity, year(obs_date)) AS typical_price
    FROM clean_quotes WHERE price IS NOT NULL
),
judged AS (
    SELECT *, typical_price > 0
        AND (round(price / typical_price, 9) >= 10 OR round(10 * price / typical_price, 9) <= 1) AS suspect
    FROM priced
),
screened AS (
    SELECT *, avg(price) OVER month AS month_price, avg(price) FILTER (NOT suspect) OVER month AS screened_price
    FROM judged WINDOW month AS (PARTITION BY area_id, commodity, date_trunc('month', obs_date))
)
SELECT quote_id, area_id, commodity, obs_date, price, typical_price, month_price, screened_price
FROM screened WHERE suspect
"""
