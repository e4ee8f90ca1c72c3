-- alerts_for_date: DuckDB statement of the result, over views market_pages, market_history, alert_rules.
WITH rules_typed AS (
  SELECT symbol, band,
    CASE WHEN coalesce(json_valid(band), false) THEN json_type(band) END AS t
  FROM alert_rules
),
rules_bounds AS (
  SELECT symbol, band, t,
    CASE WHEN t = 'OBJECT' THEN json_type(band, '$.min') END AS tmin,
    CASE WHEN t = 'OBJECT' THEN json_type(band, '$.max') END AS tmax,
    CASE WHEN t = 'OBJECT' THEN json_extract_string(band, '$.min') END AS smin,
    CASE WHEN t = 'OBJECT' THEN json_extract_string(band, '$.max') END AS smax
  FROM rules_typed
),
rules_values AS (
  SELECT *,
    CASE WHEN tmin IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN TRY_CAST(smin AS DECIMAL(38,18)) END AS wmin,
    CASE WHEN tmax IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN TRY_CAST(smax AS DECIMAL(38,18)) END AS wmax
  FROM rules_bounds
),
rules_checked AS (
  SELECT symbol, band,
    TRY_CAST(wmin AS DECIMAL(18,6)) AS min_pct,
    TRY_CAST(wmax AS DECIMAL(18,6)) AS max_pct,
    CASE WHEN t IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
         WHEN tmin IS NULL OR tmax IS NULL OR tmin = 'NULL' OR tmax = 'NULL' THEN 'missing_bound'
         WHEN wmin IS NULL OR wmax IS NULL THEN 'not_numeric'
         WHEN wmin > wmax THEN 'inverted'
    END AS problem
  FROM rules_values
),
rules AS (
  SELECT symbol, min_pct, max_pct FROM rules_checked
  WHERE problem IS NULL OR problem = 'inverted'
),
evaluations AS (
  SELECT h.id, h.symbol, h.inserted_at, h.price_change_percentage_24h, r.min_pct, r.max_pct,
    CASE WHEN r.symbol IS NULL THEN 'no_rule'
         WHEN h.price_change_percentage_24h IS NULL THEN 'no_value'
         WHEN h.price_change_percentage_24h < r.min_pct THEN 'below'
         WHEN h.price_change_percentage_24h > r.max_pct THEN 'above'
         ELSE 'within'
    END AS status
  FROM market_history h LEFT JOIN rules r ON h.symbol = r.symbol
)
SELECT id, symbol, inserted_at, price_change_percentage_24h, min_pct, max_pct, status AS condition
FROM evaluations
WHERE status IN ('below', 'above') AND inserted_at = (SELECT max(inserted_at) FROM market_history)
