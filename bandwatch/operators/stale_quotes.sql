-- stale_quotes: DuckDB statement of the result, over views market_pages, market_history, alert_rules.
SELECT id, inserted_at, last_updated,
  CAST(datediff('day', CAST(last_updated AS DATE), inserted_at) AS INTEGER) AS days_behind
FROM market_history
WHERE last_updated IS NOT NULL AND CAST(last_updated AS DATE) < inserted_at
