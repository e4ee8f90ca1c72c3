-- top_per_day: DuckDB statement of the result, over views market_pages, market_history, alert_rules.
WITH top_day AS (
  SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY inserted_at ORDER BY market_cap DESC NULLS LAST, symbol ASC NULLS LAST, id ASC NULLS LAST, name ASC NULLS LAST) AS INTEGER) AS position
    FROM market_history
  ) WHERE position <= 10
)
SELECT inserted_at, position, id, symbol, market_cap, price_change_percentage_24h FROM top_day
