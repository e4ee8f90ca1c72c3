-- top_ten_turnover: DuckDB statement of the result, over views market_pages, market_history, alert_rules.
WITH top_day AS (
  SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY inserted_at ORDER BY market_cap DESC NULLS LAST, symbol ASC NULLS LAST, id ASC NULLS LAST, name ASC NULLS LAST) AS INTEGER) AS position
    FROM market_history
  ) WHERE position <= 10
),
top AS (SELECT DISTINCT inserted_at, symbol FROM top_day WHERE symbol IS NOT NULL),
days AS (SELECT DISTINCT inserted_at FROM market_history),
links AS (
  SELECT inserted_at, lag(inserted_at) OVER (ORDER BY inserted_at) AS previous_date,
    lead(inserted_at) OVER (ORDER BY inserted_at) AS next_date
  FROM days
)
SELECT t.inserted_at, t.symbol, 'entered' AS change, l.previous_date
FROM top t JOIN links l ON t.inserted_at = l.inserted_at
WHERE l.previous_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM top p WHERE p.inserted_at = l.previous_date AND p.symbol = t.symbol)
UNION ALL
SELECT l.next_date AS inserted_at, t.symbol, 'left' AS change, t.inserted_at AS previous_date
FROM top t JOIN links l ON t.inserted_at = l.inserted_at
WHERE l.next_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM top n WHERE n.inserted_at = l.next_date AND n.symbol = t.symbol)
