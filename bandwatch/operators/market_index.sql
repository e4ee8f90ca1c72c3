-- market_index: DuckDB statement of the result, over views market_pages, market_history, alert_rules.
WITH RECURSIVE series AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, inserted_at ORDER BY inserted_at DESC NULLS LAST, last_updated DESC NULLS LAST, symbol DESC NULLS LAST, name DESC NULLS LAST, image_url DESC NULLS LAST, current_price DESC NULLS LAST, market_cap DESC NULLS LAST, market_cap_rank DESC NULLS LAST, total_volume DESC NULLS LAST, high_24h DESC NULLS LAST, low_24h DESC NULLS LAST, price_change_24h DESC NULLS LAST, price_change_percentage_24h DESC NULLS LAST, id DESC NULLS LAST) AS place
    FROM market_history WHERE symbol IS NOT NULL
  ) WHERE place = 1
),
dates AS (
  SELECT inserted_at, row_number() OVER (ORDER BY inserted_at) AS n FROM (SELECT DISTINCT inserted_at FROM series)
),
members AS (
  SELECT * FROM (
    SELECT s.*, n, row_number() OVER (PARTITION BY s.inserted_at ORDER BY market_cap DESC, symbol) AS size_place
    FROM series s JOIN dates USING (inserted_at) WHERE market_cap > 0 AND current_price > 0
  ) WHERE size_place <= 10
),
ratios AS (
  SELECT d.n, sum(m.market_cap::DOUBLE * s.current_price::DOUBLE / m.current_price::DOUBLE) / sum(m.market_cap::DOUBLE) AS ratio, CAST(count(*) AS INTEGER) AS used
  FROM members m JOIN dates d ON d.n = m.n + 1 JOIN series s ON s.symbol = m.symbol AND s.inserted_at = d.inserted_at AND s.current_price > 0
  GROUP BY d.n
),
chain AS (
  SELECT n, 100.0::DOUBLE AS index_value, 0 AS used FROM dates WHERE n = 1
  UNION ALL
  SELECT d.n, c.index_value * coalesce(r.ratio, 1), coalesce(r.used, 0) FROM chain c JOIN dates d ON d.n = c.n + 1 LEFT JOIN ratios r ON r.n = d.n
)
SELECT inserted_at, index_value, used FROM chain JOIN dates USING (n)
