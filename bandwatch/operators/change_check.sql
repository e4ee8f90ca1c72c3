-- change_check: DuckDB statement of the result, over views market_pages, market_history, alert_rules.
WITH series AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, inserted_at ORDER BY inserted_at DESC NULLS LAST, last_updated DESC NULLS LAST, symbol DESC NULLS LAST, name DESC NULLS LAST, image_url DESC NULLS LAST, current_price DESC NULLS LAST, market_cap DESC NULLS LAST, market_cap_rank DESC NULLS LAST, total_volume DESC NULLS LAST, high_24h DESC NULLS LAST, low_24h DESC NULLS LAST, price_change_24h DESC NULLS LAST, price_change_percentage_24h DESC NULLS LAST, id DESC NULLS LAST) AS place
    FROM market_history WHERE symbol IS NOT NULL
  ) WHERE place = 1
)
SELECT b.symbol, b.inserted_at, b.current_price, a.current_price AS previous_price,
  100 * CAST(b.current_price - a.current_price AS DOUBLE) / CAST(a.current_price AS DOUBLE) AS computed_pct,
  b.price_change_percentage_24h AS provider_pct
FROM series a JOIN series b ON a.symbol = b.symbol AND b.inserted_at = a.inserted_at + 1
WHERE b.current_price IS NOT NULL AND a.current_price <> 0
