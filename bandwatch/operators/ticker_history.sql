-- ticker_history: DuckDB statement of the result, over views market_pages, market_history, alert_rules.
WITH series AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, inserted_at ORDER BY inserted_at DESC NULLS LAST, last_updated DESC NULLS LAST, symbol DESC NULLS LAST, name DESC NULLS LAST, image_url DESC NULLS LAST, current_price DESC NULLS LAST, market_cap DESC NULLS LAST, market_cap_rank DESC NULLS LAST, total_volume DESC NULLS LAST, high_24h DESC NULLS LAST, low_24h DESC NULLS LAST, price_change_24h DESC NULLS LAST, price_change_percentage_24h DESC NULLS LAST, id DESC NULLS LAST) AS place
    FROM market_history WHERE symbol IS NOT NULL
  ) WHERE place = 1
)
SELECT a.symbol, a.inserted_at, a.current_price,
  (SELECT CAST(sum(b.current_price) AS DOUBLE) / count(b.current_price) FROM series b WHERE b.symbol = a.symbol AND b.inserted_at BETWEEN a.inserted_at - 6 AND a.inserted_at) AS avg_price_7d,
  (SELECT stddev_samp(CAST(b.price_change_percentage_24h AS DOUBLE)) FROM series b WHERE b.symbol = a.symbol AND b.inserted_at BETWEEN a.inserted_at - 29 AND a.inserted_at) AS volatility_30d,
  (SELECT max(b.current_price) FROM series b WHERE b.symbol = a.symbol AND b.inserted_at <= a.inserted_at) AS peak_price
FROM series a
