-- repair_history: DuckDB statement of the result, over views market_pages, market_history, alert_rules.
SELECT id, symbol, name, image_url, current_price, market_cap, market_cap_rank, total_volume, high_24h, low_24h, price_change_24h, price_change_percentage_24h, last_updated, inserted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY inserted_at DESC NULLS LAST, last_updated DESC NULLS LAST, id DESC NULLS LAST, symbol DESC NULLS LAST, name DESC NULLS LAST, image_url DESC NULLS LAST, current_price DESC NULLS LAST, market_cap DESC NULLS LAST, market_cap_rank DESC NULLS LAST, total_volume DESC NULLS LAST, high_24h DESC NULLS LAST, low_24h DESC NULLS LAST, price_change_24h DESC NULLS LAST, price_change_percentage_24h DESC NULLS LAST) AS place
  FROM market_history
) WHERE place = 1
