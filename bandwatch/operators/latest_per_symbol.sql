-- latest_per_symbol: DuckDB statement of the result, over views market_pages, market_history, alert_rules.
SELECT symbol, id, inserted_at, last_updated, current_price, market_cap, price_change_percentage_24h
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY symbol
    ORDER BY inserted_at DESC, last_updated DESC NULLS LAST, market_cap_rank ASC NULLS LAST, name ASC NULLS LAST) AS rn
  FROM market_history WHERE symbol IS NOT NULL
) WHERE rn = 1
