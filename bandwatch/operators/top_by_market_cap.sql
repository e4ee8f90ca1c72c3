-- top_by_market_cap: DuckDB statement of the result, over views market_pages, market_history, alert_rules.
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY market_cap DESC NULLS LAST, symbol ASC NULLS LAST, id ASC NULLS LAST, name ASC NULLS LAST) AS position,
    id, symbol, name, market_cap, market_cap_rank, current_price
  FROM market_history
  WHERE inserted_at = (SELECT max(inserted_at) FROM market_history)
) WHERE position BETWEEN 1 AND 10
