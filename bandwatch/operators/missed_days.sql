-- missed_days: DuckDB statement of the result, over views market_pages, market_history, alert_rules.
WITH days AS (
  SELECT symbol, CAST(unnest(generate_series(min(inserted_at), max(inserted_at), INTERVAL 1 DAY)) AS DATE) AS day
  FROM market_history WHERE symbol IS NOT NULL GROUP BY symbol
),
missing AS (
  SELECT symbol, day, day NOT IN (SELECT inserted_at FROM market_history) AS no_run,
    day - CAST(row_number() OVER (PARTITION BY symbol ORDER BY day) AS INTEGER) AS gap
  FROM days WHERE NOT EXISTS (SELECT 1 FROM market_history h WHERE h.symbol = days.symbol AND h.inserted_at = days.day)
)
SELECT symbol, min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INTEGER) AS days, CAST(count_if(no_run) AS INTEGER) AS run_missed
FROM missing GROUP BY symbol, gap
