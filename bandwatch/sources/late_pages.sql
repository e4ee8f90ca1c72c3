-- late_pages: DuckDB statement of the result, over views market_pages, market_history, alert_rules.
SELECT DISTINCT ON (fetch_seq) fetch_seq, fetched_at, run_date, status_code,
  CAST(datediff('day', CAST(fetched_at AS DATE), run_date) AS INTEGER) AS days_late
FROM market_pages WHERE run_date > CAST(fetched_at AS DATE)
