-- key_date_mismatch: DuckDB statement of the result, over views market_pages, market_history, alert_rules.
WITH tails AS (
  SELECT id, inserted_at,
    CASE WHEN contains(id, '_') THEN regexp_extract(id, '_([^_]*)$', 1) ELSE id END AS tail
  FROM market_history
),
dated AS (
  SELECT id, inserted_at,
    CASE WHEN regexp_full_match(tail, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(tail AS DATE) END AS id_date
  FROM tails
)
SELECT id, inserted_at, id_date, CAST(datediff('day', id_date, inserted_at) AS INTEGER) AS days
FROM dated WHERE id_date IS NULL OR id_date <> inserted_at
