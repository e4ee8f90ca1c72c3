-- duplicate_ids: DuckDB statement of the result, over views market_pages, market_history, alert_rules.
WITH distinct_rows AS (
  SELECT id, count(*) AS n FROM (SELECT DISTINCT * FROM market_history) GROUP BY id
),
repeated AS (
  SELECT id, count(*) AS rows,
    coalesce(list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)), []) AS names
  FROM market_history GROUP BY id HAVING count(*) >= 2
)
SELECT r.id, r.rows, d.n AS distinct_rows, r.names
FROM repeated r JOIN distinct_rows d ON r.id = d.id
