-- status_code_counts: DuckDB statement of the result, over views market_pages, market_history, alert_rules.
WITH gated AS (
  SELECT *,
    CASE WHEN status_code = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'ARRAY'
         THEN coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true)
         ELSE false END AS accepted
  FROM market_pages
)
SELECT run_date, status_code, count(DISTINCT fetch_seq) AS pages, count(*) AS landed,
  count(DISTINCT fetch_seq) FILTER (WHERE accepted) AS accepted
FROM gated GROUP BY run_date, status_code
