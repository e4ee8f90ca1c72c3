-- page_rejects: DuckDB statement of the result, over views market_pages, market_history, alert_rules.
WITH pages_once AS (
  SELECT DISTINCT ON (fetch_seq) * FROM market_pages
),
gated AS (
  SELECT *,
    CASE WHEN status_code = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'ARRAY'
         THEN coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true)
         ELSE false END AS accepted
  FROM pages_once
)
SELECT fetch_seq, run_date, request, status_code, CASE WHEN status_code <> 200 THEN 'status' WHEN NOT accepted THEN 'body' END AS reason
FROM gated WHERE NOT accepted
