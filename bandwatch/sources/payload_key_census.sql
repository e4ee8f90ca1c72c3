-- payload_key_census: DuckDB statement of the result, over views market_pages, market_history, alert_rules.
WITH pages_once AS (
  SELECT DISTINCT ON (fetch_seq) * FROM market_pages
),
gated AS (
  SELECT *,
    CASE WHEN status_code = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'ARRAY'
         THEN coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true)
         ELSE false END AS accepted
  FROM pages_once
),
elements AS (
  SELECT fetch_seq, run_date, fetched_at,
         unnest(json_extract(body, '$[*]')) AS e,
         unnest(range(json_array_length(body)::BIGINT)) AS pos
  FROM gated
  WHERE accepted
),
entries AS (SELECT e, unnest(json_keys(e)) AS json_key FROM elements)
SELECT json_key, count(*) AS objects,
  count(*) FILTER (WHERE json_type(e, '$."' || json_key || '"') = 'NULL') AS nulls,
  json_key IN ('id', 'symbol', 'name', 'image', 'current_price', 'market_cap', 'market_cap_rank', 'total_volume', 'high_24h', 'low_24h', 'price_change_24h', 'price_change_percentage_24h', 'last_updated') AS used
FROM entries GROUP BY json_key
