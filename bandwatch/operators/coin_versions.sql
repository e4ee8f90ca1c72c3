-- coin_versions: DuckDB statement of the result, over views market_pages, market_history, alert_rules.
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
records AS (
  SELECT fetch_seq, run_date, fetched_at, CAST(pos AS INTEGER) AS pos,
    json_extract_string(e, '$.id') AS coin_id,
    json_extract_string(e, '$.symbol') AS symbol,
    json_extract_string(e, '$.name') AS name,
    json_extract_string(e, '$.image') AS image,
    TRY_CAST(json_extract_string(e, '$.current_price') AS DECIMAL(38,18)) AS current_price,
    TRY_CAST(json_extract_string(e, '$.market_cap') AS DECIMAL(38,18)) AS market_cap,
    TRY_CAST(json_extract_string(e, '$.market_cap_rank') AS DECIMAL(38,18)) AS market_cap_rank,
    TRY_CAST(json_extract_string(e, '$.total_volume') AS DECIMAL(38,18)) AS total_volume,
    TRY_CAST(json_extract_string(e, '$.high_24h') AS DECIMAL(38,18)) AS high_24h,
    TRY_CAST(json_extract_string(e, '$.low_24h') AS DECIMAL(38,18)) AS low_24h,
    TRY_CAST(json_extract_string(e, '$.price_change_24h') AS DECIMAL(38,18)) AS price_change_24h,
    TRY_CAST(json_extract_string(e, '$.price_change_percentage_24h') AS DECIMAL(38,18)) AS price_change_percentage_24h,
    json_extract_string(e, '$.last_updated') AS last_updated
  FROM elements
),
marked AS (
  SELECT *, CASE WHEN lag(fetch_seq) OVER w IS NOT NULL AND symbol IS NOT DISTINCT FROM lag(symbol) OVER w
    AND name IS NOT DISTINCT FROM lag(name) OVER w AND image IS NOT DISTINCT FROM lag(image) OVER w THEN 0 ELSE 1 END AS starts
  FROM records WHERE coin_id IS NOT NULL
  WINDOW w AS (PARTITION BY coin_id ORDER BY fetch_seq, pos)
),
numbered AS (
  SELECT *, CAST(sum(starts) OVER (PARTITION BY coin_id ORDER BY fetch_seq, pos ROWS UNBOUNDED PRECEDING) AS INTEGER) AS version FROM marked
)
SELECT coin_id, version, symbol, name, image, min(fetch_seq) AS first_seq, max(fetch_seq) AS last_seq,
  arg_min(run_date, fetch_seq) AS first_date, count(*) AS quotes, version = max(version) OVER (PARTITION BY coin_id) AS is_current
FROM numbered GROUP BY coin_id, version, symbol, name, image
