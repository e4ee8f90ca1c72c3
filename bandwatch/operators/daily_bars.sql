-- daily_bars: DuckDB statement of the result, over views market_pages, market_history, alert_rules.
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
timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(last_updated, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
         THEN TRY_CAST(regexp_extract(last_updated, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?)', 1) AS TIMESTAMP) - to_minutes(CASE WHEN regexp_matches(last_updated, '[+-]\d{2}:\d{2}$') THEN (CASE WHEN substr(last_updated, length(last_updated) - 5, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(last_updated, length(last_updated) - 4, 2) AS INTEGER) * 60 + CAST(substr(last_updated, length(last_updated) - 1, 2) AS INTEGER)) ELSE 0 END)
    END AS lu_ts
  FROM records
),
reasoned AS (
  SELECT *,
    CASE WHEN symbol IS NULL THEN 'no_symbol'
         WHEN length(symbol) > 10 OR length(name) > 50 OR length(image) > 255 THEN 'width'
         WHEN lu_ts IS NULL THEN 'timestamp'
         WHEN abs(round(current_price, 2)) >= 10000000000000000 OR abs(round(high_24h, 2)) >= 10000000000000000 OR abs(round(low_24h, 2)) >= 10000000000000000 OR abs(round(price_change_24h, 2)) >= 10000000000000000 OR abs(round(price_change_percentage_24h, 2)) >= 10000000000000000 OR round(market_cap, 0) NOT BETWEEN -9223372036854775808 AND 9223372036854775807 OR round(total_volume, 0) NOT BETWEEN -9223372036854775808 AND 9223372036854775807 OR round(market_cap_rank, 0) NOT BETWEEN -2147483648 AND 2147483647 THEN 'overflow'
    END AS reason
  FROM timed
),
staged AS (
  SELECT symbol || '_' || strftime(run_date, '%Y-%m-%d') AS id, symbol, name, image AS image_url,
    CAST(round(current_price, 2) AS DECIMAL(18,2)) AS current_price,
    CAST(round(market_cap, 0) AS BIGINT) AS market_cap,
    CAST(round(market_cap_rank, 0) AS INTEGER) AS market_cap_rank,
    CAST(round(total_volume, 0) AS BIGINT) AS total_volume,
    CAST(round(high_24h, 2) AS DECIMAL(18,2)) AS high_24h, CAST(round(low_24h, 2) AS DECIMAL(18,2)) AS low_24h, CAST(round(price_change_24h, 2) AS DECIMAL(18,2)) AS price_change_24h, CAST(round(price_change_percentage_24h, 2) AS DECIMAL(18,2)) AS price_change_percentage_24h,
    lu_ts AS last_updated, current_price AS exact_price, run_date AS inserted_at, fetch_seq, pos, coin_id
  FROM reasoned
  WHERE reason IS NULL
),
counted AS (
  SELECT *, CAST(last_updated AS DATE) AS quote_date FROM (
    SELECT *, row_number() OVER (PARTITION BY coin_id, last_updated ORDER BY fetch_seq DESC, pos) AS place
    FROM staged WHERE coin_id IS NOT NULL AND exact_price IS NOT NULL
  ) WHERE place = 1
)
SELECT coin_id, quote_date, last(symbol ORDER BY last_updated) AS symbol, first(exact_price ORDER BY last_updated) AS open,
  max(exact_price) AS high, min(exact_price) AS low, last(exact_price ORDER BY last_updated) AS close, count(*) AS quotes
FROM counted GROUP BY coin_id, quote_date
