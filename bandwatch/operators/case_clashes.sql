-- case_clashes: DuckDB statement of the result, over views market_pages, market_history, alert_rules.
WITH symbols AS (
  SELECT symbol, max(is_rule) AS is_rule FROM (
    SELECT symbol, 1 AS is_rule FROM alert_rules
    UNION ALL
    SELECT symbol, 0 AS is_rule FROM market_history
  ) WHERE symbol IS NOT NULL GROUP BY symbol
)
SELECT lower(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS folded,
  list_sort(list(symbol)) AS variants, CAST(sum(is_rule) AS INTEGER) AS in_rules
FROM symbols
GROUP BY lower(regexp_replace(symbol, '^\s+|\s+$', '', 'g'))
HAVING count(*) >= 2
