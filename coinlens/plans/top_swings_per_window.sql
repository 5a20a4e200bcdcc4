-- The five largest price swings of each closed window.
WITH m AS (
  SELECT partition, "offset", timestamp AS received, decode(value) AS v FROM tick_messages),
d AS (
  SELECT partition, "offset", received, v,
         CASE WHEN json_valid(v) THEN json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT' ELSE false END AS ok
  FROM m),
t AS (
  SELECT partition, "offset", received, ok, v, CASE WHEN ok THEN v END AS vj,
         json_extract_string(vj, '$.timestamp') AS ts_text,
         json_extract_string(vj, '$.id') AS id,
         json_extract_string(vj, '$.name') AS name,
         CASE WHEN json_type(vj, '$.current_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(vj, '$.current_price') AS DOUBLE) END AS current_price,
         CASE WHEN json_type(vj, '$.circulating_supply') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(vj, '$.circulating_supply') AS DOUBLE) END AS circulating_supply,
         CASE WHEN json_type(vj, '$.total_volume') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(vj, '$.total_volume') AS DOUBLE) END AS total_volume
  FROM d),
ticks AS (
  SELECT *, CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
                 THEN TRY_CAST(ts_text AS TIMESTAMPTZ) END AS event_time
  FROM t),
win AS (
  SELECT id, name, current_price, circulating_supply, event_time,
         date_trunc('minute', event_time) - k * INTERVAL 1 MINUTE AS window_start
  FROM ticks, range(5) r(k) WHERE event_time IS NOT NULL),
swings AS (
  SELECT id, name, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
         MIN(current_price) AS min_price, MAX(current_price) AS max_price,
         CAST(ROUND(CAST(CAST((MAX(current_price) - MIN(current_price)) / NULLIF(MIN(current_price), 0) * 100 AS VARCHAR) AS DECIMAL(38, 12)), 3) AS DOUBLE) AS price_change_pct,
         MAX(current_price) * MAX(circulating_supply) AS market_cap
  FROM win GROUP BY id, name, window_start),
ranked AS (
  SELECT window_start, CAST(ROW_NUMBER() OVER (PARTITION BY window_start
           ORDER BY price_change_pct DESC, id, name) AS INTEGER) AS position, id, name, price_change_pct
  FROM swings WHERE window_end <= (SELECT MAX(event_time) - INTERVAL 1 MINUTE FROM ticks) AND price_change_pct IS NOT NULL)
SELECT * FROM ranked WHERE position <= 5
