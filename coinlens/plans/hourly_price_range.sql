-- Low and high price and tick count per coin in closed UTC hours.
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
  FROM t)
SELECT id, name, date_trunc('hour', event_time) AS window_start,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       MIN(current_price) AS min_price, MAX(current_price) AS max_price, COUNT(*) AS ticks
FROM ticks WHERE event_time IS NOT NULL
GROUP BY id, name, date_trunc('hour', event_time)
HAVING date_trunc('hour', event_time) + INTERVAL 1 HOUR <= (SELECT MAX(event_time) - INTERVAL 1 MINUTE FROM ticks)
