-- Every tick beside the matching baselines, over both runs together.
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
base AS (
  SELECT c.name, AVG(h.price) AS average_price
  FROM price_history h JOIN coin_listing c ON h.coin_id = c.id
  GROUP BY c.id, c.name HAVING AVG(h.price) IS NOT NULL)
SELECT t.id, t.name, t.current_price, t.circulating_supply, t.total_volume,
       b.average_price AS historical_avg_price,
       CAST(ROUND(CAST(CAST((t.current_price - b.average_price) / NULLIF(b.average_price, 0) * 100 AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS deviation_pct,
       t.current_price * t.circulating_supply AS market_cap
FROM ticks t JOIN base b ON lower(t.id) = lower(b.name)
