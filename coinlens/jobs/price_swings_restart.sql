-- Windows emitted by two runs of the swing stream split at the median receive time.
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
ordered AS (
  SELECT epoch_us(timestamp) AS us, ROW_NUMBER() OVER (ORDER BY timestamp) AS r,
         COUNT(*) OVER () AS n
  FROM tick_messages),
cut AS (
  SELECT (MIN(us) FILTER (WHERE r = (n + 1) // 2) + MIN(us) FILTER (WHERE r = n // 2 + 1) + 1) // 2 AS c
  FROM ordered),
split AS (SELECT ticks.*, epoch_us(received) < (SELECT c FROM cut) AS first_run FROM ticks),
marks AS (
  SELECT COALESCE(MAX(event_time) FILTER (WHERE first_run) - INTERVAL 1 MINUTE,
                  TIMESTAMPTZ '1970-01-01 00:00:00+00') AS w1,
         MAX(event_time) FILTER (WHERE NOT first_run) - INTERVAL 1 MINUTE AS last2
  FROM split),
bounds AS (SELECT w1, GREATEST(w1, COALESCE(last2, w1)) AS w2 FROM marks),
win AS (
  SELECT id, name, current_price, circulating_supply, first_run,
         date_trunc('minute', event_time) - k * INTERVAL 1 MINUTE AS window_start
  FROM split, range(5) r(k) WHERE event_time IS NOT NULL),
agg AS (
  SELECT id, name, window_start, window_start + INTERVAL 5 MINUTE AS window_end, first_only,
         MIN(current_price) AS min_price, MAX(current_price) AS max_price,
         CAST(ROUND(CAST(CAST((MAX(current_price) - MIN(current_price)) / NULLIF(MIN(current_price), 0) * 100 AS VARCHAR) AS DECIMAL(38, 12)), 3) AS DOUBLE) AS price_change_pct,
         MAX(current_price) * MAX(circulating_supply) AS market_cap
  FROM (SELECT *, true AS first_only FROM win WHERE first_run
        UNION ALL SELECT *, false AS first_only FROM win)
  GROUP BY id, name, window_start, first_only)
SELECT a.id, a.name, a.window_start, a.window_end, a.min_price, a.max_price, a.price_change_pct, a.market_cap
FROM agg a, bounds b
WHERE (a.first_only AND a.window_end <= b.w1)
   OR (NOT a.first_only AND a.window_end > b.w1 AND a.window_end <= b.w2)
