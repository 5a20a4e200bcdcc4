-- Closed sliding-window price swings over the ticks of the snapshots.
WITH e AS (
  SELECT s.fetched_at, s.status, s.body,
         s.status = 200 AND CASE WHEN json_valid(s.body)
                                 THEN json_type(CASE WHEN json_valid(s.body) THEN s.body END) = 'ARRAY'
                                 ELSE false END AS is_array
  FROM market_snapshots s),
parsed AS (
  SELECT fetched_at, status, CASE WHEN is_array THEN body END AS body, is_array,
         is_array AND NOT EXISTS (SELECT 1 FROM unnest(CASE WHEN is_array THEN json_extract(body, '$[*]') END) u(x)
                                  WHERE json_type(u.x) <> 'OBJECT') AS ok
  FROM e),
coins AS (
  SELECT fetched_at, unnest(json_extract(body, '$[*]')) AS c FROM parsed WHERE ok),
snap_ticks AS (
  SELECT fetched_at AS timestamp, json_extract_string(c, '$.id') AS id, json_extract_string(c, '$.name') AS name,
         CASE WHEN json_type(c, '$.current_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(c, '$.current_price') AS DOUBLE) END AS current_price,
         CASE WHEN json_type(c, '$.circulating_supply') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(c, '$.circulating_supply') AS DOUBLE) END AS circulating_supply,
         CASE WHEN json_type(c, '$.total_volume') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(c, '$.total_volume') AS DOUBLE) END AS total_volume
  FROM coins WHERE json_extract_string(c, '$.id') IS NOT NULL),
ticks AS (SELECT timestamp AS event_time, id, name, current_price, circulating_supply FROM snap_ticks),
win AS (
  SELECT id, name, current_price, circulating_supply, event_time,
         date_trunc('minute', event_time) - k * INTERVAL 1 MINUTE AS window_start
  FROM ticks, range(5) r(k) WHERE event_time IS NOT NULL),
swings AS (
  SELECT id, name, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
         MIN(current_price) AS min_price, MAX(current_price) AS max_price,
         CAST(ROUND(CAST(CAST((MAX(current_price) - MIN(current_price)) / NULLIF(MIN(current_price), 0) * 100 AS VARCHAR) AS DECIMAL(38, 12)), 3) AS DOUBLE) AS price_change_pct,
         MAX(current_price) * MAX(circulating_supply) AS market_cap
  FROM win GROUP BY id, name, window_start)
SELECT * FROM swings WHERE window_end <= (SELECT MAX(event_time) - INTERVAL 1 MINUTE FROM ticks)
