-- Snapshots that yield no tick, with the reason.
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
  FROM coins WHERE json_extract_string(c, '$.id') IS NOT NULL)
SELECT p.fetched_at, p.status,
       CASE WHEN p.status <> 200 THEN 'http_error' WHEN NOT p.ok THEN 'unparseable' ELSE 'empty' END AS reason
FROM parsed p
WHERE p.status <> 200 OR NOT p.ok
   OR NOT EXISTS (SELECT 1 FROM unnest(json_extract(p.body, '$[*]')) u(x) WHERE json_extract_string(u.x, '$.id') IS NOT NULL)
