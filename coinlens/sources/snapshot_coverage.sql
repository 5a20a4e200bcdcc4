-- Per well-formed snapshot: objects, objects with an id, of those the ones
-- without a price, and distinct ids.
WITH e AS (
  SELECT s.fetched_at, s.status, s.body,
         s.status = 200 AND CASE WHEN json_valid(s.body)
                                 THEN json_type(CASE WHEN json_valid(s.body) THEN s.body END) = 'ARRAY'
                                 ELSE false END AS is_array
  FROM market_snapshots s),
parsed AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, fetched_at, status, CASE WHEN is_array THEN body END AS body,
         is_array AND NOT EXISTS (SELECT 1 FROM unnest(CASE WHEN is_array THEN json_extract(body, '$[*]') END) u(x)
                                  WHERE json_type(u.x) <> 'OBJECT') AS ok
  FROM e),
elems AS MATERIALIZED (
  SELECT rid, json_extract_string(c, '$.id') AS id,
         CASE WHEN json_type(c, '$.current_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
              THEN 1 END AS has_price
  FROM (SELECT rid, unnest(json_extract(body, '$[*]')) AS c FROM parsed WHERE ok))
SELECT p.fetched_at, p.status,
       CAST(json_array_length(p.body) AS INTEGER) AS objects,
       CAST((SELECT COUNT(*) FROM elems e WHERE e.rid = p.rid AND e.id IS NOT NULL) AS INTEGER) AS coins,
       CAST((SELECT COUNT(*) FROM elems e WHERE e.rid = p.rid AND e.id IS NOT NULL AND e.has_price IS NULL) AS INTEGER) AS missing_price,
       CAST((SELECT COUNT(DISTINCT e.id) FROM elems e WHERE e.rid = p.rid) AS INTEGER) AS distinct_coins
FROM parsed p WHERE p.ok
