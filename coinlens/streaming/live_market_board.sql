-- Each live coin's last price, market cap, rank and change over an hour.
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
priced AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY event_time DESC, "offset" DESC, partition DESC) AS back
  FROM ticks WHERE id IS NOT NULL AND event_time IS NOT NULL AND current_price IS NOT NULL),
latest AS (SELECT * FROM priced WHERE back = 1),
supplies AS (
  SELECT id, arg_min(circulating_supply, back) AS supply FROM priced WHERE circulating_supply IS NOT NULL GROUP BY id),
earlier AS (
  SELECT p.id, arg_min(p.current_price, p.back) AS before
  FROM priced p JOIN latest l ON p.id = l.id AND p.event_time <= l.event_time - INTERVAL 1 HOUR GROUP BY p.id),
board AS (
  SELECT l.id, l.name, l.event_time, l.current_price, l.current_price * s.supply AS market_cap, e.before
  FROM latest l LEFT JOIN supplies s ON l.id = s.id LEFT JOIN earlier e ON l.id = e.id)
SELECT id, name, event_time, current_price, market_cap,
       CASE WHEN market_cap IS NOT NULL
            THEN CAST(rank() OVER (ORDER BY market_cap DESC NULLS LAST) AS INTEGER) END AS cap_rank,
       round((current_price - before) / nullif(before, 0) * 100, 2) AS change_1h_pct
FROM board
