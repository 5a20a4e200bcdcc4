WITH after AS (
  SELECT * FROM price_history WHERE coin_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY coin_id, date ORDER BY last_updated DESC NULLS LAST, price DESC NULLS LAST,
    circulating_supply DESC NULLS LAST, volume_24h DESC NULLS LAST, source DESC NULLS LAST) = 1),
before AS (
  SELECT * FROM price_history WHERE coin_id IS NOT NULL AND (last_updated < TIMESTAMPTZ '2021-01-01 00:00:00+00' OR last_updated IS NULL)
  QUALIFY row_number() OVER (PARTITION BY coin_id, date ORDER BY last_updated DESC NULLS LAST, price DESC NULLS LAST,
    circulating_supply DESC NULLS LAST, volume_24h DESC NULLS LAST, source DESC NULLS LAST) = 1),
eligible AS (SELECT id FROM coin_listing WHERE name NOT ILIKE '%innovative%'),
pairs AS (
  SELECT a.date, b.coin_id IS NULL OR (a.price, a.circulating_supply, a.volume_24h) IS DISTINCT FROM
      (b.price, b.circulating_supply, b.volume_24h) AS changed, b.coin_id IS NOT NULL AS old,
    coalesce(a.price * a.circulating_supply, 0) AS cap, coalesce(a.volume_24h, 0) AS volume,
    coalesce(b.price * b.circulating_supply, 0) AS old_cap, coalesce(b.volume_24h, 0) AS old_vol
  FROM after a LEFT JOIN before b USING (coin_id, date) WHERE a.coin_id IN (SELECT id FROM eligible))
SELECT date, count(*) FILTER (changed) AS changed_coins, sum(old_cap) FILTER (old) AS old_market_cap,
  sum(cap) AS market_cap, sum(old_vol) FILTER (old) AS old_volume, sum(volume) AS volume
FROM pairs GROUP BY date HAVING count(*) FILTER (changed) > 0
