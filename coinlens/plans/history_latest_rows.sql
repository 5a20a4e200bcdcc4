-- One history row per (coin, day): the latest written, then the largest values.
SELECT date, coin_id, price, circulating_supply, volume_24h, source, last_updated
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY coin_id, date
           ORDER BY last_updated DESC NULLS LAST, price DESC NULLS LAST,
                    circulating_supply DESC NULLS LAST, volume_24h DESC NULLS LAST,
                    source DESC NULLS LAST) AS rn
  FROM price_history WHERE coin_id IS NOT NULL)
WHERE rn = 1
