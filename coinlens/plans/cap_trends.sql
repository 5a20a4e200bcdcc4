-- Downsampled market-cap series of the five coins with the largest summed cap.
WITH base AS (
  SELECT h.coin_id, c.name, h.date, h.price * h.circulating_supply AS mc
  FROM price_history h JOIN coin_listing c ON h.coin_id = c.id
  WHERE h.date BETWEEN DATE '2013-04-28' AND DATE '2021-07-31'
    AND c.name IS NOT NULL AND strpos(lower(c.name), 'innovative') = 0),
top AS (SELECT coin_id FROM base GROUP BY coin_id, name ORDER BY SUM(mc) DESC NULLS LAST, coin_id LIMIT 5),
rows_ AS (SELECT b.* FROM base b WHERE b.coin_id IN (SELECT coin_id FROM top)),
numbered AS (
  SELECT name, date, mc,
         ROW_NUMBER() OVER (PARTITION BY name ORDER BY date, coin_id, mc ASC NULLS FIRST) - 1 AS p,
         COUNT(*) OVER (PARTITION BY name) AS c
  FROM rows_),
strided AS (
  SELECT *, ROUND(2000.0 / 5 * c / 3016, 0) AS target FROM numbered)
SELECT name, date, mc FROM strided
WHERE p % (CASE WHEN target = 0 THEN 1
                ELSE GREATEST(CAST(ROUND(CAST(c AS DOUBLE) / target, 0) AS BIGINT), 1) END) = 0
