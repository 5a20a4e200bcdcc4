-- Every coin's price series downsampled with target = round(400 * c / span).
WITH rows_ AS (
  SELECT h.coin_id AS id, h.date, h.price
  FROM price_history h JOIN coin_listing c ON h.coin_id = c.id
  WHERE h.date BETWEEN DATE '2013-04-28' AND DATE '2021-07-31'),
numbered AS (
  SELECT id, date, price,
         ROW_NUMBER() OVER (PARTITION BY id ORDER BY date, price ASC NULLS FIRST) - 1 AS p,
         COUNT(*) OVER (PARTITION BY id) AS c
  FROM rows_),
strided AS (SELECT *, ROUND(400.0 * c / 3016, 0) AS target FROM numbered)
SELECT id, date, price FROM strided
WHERE p % (CASE WHEN target = 0 THEN 1
                ELSE GREATEST(CAST(ROUND(CAST(c AS DOUBLE) / target, 0) AS BIGINT), 1) END) = 0
