-- Each joined history row's deviation from its coin's all-time mean price.
WITH joined AS (
  SELECT h.coin_id AS id, c.name, h.date, h.price
  FROM price_history h JOIN coin_listing c ON h.coin_id = c.id),
baseline AS (SELECT id, AVG(price) AS average_price FROM joined GROUP BY id)
SELECT j.id, j.name, j.date, j.price, b.average_price,
       CAST(ROUND(CAST(CAST((j.price - b.average_price) / NULLIF(b.average_price, 0) * 100 AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS deviation_pct
FROM joined j JOIN baseline b ON j.id = b.id
WHERE j.price IS NOT NULL AND b.average_price IS NOT NULL
