-- Daily ranks of the five largest coins of the start day, kept on every k-th
-- date, k = max(trunc(D / (2000 / 5)), 1).
WITH base AS (
  SELECT h.coin_id, c.name, h.date, COALESCE(h.price * h.circulating_supply, 0.0) AS mc
  FROM price_history h JOIN coin_listing c ON h.coin_id = c.id
  WHERE h.date BETWEEN DATE '2013-04-28' AND DATE '2021-07-31'
    AND c.name IS NOT NULL AND strpos(lower(c.name), 'innovative') = 0),
cohort AS (
  SELECT coin_id FROM base WHERE date = DATE '2013-04-28'
  GROUP BY coin_id ORDER BY MAX(mc) DESC, coin_id LIMIT 5),
rows_ AS (SELECT * FROM base WHERE coin_id IN (SELECT coin_id FROM cohort)),
dates AS (SELECT DISTINCT date FROM rows_),
pos AS (SELECT date, ROW_NUMBER() OVER (ORDER BY date) - 1 AS p, COUNT(*) OVER () AS d FROM dates),
kept AS (SELECT date FROM pos WHERE p % GREATEST(CAST(FLOOR(CAST(d AS DOUBLE) / (2000.0 / 5)) AS BIGINT), 1) = 0)
SELECT r.date, r.name, r.mc, CAST(RANK() OVER (PARTITION BY r.date ORDER BY r.mc DESC) AS INTEGER) AS rank
FROM rows_ r WHERE r.date IN (SELECT date FROM kept)
