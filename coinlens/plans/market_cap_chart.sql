-- Daily total market cap kept on every k-th date, k = max(trunc(D / 2000), 1).
WITH base AS (
  SELECT h.date, COALESCE(h.price * h.circulating_supply, 0.0) AS mc
  FROM price_history h JOIN coin_listing c ON h.coin_id = c.id
  WHERE h.date BETWEEN DATE '2013-04-28' AND DATE '2021-07-31'
    AND c.name IS NOT NULL AND strpos(lower(c.name), 'innovative') = 0),
totals AS (SELECT date, SUM(mc) AS total_mc FROM base GROUP BY date),
pos AS (SELECT date, total_mc, ROW_NUMBER() OVER (ORDER BY date) - 1 AS p, COUNT(*) OVER () AS d FROM totals)
SELECT date, total_mc FROM pos
WHERE p % GREATEST(CAST(FLOOR(CAST(d AS DOUBLE) / 2000.0) AS BIGINT), 1) = 0
