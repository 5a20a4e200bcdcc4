-- Rank of every eligible base row by market cap within its day.
WITH base AS (
  SELECT h.coin_id, c.name, h.date, COALESCE(h.price * h.circulating_supply, 0.0) AS mc
  FROM price_history h JOIN coin_listing c ON h.coin_id = c.id
  WHERE h.date BETWEEN DATE '2013-04-28' AND DATE '2021-07-31'
    AND c.name IS NOT NULL AND strpos(lower(c.name), 'innovative') = 0)
SELECT date, coin_id, name, mc, CAST(RANK() OVER (PARTITION BY date ORDER BY mc DESC) AS INTEGER) AS rank
FROM base
