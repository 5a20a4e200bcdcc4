-- Total eligible market cap and distinct coins per day.
WITH base AS (
  SELECT h.coin_id, h.date, COALESCE(h.price * h.circulating_supply, 0.0) AS mc
  FROM price_history h JOIN coin_listing c ON h.coin_id = c.id
  WHERE h.date BETWEEN DATE '2013-04-28' AND DATE '2021-07-31'
    AND c.name IS NOT NULL AND strpos(lower(c.name), 'innovative') = 0)
SELECT date, SUM(mc) AS total_mc, COUNT(DISTINCT coin_id) AS coins FROM base GROUP BY date
