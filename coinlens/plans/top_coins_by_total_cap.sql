-- The five coins with the largest summed market cap.
WITH base AS (
  SELECT h.coin_id, c.name, h.price * h.circulating_supply AS mc
  FROM price_history h JOIN coin_listing c ON h.coin_id = c.id
  WHERE h.date BETWEEN DATE '2013-04-28' AND DATE '2021-07-31'
    AND c.name IS NOT NULL AND strpos(lower(c.name), 'innovative') = 0),
totals AS (SELECT coin_id, name, SUM(mc) AS mc_summed FROM base GROUP BY coin_id, name)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY mc_summed DESC NULLS LAST, coin_id) AS INTEGER) AS position,
       coin_id, name, mc_summed
FROM totals ORDER BY mc_summed DESC NULLS LAST, coin_id LIMIT 5
