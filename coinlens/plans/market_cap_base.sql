-- Eligible daily market-cap rows over the default range.
SELECT h.coin_id, c.name, h.date, h.price * h.circulating_supply AS mc
FROM price_history h JOIN coin_listing c ON h.coin_id = c.id
WHERE h.date BETWEEN DATE '2013-04-28' AND DATE '2021-07-31'
  AND c.name IS NOT NULL AND strpos(lower(c.name), 'innovative') = 0
