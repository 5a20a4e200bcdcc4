-- The five largest eligible coins on the first day of the data set.
WITH base AS (
  SELECT h.coin_id, c.name, COALESCE(h.price * h.circulating_supply, 0.0) AS mc
  FROM price_history h JOIN coin_listing c ON h.coin_id = c.id
  WHERE h.date = DATE '2013-04-28'
    AND c.name IS NOT NULL AND strpos(lower(c.name), 'innovative') = 0),
per_coin AS (SELECT coin_id, MAX(name) AS name, MAX(mc) AS mc FROM base GROUP BY coin_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY mc DESC, coin_id) AS INTEGER) AS position, coin_id, name, mc
FROM per_coin ORDER BY mc DESC, coin_id LIMIT 5
