-- History coin ids that match no listed coin.
SELECT h.coin_id, COUNT(*) AS rows, MIN(h.date) AS first_date, MAX(h.date) AS last_date
FROM price_history h
WHERE h.coin_id IS NOT NULL AND h.coin_id NOT IN (SELECT id FROM coin_listing)
GROUP BY h.coin_id
