-- (coin, day) pairs with more than one history row.
SELECT coin_id, date, COUNT(*) AS copies,
       COUNT(DISTINCT (price, circulating_supply, volume_24h)) AS variants
FROM price_history WHERE coin_id IS NOT NULL
GROUP BY coin_id, date HAVING COUNT(*) > 1
