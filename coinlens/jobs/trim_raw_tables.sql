-- The trimmed history: the five used columns of every history row.
SELECT date, coin_id, price, circulating_supply, volume_24h FROM price_history
