-- History joined to coin names, as stored.
SELECT h.coin_id AS id, c.name, h.date, h.price, h.circulating_supply, h.volume_24h
FROM price_history h JOIN coin_listing c ON h.coin_id = c.id
