-- History joined to coin names with its calendar year, as stored by year.
SELECT h.coin_id AS id, c.name, h.date, h.price, h.circulating_supply, h.volume_24h,
       CAST(year(h.date) AS INTEGER) AS year
FROM price_history h JOIN coin_listing c ON h.coin_id = c.id
