-- Mean prices stored with the fixed run stamp and read back.
SELECT c.id, c.name, AVG(h.price) AS average_price, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS date_time
FROM price_history h JOIN coin_listing c ON h.coin_id = c.id
GROUP BY c.id, c.name
