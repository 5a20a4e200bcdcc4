-- Traded volume per day over eligible coins.
SELECT h.date, SUM(COALESCE(h.volume_24h, 0.0)) AS volume
FROM price_history h JOIN coin_listing c ON h.coin_id = c.id
WHERE c.name IS NOT NULL AND strpos(lower(c.name), 'innovative') = 0
GROUP BY h.date
