-- History coverage of each listed coin.
SELECT c.id, c.name, COUNT(*) AS rows, COUNT(DISTINCT h.date) AS days,
       MIN(h.date) AS first_date, MAX(h.date) AS last_date,
       CAST(date_diff('day', MIN(h.date), MAX(h.date)) + 1 - COUNT(DISTINCT h.date) AS BIGINT) AS gap_days
FROM coin_listing c JOIN price_history h ON h.coin_id = c.id
GROUP BY c.id, c.name
