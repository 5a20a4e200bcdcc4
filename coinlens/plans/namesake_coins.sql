-- Lower-cased names held by two or more coin ids.
SELECT lower(name) AS name_key, COUNT(DISTINCT id) AS coins, MIN(id) AS smallest_id
FROM coin_listing WHERE name IS NOT NULL
GROUP BY lower(name) HAVING COUNT(DISTINCT id) >= 2
