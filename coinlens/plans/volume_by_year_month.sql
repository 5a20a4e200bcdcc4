-- Monthly traded volume and the yearly mean of months, for every year.
WITH months AS (
  SELECT CAST(year(h.date) AS INTEGER) AS year, CAST(month(h.date) AS INTEGER) AS month,
         CAST(ROUND(CAST(CAST(SUM(COALESCE(h.volume_24h, 0.0)) AS VARCHAR) AS DECIMAL(38, 6)), 2) AS DOUBLE) AS monthly_volume
  FROM price_history h JOIN coin_listing c ON h.coin_id = c.id
  WHERE c.name IS NOT NULL AND strpos(lower(c.name), 'innovative') = 0
  GROUP BY year(h.date), month(h.date))
SELECT year, month, monthly_volume,
       CAST(ROUND(CAST(CAST(AVG(monthly_volume) OVER (PARTITION BY year) AS VARCHAR) AS DECIMAL(38, 6)), 2) AS DOUBLE) AS yearly_avg
FROM months
