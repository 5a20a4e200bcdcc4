-- Monthly traded volume of 2013 beside the mean of its months with data.
WITH months AS (
  SELECT CAST(month(h.date) AS INTEGER) AS month,
         CAST(ROUND(CAST(CAST(SUM(COALESCE(h.volume_24h, 0.0)) AS VARCHAR) AS DECIMAL(38, 6)), 2) AS DOUBLE) AS monthly_volume
  FROM price_history h JOIN coin_listing c ON h.coin_id = c.id
  WHERE h.date BETWEEN DATE '2013-01-01' AND DATE '2013-12-31'
    AND c.name IS NOT NULL AND strpos(lower(c.name), 'innovative') = 0
  GROUP BY month(h.date))
SELECT month, monthly_volume,
       CAST(ROUND(CAST(CAST(AVG(monthly_volume) OVER () AS VARCHAR) AS DECIMAL(38, 6)), 2) AS DOUBLE) AS yearly_avg
FROM months
