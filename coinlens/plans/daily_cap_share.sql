-- Each eligible coin's share of its day's total market cap.
WITH base AS (
  SELECT h.coin_id, c.name, h.date, COALESCE(h.price * h.circulating_supply, 0.0) AS mc
  FROM price_history h JOIN coin_listing c ON h.coin_id = c.id
  WHERE h.date BETWEEN DATE '2013-04-28' AND DATE '2021-07-31'
    AND c.name IS NOT NULL AND strpos(lower(c.name), 'innovative') = 0),
per_coin AS (SELECT date, coin_id, name, SUM(mc) AS mc FROM base GROUP BY date, coin_id, name),
totals AS (SELECT date, SUM(mc) AS total FROM base GROUP BY date)
SELECT p.date, p.coin_id, p.name, p.mc,
       COALESCE(CAST(ROUND(CAST(CAST(p.mc / NULLIF(t.total, 0) * 100 AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DOUBLE), 0.0) AS share_pct
FROM per_coin p JOIN totals t ON p.date = t.date
