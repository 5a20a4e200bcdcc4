-- Daily share of the five largest coins and of Others, zero-filled and
-- kept on every k-th date, k = max(trunc(D / (2000 / 6)), 1).
WITH base AS (
  SELECT h.coin_id, c.name, h.date, COALESCE(h.price * h.circulating_supply, 0.0) AS mc
  FROM price_history h JOIN coin_listing c ON h.coin_id = c.id
  WHERE h.date BETWEEN DATE '2013-04-28' AND DATE '2021-07-31'
    AND c.name IS NOT NULL AND strpos(lower(c.name), 'innovative') = 0),
top AS (SELECT coin_id FROM base GROUP BY coin_id, name ORDER BY SUM(mc) DESC NULLS LAST, coin_id LIMIT 5),
labelled AS (
  SELECT date, CASE WHEN coin_id IN (SELECT coin_id FROM top) THEN name ELSE 'Others' END AS label, mc
  FROM base),
per_label AS (SELECT date, label, SUM(mc) AS label_mc FROM labelled GROUP BY date, label),
shares AS (
  SELECT date, label,
         COALESCE(CAST(ROUND(CAST(CAST(label_mc / NULLIF(SUM(label_mc) OVER (PARTITION BY date), 0) * 100 AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DOUBLE), 0.0) AS pct
  FROM per_label),
dates AS (SELECT DISTINCT date FROM per_label),
pos AS (SELECT date, ROW_NUMBER() OVER (ORDER BY date) - 1 AS p, COUNT(*) OVER () AS d FROM dates),
kept AS (SELECT date FROM pos WHERE p % GREATEST(CAST(FLOOR(CAST(d AS DOUBLE) / (2000.0 / 6)) AS BIGINT), 1) = 0),
labels AS (SELECT DISTINCT label FROM per_label)
SELECT k.date, l.label, COALESCE(s.pct, 0.0) AS Percentage
FROM kept k CROSS JOIN labels l LEFT JOIN shares s ON s.date = k.date AND s.label = l.label
