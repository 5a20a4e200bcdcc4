-- Days on which a coin's 50-day mean price crosses its 200-day mean.
WITH latest AS (
  SELECT coin_id, date, price
  FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY coin_id, date
             ORDER BY last_updated DESC NULLS LAST, price DESC NULLS LAST,
                      circulating_supply DESC NULLS LAST, volume_24h DESC NULLS LAST,
                      source DESC NULLS LAST) AS rn
    FROM price_history WHERE coin_id IS NOT NULL)
  WHERE rn = 1 AND price > 0 AND isfinite(price)),
means AS (
  SELECT c.id, c.name, l.date, l.price,
         AVG(price) OVER (PARTITION BY c.id ORDER BY l.date
                          RANGE BETWEEN INTERVAL 49 DAYS PRECEDING AND CURRENT ROW) AS fast_mean,
         AVG(price) OVER (PARTITION BY c.id ORDER BY l.date
                          RANGE BETWEEN INTERVAL 199 DAYS PRECEDING AND CURRENT ROW) AS slow_mean,
         MIN(l.date) OVER (PARTITION BY c.id) AS first_date
  FROM latest l JOIN coin_listing c ON l.coin_id = c.id),
gaps AS (
  SELECT *, ROUND((fast_mean - slow_mean) / slow_mean * 100, 4) AS gap_pct
  FROM means WHERE date_diff('day', first_date, date) >= 199),
signs AS (
  SELECT *, LAG(gap_pct > 0) OVER (PARTITION BY id ORDER BY date) AS before FROM gaps)
SELECT id, name, date, price, fast_mean, slow_mean, gap_pct,
       CASE WHEN gap_pct > 0 THEN 'up' ELSE 'down' END AS direction
FROM signs WHERE before <> (gap_pct > 0)
