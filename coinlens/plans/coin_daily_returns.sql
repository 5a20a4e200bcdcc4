-- Day-over-day price change per coin over the latest-written row of each day.
WITH latest AS (
  SELECT coin_id, date, price
  FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY coin_id, date
             ORDER BY last_updated DESC NULLS LAST, price DESC NULLS LAST,
                      circulating_supply DESC NULLS LAST, volume_24h DESC NULLS LAST,
                      source DESC NULLS LAST) AS rn
    FROM price_history WHERE coin_id IS NOT NULL)
  WHERE rn = 1),
joined AS (
  SELECT l.coin_id AS id, c.name, l.date, l.price
  FROM latest l JOIN coin_listing c ON l.coin_id = c.id),
paired AS (
  SELECT id, name, date, price,
         LAG(date) OVER (PARTITION BY id ORDER BY date) AS prev_date,
         LAG(price) OVER (PARTITION BY id ORDER BY date) AS prev_price
  FROM joined)
SELECT id, name, date, price, prev_date, prev_price,
       CAST(date_diff('day', prev_date, date) AS INTEGER) AS gap_days,
       CAST(ROUND(CAST(CAST((price - prev_price) / NULLIF(prev_price, 0) * 100 AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DOUBLE) AS return_pct
FROM paired
