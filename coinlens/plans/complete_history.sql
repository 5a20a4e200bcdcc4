WITH latest AS (
  SELECT * FROM price_history WHERE coin_id IN (SELECT id FROM coin_listing)
  QUALIFY row_number() OVER (PARTITION BY coin_id, date ORDER BY last_updated DESC NULLS LAST, price DESC NULLS LAST,
    circulating_supply DESC NULLS LAST, volume_24h DESC NULLS LAST, source DESC NULLS LAST) = 1),
days AS (
  SELECT coin_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM latest GROUP BY coin_id),
filled AS (
  SELECT d.date, d.coin_id, l.volume_24h,
    last_value(l.price IGNORE NULLS) OVER so_far AS price,
    last_value(l.circulating_supply IGNORE NULLS) OVER so_far AS circulating_supply,
    last_value(CASE WHEN l.price IS NOT NULL THEN l.date END IGNORE NULLS) OVER so_far AS priced_on
  FROM days d LEFT JOIN latest l USING (coin_id, date)
  WINDOW so_far AS (PARTITION BY d.coin_id ORDER BY d.date))
SELECT date, coin_id, price, circulating_supply, coalesce(volume_24h, 0.0) AS volume_24h,
  (date - priced_on)::INTEGER AS price_age_days
FROM filled
