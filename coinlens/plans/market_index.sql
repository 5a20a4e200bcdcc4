WITH latest AS (
  SELECT * FROM price_history WHERE coin_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY coin_id, date ORDER BY last_updated DESC NULLS LAST, price DESC NULLS LAST,
    circulating_supply DESC NULLS LAST, volume_24h DESC NULLS LAST, source DESC NULLS LAST) = 1),
usable AS (
  SELECT l.date, l.coin_id, l.price, l.circulating_supply AS supply FROM latest l JOIN coin_listing c ON c.id = l.coin_id
  WHERE c.name NOT ILIKE '%innovative%' AND l.price > 0 AND isfinite(l.price)
    AND l.circulating_supply > 0 AND isfinite(l.circulating_supply)),
days AS (SELECT date, lag(date) OVER (ORDER BY date) AS before FROM (SELECT DISTINCT date FROM usable)),
months AS (
  SELECT date_trunc('month', date) AS month, arg_min(coalesce(before, date), date) AS chosen_on FROM days GROUP BY month),
members AS (
  SELECT m.month, u.coin_id FROM months m JOIN usable u ON u.date = m.chosen_on
  QUALIFY row_number() OVER (PARTITION BY m.month ORDER BY u.price * u.supply DESC, u.coin_id) <= 30),
steps AS (
  SELECT d.date, count(*) AS members, sum(t.price * y.supply) / sum(y.price * y.supply) AS step
  FROM days d JOIN members m ON m.month = date_trunc('month', d.date)
  JOIN usable t ON t.date = d.date AND t.coin_id = m.coin_id
  JOIN usable y ON y.date = d.before AND y.coin_id = m.coin_id GROUP BY d.date)
SELECT date, 1000 * product(coalesce(step, 1)) OVER (ORDER BY date) AS level, coalesce(members, 0) AS members
FROM days LEFT JOIN steps USING (date)
