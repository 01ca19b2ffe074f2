-- The whole fact after every delivery, compared with the one before it.
WITH d AS (
  SELECT DISTINCT record_id, delivery_no, date_trunc('month', tdate)::DATE AS month, CAST(amount AS DECIMAL(18, 4)) AS amt FROM record_deliveries
), f AS (
  SELECT tid, record_id, date_trunc('month', tdate)::DATE AS month, CAST(amount AS DECIMAL(18, 4)) AS amt FROM stored_fact
), steps AS (
  SELECT DISTINCT delivery_no AS step FROM d UNION ALL SELECT min(delivery_no) - 1 FROM d
), latest AS (
  SELECT step, record_id, month, amt FROM steps JOIN d ON delivery_no <= step
  QUALIFY row_number() OVER (PARTITION BY step, record_id ORDER BY delivery_no DESC) = 1
), state AS (
  SELECT s.step, CASE WHEN l.record_id IS NULL THEN f.month ELSE l.month END AS month, CASE WHEN l.record_id IS NULL THEN f.amt ELSE l.amt END AS amt
  FROM steps s CROSS JOIN f LEFT JOIN latest l ON l.step = s.step AND l.record_id = f.record_id
  UNION ALL
  SELECT step, month, amt FROM latest l WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.record_id = l.record_id)
), months AS (
  SELECT step, m.month, count(state.step2) AS n, coalesce(sum(amt), 0) AS v
  FROM (SELECT step, month FROM steps CROSS JOIN (SELECT DISTINCT month FROM state)) m
  LEFT JOIN (SELECT step AS step2, month AS month2, amt FROM state) state ON step2 = step AND month2 IS NOT DISTINCT FROM m.month
  GROUP BY step, m.month
), compared AS (
  SELECT *, n - lag(n) OVER w AS dn, v - lag(v) OVER w AS dv FROM months WINDOW w AS (PARTITION BY month ORDER BY step)
)
SELECT step AS delivery_no, month, n AS records, CAST(v AS DOUBLE) AS total_value, dn AS records_change, CAST(dv AS DOUBLE) AS value_change
FROM compared WHERE dn <> 0 OR dv <> 0
