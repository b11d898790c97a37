-- Send-date cohorts of March.
WITH s AS (
  SELECT DISTINCT *, CASE WHEN regexp_full_match(send_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                          THEN try_cast(send_time AS TIMESTAMP) END AS send_ts
  FROM promo_send
), u AS (
  SELECT DISTINCT *, CASE WHEN regexp_full_match(pay_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                          THEN try_cast(pay_time AS TIMESTAMP) END AS pay_ts
  FROM promo_use
), uv AS (
  SELECT u.*, s.activity_id, s.product_id, s.sku_id, s.customer_service_id, s.consumer_id, s.send_ts,
         u.pay_ts <= s.send_ts + to_hours(s.valid_duration) AS is_valid_use, s.send_id IS NOT NULL AS known_send
  FROM u LEFT JOIN s USING (send_id)
), c AS (
  SELECT * FROM s WHERE send_ts BETWEEN TIMESTAMP '2025-03-01 00:00:00' AND TIMESTAMP '2025-03-31 23:59:59'
), g AS (
  SELECT CAST(c.send_ts AS DATE) AS stat_date, count(DISTINCT c.send_id) AS sc, count(DISTINCT u.use_id) AS uc,
         count(DISTINCT u.use_id) FILTER (WHERE u.pay_ts <= c.send_ts + to_hours(c.valid_duration)) AS vc
  FROM c LEFT JOIN u USING (send_id) GROUP BY 1
)
SELECT stat_date, CAST(sc AS BIGINT) AS send_count, CAST(uc AS BIGINT) AS use_count, CASE WHEN (sc) > 0 THEN CAST(CAST((20000 * (vc) + (sc)) // (2 * (sc)) AS DECIMAL(38,0)) / 100 AS DECIMAL(7,2)) END AS redemption_rate FROM g
