-- Activities with distinct sends and uses.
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
), g AS (
  SELECT s.activity_id, count(DISTINCT s.send_id) AS sc, count(DISTINCT u.use_id) AS uc FROM s LEFT JOIN u USING (send_id) GROUP BY 1
)
SELECT a.activity_id, a.activity_name, a.activity_level, a.promo_type, a.status,
       CAST(coalesce(sc, 0) AS BIGINT) AS send_count, CAST(coalesce(uc, 0) AS BIGINT) AS use_count,
       CASE WHEN (coalesce(sc, 0)) > 0 THEN CAST(CAST((20000 * (coalesce(uc, 0)) + (coalesce(sc, 0))) // (2 * (coalesce(sc, 0))) AS DECIMAL(38,0)) / 100 AS DECIMAL(7,2)) END AS redemption_rate
FROM promo_activity a LEFT JOIN g USING (activity_id)
