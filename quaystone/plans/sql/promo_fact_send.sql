-- Sends with expiry from the raw duration, clamped duration and names.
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
)
SELECT s.send_id, s.activity_id, s.product_id, p.product_name, s.sku_id, s.customer_service_id, regexp_replace(a.cs_name, '[^A-Za-z0-9一-龥]', '', 'g') AS cs_name,
       s.consumer_id, s.actual_promo_amount,
       CAST(CASE WHEN s.valid_duration IS NULL THEN NULL WHEN s.valid_duration < 1 THEN 1 WHEN s.valid_duration > 24 THEN 24 ELSE s.valid_duration END AS INTEGER) AS valid_duration,
       s.send_ts AS send_time, s.send_ts + to_hours(s.valid_duration) AS expire_time, s.remark,
       TIMESTAMP '2025-04-01 00:00:00' > s.send_ts + to_hours(s.valid_duration) AS is_expired
FROM s LEFT JOIN promo_agent a USING (customer_service_id) LEFT JOIN promo_product p USING (product_id)
