-- Product and SKU sends and uses.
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
), sa AS (
  SELECT product_id, sku_id, count(*) AS sc FROM s GROUP BY 1, 2
), ua AS (
  SELECT product_id, sku_id, count(*) AS uc FROM uv WHERE known_send GROUP BY 1, 2
)
SELECT sa.product_id, p.product_name, sa.sku_id, CAST(sc AS BIGINT) AS total_send_count,
       CAST(coalesce(uc, 0) AS BIGINT) AS total_use_count, CASE WHEN (sc) > 0 THEN CAST(CAST((20000 * (coalesce(uc, 0)) + (sc)) // (2 * (sc)) AS DECIMAL(38,0)) / 100 AS DECIMAL(5,2)) ELSE CAST(0 AS DECIMAL(5,2)) END AS use_rate
FROM sa LEFT JOIN ua ON sa.product_id = ua.product_id AND sa.sku_id IS NOT DISTINCT FROM ua.sku_id
LEFT JOIN promo_product p ON sa.product_id = p.product_id
