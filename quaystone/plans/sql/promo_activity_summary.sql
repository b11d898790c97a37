-- Activity totals and 7-day counts.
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
  SELECT activity_id, count(*) AS sc,
         count(*) FILTER (WHERE date_diff('day', CAST(send_ts AS DATE), DATE '2025-03-31') <= 7) AS s7
  FROM s GROUP BY 1
), ua AS (
  SELECT activity_id, count(*) AS uc,
         count(*) FILTER (WHERE date_diff('day', CAST(pay_ts AS DATE), DATE '2025-03-31') <= 7) AS u7
  FROM uv WHERE known_send GROUP BY 1
)
SELECT a.activity_id, a.activity_name, CAST(coalesce(sc, 0) AS BIGINT) AS total_send_count,
       CAST(coalesce(uc, 0) AS BIGINT) AS total_use_count, CAST(coalesce(s7, 0) AS BIGINT) AS "7d_send_count",
       CAST(coalesce(u7, 0) AS BIGINT) AS "7d_use_count", CASE WHEN (coalesce(sc, 0)) > 0 THEN CAST(CAST((20000 * (coalesce(uc, 0)) + (coalesce(sc, 0))) // (2 * (coalesce(sc, 0))) AS DECIMAL(38,0)) / 100 AS DECIMAL(5,2)) ELSE CAST(0 AS DECIMAL(5,2)) END AS use_rate
FROM promo_activity a LEFT JOIN sa USING (activity_id) LEFT JOIN ua USING (activity_id)
