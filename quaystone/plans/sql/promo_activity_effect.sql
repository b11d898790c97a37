-- Activity effect numbered by conversion.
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
  SELECT activity_id, count(*) AS sc, sum(actual_promo_amount) AS pa FROM s GROUP BY 1
), ua AS (
  SELECT activity_id, count(*) AS uc, sum(pay_amount) AS pay FROM uv WHERE known_send GROUP BY 1
), x AS (
  SELECT a.activity_id, a.activity_name, a.promo_type, a.custom_promo_max,
         CAST(coalesce(sc, 0) AS BIGINT) AS send_count, CAST(coalesce(pa, 0) AS BIGINT) AS total_promo_amount,
         CAST(coalesce(uc, 0) AS BIGINT) AS use_count, CAST(coalesce(pay, 0) AS DECIMAL(20,2)) AS total_pay_amount,
         CASE WHEN (coalesce(sc, 0)) > 0 THEN CAST(coalesce(uc, 0) AS DOUBLE) / (coalesce(sc, 0)) END AS conversion_rate
  FROM promo_activity a LEFT JOIN sa USING (activity_id) LEFT JOIN ua USING (activity_id)
)
SELECT *, CAST(row_number() OVER (ORDER BY conversion_rate DESC NULLS LAST, activity_id) AS INTEGER) AS rank FROM x
