-- One-row overview.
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
), a AS (
  SELECT (SELECT count(*) FROM s) AS sc, (SELECT count(*) FROM u) AS uc,
         (SELECT coalesce(sum(actual_promo_amount), 0) FROM s) AS pa, (SELECT coalesce(sum(pay_amount), 0) FROM u) AS pay
)
SELECT 'all' AS period_type, 'all' AS period_value, sc AS total_send_count, uc AS total_pay_count,
       coalesce(CASE WHEN (sc) > 0 THEN CAST(uc AS DOUBLE) / (sc) END, 0.0) AS conversion_rate, CAST(pa AS BIGINT) AS total_promo_amount,
       CAST(pay AS DECIMAL(20,2)) AS total_pay_amount
FROM a
