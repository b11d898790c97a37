-- Daily and rolling trend.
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
), rows AS (
  SELECT CAST(send_ts AS DATE) AS d, 1 AS sn, 0 AS un, CAST(NULL AS DECIMAL(10,2)) AS pay FROM s
  UNION ALL
  SELECT CAST(pay_ts AS DATE), 0, 1, pay_amount FROM u
), daily AS (
  SELECT d, sum(sn) AS sc, sum(un) AS uc, coalesce(sum(pay), 0) AS pay FROM rows WHERE d IS NOT NULL GROUP BY 1
), w AS (
  SELECT d, sc, uc, pay, min(d) OVER () AS first_d,
         sum(sc) OVER (ORDER BY d ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS sc7,
         sum(uc) OVER (ORDER BY d ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS uc7,
         sum(pay) OVER (ORDER BY d ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS pay7,
         sum(sc) OVER (ORDER BY d ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS sc30,
         sum(uc) OVER (ORDER BY d ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS uc30,
         sum(pay) OVER (ORDER BY d ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS pay30
  FROM daily
), stacked AS (
  SELECT d, 'day' AS p, sc, uc, pay FROM w
  UNION ALL SELECT d, '7days', sc7, uc7, pay7 FROM w WHERE d >= first_d + 6
  UNION ALL SELECT d, '30days', sc30, uc30, pay30 FROM w WHERE d >= first_d + 29
)
SELECT d AS stat_date, p AS period_type, CAST(sc AS BIGINT) AS send_count, CAST(uc AS BIGINT) AS use_count,
       CAST(pay AS DECIMAL(20,2)) AS pay_amount, CASE WHEN (sc) > 0 THEN CAST(uc AS DOUBLE) / (sc) END AS conversion_rate
FROM stacked
