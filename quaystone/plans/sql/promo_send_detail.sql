-- Send-level detail with tier and redemption label.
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
), j AS (
  SELECT s.consumer_id, s.send_ts, u.pay_ts, u.pay_amount FROM s LEFT JOIN u USING (send_id)
), per AS (
  SELECT consumer_id, max(pay_ts) AS last_pay, count(send_ts) AS f, coalesce(sum(pay_amount), 0) AS m
  FROM j GROUP BY consumer_id
), sc AS (
  SELECT consumer_id,
         CAST(CASE WHEN last_pay IS NULL THEN 999
                   ELSE floor(date_diff('second', last_pay, TIMESTAMP '2025-04-01 00:00:00') / 86400.0) END AS INTEGER) AS R,
         CAST(f AS BIGINT) AS F, CAST(m AS DECIMAL(20,2)) AS M
  FROM per
), edges AS (
  SELECT quantile_cont(CAST(R AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS re,
         quantile_cont(CAST(F AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS fe,
         quantile_cont(CAST(M AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS me
  FROM sc
), sc2 AS (
  SELECT sc.*,
         5 - len(list_filter(re, lambda e: e < CAST(R AS DOUBLE))) AS R_score,
         1 + len(list_filter(fe, lambda e: e < CAST(F AS DOUBLE))) AS F_score,
         1 + len(list_filter(me, lambda e: e < CAST(M AS DOUBLE))) AS M_score
  FROM sc, edges
), rfm AS (
  SELECT consumer_id, R, F, M, CAST(R_score AS INTEGER) AS R_score, CAST(F_score AS INTEGER) AS F_score,
         CAST(M_score AS INTEGER) AS M_score, CAST(R_score + F_score + M_score AS INTEGER) AS RFM_total,
         CASE WHEN (R_score + F_score + M_score) > 12 THEN '高价值用户' WHEN (R_score + F_score + M_score) > 8 THEN '潜力用户' WHEN (R_score + F_score + M_score) > 5 THEN '一般用户' ELSE '流失用户' END AS user_level
  FROM sc2
)
SELECT s.send_id, u.use_id, s.consumer_id, s.customer_service_id, regexp_replace(g.cs_name, '[^A-Za-z0-9一-龥]', '', 'g') AS cs_name,
       s.activity_id, s.send_ts AS send_time, s.actual_promo_amount, coalesce(rfm.user_level, '未知') AS user_level,
       u.pay_ts AS pay_time, u.pay_amount, CASE WHEN u.use_id IS NOT NULL THEN '已核销' ELSE '未核销' END AS use_status
FROM s LEFT JOIN u USING (send_id) LEFT JOIN promo_agent g USING (customer_service_id) LEFT JOIN rfm USING (consumer_id)
