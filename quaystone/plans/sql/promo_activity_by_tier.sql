-- Activity effect per tier.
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
), anchor AS (
  SELECT CAST(greatest((SELECT max(send_ts) FROM s), (SELECT max(pay_ts) FROM u)) AS DATE) AS a
), per AS (
  SELECT consumer_id, max(pay_ts) AS last_pay, count(send_ts) AS f, coalesce(sum(pay_amount), 0) AS m
  FROM j GROUP BY consumer_id
), sc AS (
  SELECT consumer_id,
         CAST(CASE WHEN last_pay IS NULL THEN 999 ELSE date_diff('day', CAST(last_pay AS DATE), (SELECT a FROM anchor)) END AS INTEGER) AS R,
         CAST(f AS BIGINT) AS F, CAST(m AS DECIMAL(20,2)) AS M
  FROM per
), sc2 AS (
  SELECT *, CASE WHEN R <= 7 THEN 5 WHEN R <= 30 THEN 4 WHEN R <= 90 THEN 3 WHEN R <= 180 THEN 2 ELSE 1 END AS R_score,
            CASE WHEN F >= 10 THEN 5 WHEN F >= 5 THEN 4 WHEN F >= 3 THEN 3 WHEN F >= 1 THEN 2 ELSE 1 END AS F_score,
            CASE WHEN M >= 10000 THEN 5 WHEN M >= 5000 THEN 4 WHEN M >= 1000 THEN 3 WHEN M >= 100 THEN 2 ELSE 1 END AS M_score
  FROM sc
), rfm AS (
  SELECT consumer_id, R, F, M, CAST(R_score AS INTEGER) AS R_score, CAST(F_score AS INTEGER) AS F_score,
         CAST(M_score AS INTEGER) AS M_score, CAST(R_score + F_score + M_score AS INTEGER) AS RFM_total,
         CASE WHEN (R_score + F_score + M_score) > 12 THEN '高价值用户' WHEN (R_score + F_score + M_score) > 8 THEN '潜力用户' WHEN (R_score + F_score + M_score) > 5 THEN '一般用户' ELSE '流失用户' END AS user_level
  FROM sc2
), ts AS (
  SELECT s.*, rfm.user_level FROM s LEFT JOIN rfm USING (consumer_id)
), sa AS (
  SELECT activity_id, user_level, count(*) AS sc, sum(actual_promo_amount) AS pa FROM ts GROUP BY 1, 2
), ua AS (
  SELECT ts.activity_id, ts.user_level, count(*) AS uc, sum(u.pay_amount) AS pay FROM u JOIN ts USING (send_id) GROUP BY 1, 2
), m AS (
  SELECT sa.*, ua.uc, ua.pay FROM sa LEFT JOIN ua ON sa.activity_id = ua.activity_id AND sa.user_level IS NOT DISTINCT FROM ua.user_level
)
SELECT a.activity_id, m.user_level, a.activity_name, a.promo_type, a.custom_promo_max,
       CAST(coalesce(sc, 0) AS BIGINT) AS send_count, CAST(coalesce(pa, 0) AS BIGINT) AS total_promo_amount,
       CAST(coalesce(uc, 0) AS BIGINT) AS use_count, CAST(coalesce(pay, 0) AS DECIMAL(20,2)) AS total_pay_amount,
       CASE WHEN (coalesce(sc, 0)) > 0 THEN CAST(coalesce(uc, 0) AS DOUBLE) / (coalesce(sc, 0)) END AS conversion_rate
FROM promo_activity a LEFT JOIN m USING (activity_id)
