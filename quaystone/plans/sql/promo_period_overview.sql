-- Latest-date windows overall and all-time rows per quintile tier.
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
), rows AS (
  SELECT CAST(send_ts AS DATE) AS d, 1 AS sn, 0 AS un, 0 AS vn FROM s
  UNION ALL
  SELECT CAST(pay_ts AS DATE), 0, 1, CASE WHEN is_valid_use THEN 1 ELSE 0 END FROM uv
), daily AS (
  SELECT d, sum(sn) AS sc, sum(un) AS uc, sum(vn) AS vc FROM rows WHERE d IS NOT NULL GROUP BY 1
), ranked AS (SELECT *, dense_rank() OVER (ORDER BY d DESC) AS r FROM daily
), horizon(n) AS (VALUES (1), (7), (30)
), overall AS (
  SELECT '整体' AS user_level, n AS period, coalesce(sum(sc), 0) AS sc, coalesce(sum(uc), 0) AS uc, coalesce(sum(vc), 0) AS vc
  FROM horizon LEFT JOIN ranked ON ranked.r <= horizon.n GROUP BY n
), ts AS (SELECT s.send_id, rfm.user_level FROM s JOIN rfm USING (consumer_id)
), tiers AS (
  SELECT ts.user_level, 0 AS period, count(*) AS sc,
         (SELECT count(*) FROM uv JOIN ts t2 USING (send_id) WHERE t2.user_level = ts.user_level) AS uc,
         (SELECT count(*) FROM uv JOIN ts t2 USING (send_id) WHERE t2.user_level = ts.user_level AND uv.is_valid_use) AS vc
  FROM ts GROUP BY ts.user_level
), allrows AS (SELECT * FROM overall UNION ALL SELECT * FROM tiers)
SELECT user_level, CAST(period AS INTEGER) AS period, CAST(sc AS BIGINT) AS send_count, CAST(uc AS BIGINT) AS use_count,
       CAST(vc AS BIGINT) AS valid_use_count, CASE WHEN (sc) > 0 THEN CAST(CAST((20000 * (uc) + (sc)) // (2 * (sc)) AS DECIMAL(38,0)) / 100 AS DECIMAL(5,2)) ELSE CAST(0 AS DECIMAL(5,2)) END AS use_rate
FROM allrows
