-- Usage tiers per agent, product and activity.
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
  SELECT customer_service_id, product_id, activity_id, count(*) AS sc FROM s GROUP BY 1, 2, 3
), ua AS (
  SELECT customer_service_id, product_id, activity_id, count(*) AS uc, count(*) FILTER (WHERE is_valid_use) AS vc
  FROM uv WHERE known_send GROUP BY 1, 2, 3
), g AS (
  SELECT sa.*, coalesce(uc, 0) AS uc, coalesce(vc, 0) AS vc FROM sa LEFT JOIN ua USING (customer_service_id, product_id, activity_id)
)
SELECT customer_service_id, product_id, activity_id,
       CASE WHEN vc > 5 THEN '高价值用户' WHEN vc >= 3 THEN '潜力用户' WHEN vc >= 1 THEN '一般用户' ELSE '流失用户' END AS user_tier,
       CAST(sc AS BIGINT) AS send_count, CAST(uc AS BIGINT) AS use_count, CAST(vc AS BIGINT) AS valid_use_count,
       CASE WHEN (sc) > 0 THEN CAST(CAST((20000 * (vc) + (sc)) // (2 * (sc)) AS DECIMAL(38,0)) / 100 AS DECIMAL(7,2)) END AS redemption_rate, CAST(uc AS BIGINT) AS pay_count
FROM g
