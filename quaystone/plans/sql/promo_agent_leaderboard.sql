-- Agent leaderboard.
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
), shop AS (
  SELECT DISTINCT shop_id, substr(shop_id, 5, 10) || '店铺' AS shop_name FROM promo_product WHERE shop_id IS NOT NULL
), sa AS (
  SELECT customer_service_id, count(*) AS sc, sum(actual_promo_amount) AS pa FROM s GROUP BY 1
), ua AS (
  SELECT customer_service_id, count(*) AS uc, sum(pay_amount) AS pay, count(*) FILTER (WHERE is_valid_use) AS vc
  FROM uv WHERE known_send GROUP BY 1
)
SELECT g.customer_service_id, g.cs_name, shop.shop_name, CAST(coalesce(sc, 0) AS BIGINT) AS send_count,
       CAST(pa AS BIGINT) AS send_amount, CAST(coalesce(uc, 0) AS BIGINT) AS use_count, CAST(pay AS DECIMAL(20,2)) AS pay_amount,
       CASE WHEN (coalesce(sc, 0)) > 0 THEN CAST(CAST((20000 * (coalesce(vc, 0)) + (coalesce(sc, 0))) // (2 * (coalesce(sc, 0))) AS DECIMAL(38,0)) / 100 AS DECIMAL(7,2)) END AS redemption_rate
FROM promo_agent g LEFT JOIN shop USING (shop_id) LEFT JOIN sa USING (customer_service_id) LEFT JOIN ua USING (customer_service_id)
