-- Shop-day sends, uses and valid uses.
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
), ss AS (
  SELECT CAST(s.send_ts AS DATE) AS stat_date, g.shop_id FROM s LEFT JOIN promo_agent g USING (customer_service_id)
), us AS (
  SELECT CAST(uv.pay_ts AS DATE) AS stat_date, g.shop_id, uv.is_valid_use
  FROM uv LEFT JOIN promo_agent g ON uv.customer_service_id = g.customer_service_id
), rows AS (
  SELECT stat_date, shop_id, 1 AS sn, 0 AS un, 0 AS vn FROM ss
  UNION ALL
  SELECT stat_date, shop_id, 0, 1, CASE WHEN is_valid_use THEN 1 ELSE 0 END FROM us
), g AS (
  SELECT stat_date, shop_id, sum(sn) AS sc, sum(un) AS uc, sum(vn) AS vc FROM rows WHERE stat_date IS NOT NULL GROUP BY 1, 2
)
SELECT stat_date, shop_id, CAST(sc AS BIGINT) AS total_send_count, CAST(uc AS BIGINT) AS total_use_count,
       CAST(vc AS BIGINT) AS valid_use_count, CASE WHEN (sc) > 0 THEN CAST(CAST((20000 * (uc) + (sc)) // (2 * (sc)) AS DECIMAL(38,0)) / 100 AS DECIMAL(5,2)) ELSE CAST(0 AS DECIMAL(5,2)) END AS use_rate
FROM g
