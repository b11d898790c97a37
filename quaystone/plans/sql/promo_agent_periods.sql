-- Agent sends and uses per period.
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
), per(stat_period, n) AS (VALUES ('day', 1), ('7days', 7), ('30days', 30)
), ag AS (SELECT DISTINCT customer_service_id FROM s
), sa AS (
  SELECT customer_service_id, stat_period, count(*) AS sc FROM s, per
  WHERE date_diff('day', CAST(send_ts AS DATE), DATE '2025-03-31') <= n GROUP BY 1, 2
), ua AS (
  SELECT customer_service_id, stat_period, count(*) AS uc FROM uv, per
  WHERE known_send AND date_diff('day', CAST(pay_ts AS DATE), DATE '2025-03-31') <= n GROUP BY 1, 2
), ap AS (
  SELECT ag.customer_service_id, regexp_replace(g.cs_name, '[^A-Za-z0-9一-龥]', '', 'g') AS cs_name, per.stat_period,
         CAST(coalesce(sc, 0) AS BIGINT) AS send_count, CAST(coalesce(uc, 0) AS BIGINT) AS use_count,
         CASE WHEN (coalesce(sc, 0)) > 0 THEN CAST(CAST((20000 * (coalesce(uc, 0)) + (coalesce(sc, 0))) // (2 * (coalesce(sc, 0))) AS DECIMAL(38,0)) / 100 AS DECIMAL(5,2)) ELSE CAST(0 AS DECIMAL(5,2)) END AS use_rate
  FROM ag CROSS JOIN per LEFT JOIN promo_agent g USING (customer_service_id)
  LEFT JOIN sa USING (customer_service_id, stat_period) LEFT JOIN ua USING (customer_service_id, stat_period)
)
SELECT * FROM ap
