-- Views, visitors, orders, buyers and sales per SKU for the last 1, 7 and 30 days.
WITH docs AS (
  SELECT log, dt FROM app_log WHERE json_valid(log) AND json_type(log, '$.page') = 'OBJECT'
), ev AS (
  SELECT json_extract_string(log, '$.common.ar') AS province_id, json_extract_string(log, '$.common.ba') AS brand,
         json_extract_string(log, '$.common.ch') AS channel, json_extract_string(log, '$.common.is_new') AS is_new,
         json_extract_string(log, '$.common.md') AS model, json_extract_string(log, '$.common.mid') AS mid_id,
         json_extract_string(log, '$.common.os') AS operate_system, json_extract_string(log, '$.common.uid') AS user_id,
         json_extract_string(log, '$.common.vc') AS version_code, json_extract_string(log, '$.common.sid') AS session_id,
         json_extract_string(log, '$.page.item') AS page_item, json_extract_string(log, '$.page.item_type') AS page_item_type,
         json_extract_string(log, '$.page.last_page_id') AS last_page_id, json_extract_string(log, '$.page.page_id') AS page_id,
         json_extract_string(log, '$.page.from_pos_id') AS from_pos_id, json_extract_string(log, '$.page.from_pos_seq') AS from_pos_seq,
         json_extract_string(log, '$.page.refer_id') AS refer_id,
         try_cast(json_extract_string(log, '$.page.during_time') AS BIGINT) AS during_time,
         json_extract_string(log, '$.ts') AS t, dt
  FROM docs
), tev AS (
  SELECT *, CASE WHEN regexp_full_match(t, '\d+') THEN make_timestamp(try_cast(t AS BIGINT) * 1000)
                 WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(t AS TIMESTAMP) END AS event_ts
  FROM ev
), pv AS (
  SELECT province_id, brand, channel, is_new, model, mid_id, operate_system, user_id, version_code, session_id,
         page_item, page_item_type, last_page_id, page_id, from_pos_id, from_pos_seq, refer_id, during_time,
         strftime(event_ts + INTERVAL 8 HOUR, '%Y-%m-%d') AS date_id,
         strftime(event_ts + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS view_time, dt, event_ts
  FROM tev
), views AS (
  SELECT DISTINCT province_id, brand, channel, is_new, model, mid_id, operate_system, user_id, version_code, session_id,
       page_item, page_item_type, last_page_id, page_id, from_pos_id, from_pos_seq, refer_id, during_time, date_id, view_time, dt
FROM pv
), skus AS (
  SELECT DISTINCT sku_info.id AS sku_id, sku_info.sku_name AS sku_name FROM snapshot_rows WHERE sku_info IS NOT NULL
), lines AS (
  SELECT DISTINCT order_detail AS l FROM snapshot_rows WHERE order_detail IS NOT NULL
), orders AS (
  SELECT DISTINCT order_info AS o FROM snapshot_rows WHERE order_info IS NOT NULL
), days AS (
  SELECT unnest([1, 7, 30]) AS recent_days
), seen AS (
  SELECT recent_days, sku_id, count(*) AS view_count, count(DISTINCT user_id) AS visitor_count
  FROM views JOIN skus ON page_item = CAST(sku_id AS VARCHAR)
  JOIN days ON try_cast(date_id AS DATE) BETWEEN DATE '2025-04-01' - CAST(recent_days AS INTEGER) AND DATE '2025-03-31'
  WHERE page_id = 'item_detail' AND page_item_type = 'sku_id' GROUP BY ALL
), sold AS (
  SELECT recent_days, l.sku_id AS sku_id, count(DISTINCT l.order_id) AS order_count, count(DISTINCT o.user_id) AS buyer_count,
         sum(l.sku_num) AS sale_num, sum(l.split_total_amount) AS sale_amount
  FROM lines LEFT JOIN orders ON l.order_id = o.id
  JOIN days ON try_cast(l.create_time[1:10] AS DATE) BETWEEN DATE '2025-04-01' - CAST(recent_days AS INTEGER) AND DATE '2025-03-31'
  GROUP BY ALL
), board AS (
  SELECT recent_days, sku_id, coalesce(view_count, 0) AS view_count, coalesce(visitor_count, 0) AS v,
         coalesce(order_count, 0) AS order_count, coalesce(buyer_count, 0) AS b, coalesce(sale_num, 0) AS sale_num,
         coalesce(sale_amount, 0) AS sale_amount
  FROM seen FULL JOIN sold USING (recent_days, sku_id)
)
SELECT '2025-03-31' AS dt, recent_days, sku_id, sku_name, view_count, v AS visitor_count, order_count, b AS buyer_count,
       CAST(sale_num AS BIGINT) AS sale_num, CAST(sale_amount AS DECIMAL(16,2)) AS sale_amount,
       CASE WHEN v > 0 THEN CAST((20000 * b + v) // (2 * v) AS DECIMAL(18,2)) / 100 END AS buy_rate
FROM board JOIN skus USING (sku_id)
