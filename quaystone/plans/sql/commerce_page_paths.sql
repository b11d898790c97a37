-- Moves from page to page per day, with their share of all moves from the source page.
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
), moves AS (
  SELECT date_id, coalesce(last_page_id, 'entry') AS source_page, page_id AS target_page, count(*) AS move_count,
         count(DISTINCT session_id) AS session_count, count(DISTINCT user_id) AS user_count
  FROM views GROUP BY ALL
), shares AS (
  SELECT *, CAST(sum(move_count) OVER (PARTITION BY date_id, source_page) AS BIGINT) AS n FROM moves
)
SELECT date_id, source_page, target_page, move_count, session_count, user_count,
       CAST((20000 * move_count + n) // (2 * n) AS DECIMAL(18,2)) / 100 AS move_rate
FROM shares
