-- Users who went through each step of a purchase in the last 1, 7 and 30 days.
WITH ev AS (
  SELECT json_extract_string(log, '$.common.uid') AS user_id, json_extract_string(log, '$.page.page_id') AS page_id,
         json_extract_string(log, '$.ts') AS t
  FROM app_log WHERE json_valid(log) AND json_type(log, '$.page') = 'OBJECT'
), views AS (
  SELECT user_id, page_id, CAST(CASE WHEN regexp_full_match(t, '\d+') THEN make_timestamp(try_cast(t AS BIGINT) * 1000)
                 WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(t AS TIMESTAMP) END
              + INTERVAL 8 HOUR AS DATE) AS day
  FROM ev
), done AS (
  SELECT 1 AS stage_no, user_id, day FROM views
  UNION ALL SELECT 2, user_id, day FROM views WHERE page_id = 'item_detail'
  UNION ALL SELECT 3, user_id, day FROM views WHERE page_id = 'cart'
  UNION ALL SELECT 4, CAST(order_info.user_id AS VARCHAR), try_cast(order_info.create_time[1:10] AS DATE) FROM snapshot_rows
  UNION ALL SELECT 5, CAST(payment_info.user_id AS VARCHAR), try_cast(payment_info.callback_time[1:10] AS DATE)
  FROM snapshot_rows WHERE payment_info.payment_status = '1602'
), windows AS (
  SELECT unnest([1, 7, 30]) AS recent_days
), stages AS (
  SELECT unnest([1, 2, 3, 4, 5]) AS stage_no, unnest(['visit', 'view', 'cart', 'order', 'pay']) AS stage
), in_window AS (
  SELECT DISTINCT recent_days, stage_no, user_id FROM done JOIN windows
  ON day BETWEEN DATE '2025-04-01' - CAST(recent_days AS INTEGER) AND DATE '2025-03-31' WHERE user_id IS NOT NULL
), through AS (
  SELECT a.recent_days, a.stage_no, a.user_id FROM in_window a JOIN in_window b
  ON a.recent_days = b.recent_days AND a.user_id = b.user_id AND b.stage_no <= a.stage_no
  GROUP BY ALL HAVING count(*) = a.stage_no
), counted AS (
  SELECT recent_days, stage_no, stage, count(user_id) AS n
  FROM windows CROSS JOIN stages LEFT JOIN through USING (recent_days, stage_no) GROUP BY ALL
), steps AS (
  SELECT *, lag(n) OVER (PARTITION BY recent_days ORDER BY stage_no) AS m FROM counted
)
SELECT recent_days, stage_no, stage, n AS user_count,
       CASE WHEN m > 0 THEN CAST((20000 * n + m) // (2 * m) AS DECIMAL(18,2)) / 100 END AS step_rate
FROM steps
