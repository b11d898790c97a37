-- Users of each registration date who came back 1 to 30 days later.
WITH ev AS (
  SELECT json_extract_string(log, '$.common.uid') AS user_id, json_extract_string(log, '$.page.page_id') AS page_id,
         json_extract_string(log, '$.ts') AS t
  FROM app_log WHERE json_valid(log) AND json_type(log, '$.page') = 'OBJECT'
), views AS (
  SELECT user_id, page_id, CAST(CASE WHEN regexp_full_match(t, '\d+') THEN make_timestamp(try_cast(t AS BIGINT) * 1000)
                 WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(t AS TIMESTAMP) END
              + INTERVAL 8 HOUR AS DATE) AS day
  FROM ev
), visits AS (
  SELECT DISTINCT user_id, day FROM views WHERE user_id IS NOT NULL AND day IS NOT NULL
), registered AS (
  SELECT user_id, min(day) AS register_date FROM views
  WHERE page_id = 'register' AND user_id IS NOT NULL AND day IS NOT NULL GROUP BY user_id
), cohorts AS (
  SELECT register_date, count(*) AS n FROM registered GROUP BY register_date
), grid AS (
  SELECT register_date, n, CAST(day_no AS INTEGER) AS day_no FROM cohorts CROSS JOIN range(1, 31) days(day_no)
  WHERE register_date + CAST(day_no AS INTEGER) <= DATE '2025-03-31'
), counted AS (
  SELECT g.register_date, day_no, n, count(v.user_id) AS k FROM grid g JOIN registered r ON g.register_date = r.register_date
  LEFT JOIN visits v ON v.user_id = r.user_id AND v.day = g.register_date + day_no GROUP BY ALL
)
SELECT CAST(register_date AS VARCHAR) AS register_date, day_no, n AS register_count, k AS retained_count,
       CAST((20000 * k + n) // (2 * n) AS DECIMAL(18,2)) / 100 AS retention_rate
FROM counted
