-- Page views, distinct visitors and half-up mean stay per page and day.
WITH v AS (
  SELECT l.page_id, CAST(l.log_time AS DATE) AS stat_date, l.user_id, l.stay_duration
  FROM page_log l JOIN page_info p ON l.page_id = p.page_id
  WHERE l.stay_duration >= 10
)
SELECT page_id, stat_date, COUNT(*) AS pv, COUNT(DISTINCT user_id) AS uv,
       CAST(CAST((200 * SUM(stay_duration) + COUNT(stay_duration)) // (2 * COUNT(stay_duration)) AS DECIMAL(18,0)) / 100
            AS DECIMAL(5,2)) AS avg_stay_duration
FROM v GROUP BY page_id, stat_date
