-- Visitors and clicking users of page-days with both visits and clicks.
WITH v AS (
  SELECT l.page_id, CAST(l.log_time AS DATE) AS stat_date, COUNT(DISTINCT l.user_id) AS uv
  FROM page_log l JOIN page_info p ON l.page_id = p.page_id
  WHERE l.stay_duration >= 10
  GROUP BY 1, 2
), c AS (
  SELECT page_id, CAST(log_time AS DATE) AS stat_date, COUNT(DISTINCT user_id) AS click_users
  FROM page_log WHERE click_count > 0 GROUP BY 1, 2
)
SELECT v.page_id, v.stat_date, v.uv AS visitor_count, c.click_users AS click_count
FROM v JOIN c ON v.page_id = c.page_id AND v.stat_date = c.stat_date
