-- Clicks, clicking users, guided payment and the section of the largest click row per page and day.
SELECT page_id, CAST(log_time AS DATE) AS stat_date,
       CAST(SUM(click_count) AS INTEGER) AS total_click,
       COUNT(DISTINCT user_id) AS click_users,
       CAST(SUM(guide_pay_amount) AS DECIMAL(12,2)) AS total_guide_pay,
       first(click_section ORDER BY click_count DESC, click_section DESC) FILTER (WHERE click_section IS NOT NULL)
         AS top_click_section
FROM page_log
WHERE click_count > 0
GROUP BY page_id, CAST(log_time AS DATE)
