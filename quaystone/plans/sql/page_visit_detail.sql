-- Visits of at least 10 seconds on pages the page list knows, repeats kept.
SELECT l.log_id, l.user_id, l.page_id, p.page_name, p.page_type,
       CAST(l.log_time AS TIMESTAMP) AS visit_time, l.stay_duration,
       CAST(l.log_time AS DATE) AS stat_date
FROM page_log l JOIN page_info p ON l.page_id = p.page_id
WHERE l.stay_duration >= 10
