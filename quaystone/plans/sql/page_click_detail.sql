-- Every log row with at least one click, repeats kept, no page filter.
SELECT log_id, user_id, page_id, click_section, click_count, guide_pay_amount,
       CAST(log_time AS DATE) AS stat_date
FROM page_log
WHERE click_count > 0
