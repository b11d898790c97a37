-- Page calendar: week of month, weekend and promotion-day flags for every date the page log spans.
WITH span AS (SELECT min(CAST(log_time AS DATE)) AS lo, max(CAST(log_time AS DATE)) AS hi FROM page_log),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM span)
SELECT d AS date_id, CAST(ceil(day(d) / 7.0) AS INTEGER) AS week_of_month, dayofweek(d) IN (0, 6) AS is_weekend,
       day(d) IN (5, 15, 25) AS is_promotion_day
FROM days
