-- Calendar dimension over every date the app log's landing days span.
WITH span AS (SELECT min(CAST(dt AS DATE)) AS lo, max(CAST(dt AS DATE)) AS hi FROM app_log),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM span)
SELECT strftime(d, '%Y-%m-%d') AS date_id, CAST(weekofyear(d) AS INTEGER) AS week_id, CAST(isodow(d) AS INTEGER) AS week_day,
       CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(year(d) AS INTEGER) AS year, isodow(d) <= 5 AS is_workday
FROM days
