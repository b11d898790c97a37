-- The page board, with the 30-day visitor trend written as a band self-join.
WITH v AS (
  SELECT l.page_id, CAST(l.log_time AS DATE) AS stat_date, COUNT(*) AS pv, COUNT(DISTINCT l.user_id) AS uv
  FROM page_log l JOIN page_info p ON l.page_id = p.page_id
  WHERE l.stay_duration >= 10
  GROUP BY 1, 2
), c AS (
  SELECT page_id, CAST(log_time AS DATE) AS stat_date,
         SUM(click_count) AS total_click,
         COUNT(DISTINCT user_id) AS click_users,
         SUM(guide_pay_amount) AS total_guide_pay,
         first(click_section ORDER BY click_count DESC, click_section DESC) FILTER (WHERE click_section IS NOT NULL)
           AS top_click_section
  FROM page_log WHERE click_count > 0 GROUP BY 1, 2
), t AS (
  SELECT v.page_id, v.stat_date, v.uv AS visitor_count
  FROM v JOIN c ON v.page_id = c.page_id AND v.stat_date = c.stat_date
), tr AS (
  SELECT a.page_id, a.stat_date,
         string_agg(strftime(b.stat_date, '%Y-%m-%d') || ':' || CAST(b.visitor_count AS VARCHAR), ',' ORDER BY b.stat_date)
           AS last_30d_uv_trend
  FROM t a JOIN t b ON a.page_id = b.page_id AND b.stat_date BETWEEN a.stat_date - 29 AND a.stat_date
  GROUP BY a.page_id, a.stat_date
)
SELECT CAST(v.page_id AS INTEGER) AS page_id, v.stat_date, p.page_name, p.page_type, v.pv, v.uv,
       CAST(c.total_click AS INTEGER) AS total_click,
       CAST(CAST((20000 * c.total_click + v.pv) // (2 * v.pv) AS DECIMAL(18,0)) / 100 AS DECIMAL(8,2)) AS click_rate,
       CAST(c.total_guide_pay AS DECIMAL(12,2)) AS total_guide_pay,
       c.top_click_section, tr.last_30d_uv_trend
FROM v
JOIN c ON v.page_id = c.page_id AND v.stat_date = c.stat_date
JOIN page_info p ON v.page_id = p.page_id
JOIN tr ON v.page_id = tr.page_id AND v.stat_date = tr.stat_date
