-- Late deliveries and hours to delivery per pair of provinces for the last 1, 7 and 30 days.
WITH reach AS (
  SELECT coalesce(after.id, before.id) AS key, after,
         row_number() OVER (PARTITION BY coalesce(after.id, before.id) ORDER BY ts, after.update_time NULLS FIRST, op, after) AS rn
  FROM waybill_changes
  WHERE op IN ('r', 'c', 'u') AND after.status = '60060' AND (before IS NULL OR before.status IS DISTINCT FROM '60060')
), trips AS (
  SELECT after.sender_province_id AS s, after.receiver_province_id AS r, try_cast(after.update_time AS TIMESTAMP) AS reached,
         try_cast(after.create_time AS TIMESTAMP) AS created, try_cast(after.estimate_arrive_time AS TIMESTAMP) AS promised
  FROM reach WHERE rn = 1
), regions AS (
  SELECT CAST(id AS VARCHAR) AS id, name FROM region_info
  WHERE dt = (SELECT max(dt) FROM region_info) AND is_deleted = 0
), routes AS (
  SELECT recent_days, s, r, count(*) AS n, count(*) FILTER (reached > promised) AS k,
         quantile_cont(date_diff('second', created, reached) / 3600.0, [0.5, 0.9]) AS hours
  FROM trips JOIN (SELECT unnest([1, 7, 30]) AS recent_days)
  ON CAST(reached AS DATE) BETWEEN DATE '2025-04-01' - CAST(recent_days AS INTEGER) AND DATE '2025-03-31'
  GROUP BY ALL
)
SELECT recent_days, s AS sender_province_id, a.name AS sender_province_name, r AS receiver_province_id,
       b.name AS receiver_province_name, n AS deliver_count, k AS late_count,
       CAST((20000 * k + n) // (2 * n) AS DECIMAL(18,2)) / 100 AS late_rate, hours[1] AS median_hours, hours[2] AS p90_hours
FROM routes LEFT JOIN regions a ON s = a.id LEFT JOIN regions b ON r = b.id
