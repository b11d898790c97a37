-- Placed waybills and amount per cargo type over 1, 7 and 30 days.
WITH wk AS (
  SELECT DISTINCT op, after, before, ts, dt, coalesce(after.id, before.id) AS key FROM waybill_changes
), ck AS (
  SELECT DISTINCT op, after, before, ts, dt, coalesce(after.id, before.id) AS key FROM cargo_changes
), cargo AS (
  SELECT after.id AS id, after.order_id AS order_id, after.cargo_type AS cargo_type, after.volume_length AS volume_length,
         after.volume_width AS volume_width, after.volume_height AS volume_height, after.weight AS weight
  FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY ts DESC, after.update_time DESC NULLS LAST, op DESC) AS rn FROM ck)
  WHERE rn = 1 AND op <> 'd' AND coalesce(after.is_deleted, '0') <> '1'
), reach AS (
  SELECT * FROM (
    SELECT *, after.status AS value,
           row_number() OVER (PARTITION BY key, after.status ORDER BY ts, after.update_time NULLS FIRST, op) AS rn
    FROM wk
    WHERE op IN ('r', 'c', 'u') AND after.status IS NOT NULL
      AND (before IS NULL OR before.status IS DISTINCT FROM after.status)
  ) WHERE rn = 1
), f_order AS (
  SELECT c.*, r.after.order_no AS order_no, r.after.status AS status, r.after.collect_type AS collect_type, r.after.user_id AS user_id, r.after.receiver_complex_id AS receiver_complex_id, r.after.receiver_province_id AS receiver_province_id, r.after.receiver_city_id AS receiver_city_id, r.after.receiver_district_id AS receiver_district_id, r.after.receiver_name AS receiver_name, r.after.sender_complex_id AS sender_complex_id, r.after.sender_province_id AS sender_province_id, r.after.sender_city_id AS sender_city_id, r.after.sender_district_id AS sender_district_id, r.after.sender_name AS sender_name, r.after.cargo_num AS cargo_num, r.after.amount AS amount, r.after.estimate_arrive_time AS estimate_arrive_time, r.after.distance AS distance, r.ts, r.after.create_time AS order_time
  FROM cargo c JOIN reach r ON c.order_id = CAST(r.key AS VARCHAR) AND r.value = '60010'
), h(n) AS (VALUES (1), (7), (30)),
once AS (SELECT order_id, cargo_type, max(amount) AS a, CAST(substr(min(order_time), 1, 10) AS DATE) AS d FROM f_order GROUP BY 1, 2),
ct AS (
SELECT '2025-03-31' AS dt, CAST(n AS TINYINT) AS recent_days, cargo_type, CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(a) AS DECIMAL(16,2)) AS order_amount
FROM h JOIN once ON d BETWEEN DATE '2025-03-31' - (n - 1) AND DATE '2025-03-31' GROUP BY n, cargo_type)
SELECT * FROM ct
