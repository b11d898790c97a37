-- Accumulating snapshot per live cargo line of a live waybill.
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
), newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY ts DESC, after.update_time DESC NULLS LAST, op DESC) AS rn FROM wk)
  WHERE rn = 1
), term AS (
  SELECT key, min(after.update_time) AS end_time FROM reach WHERE value IN ('60070', '60999') GROUP BY key
)
SELECT c.*, n.after.order_no AS order_no, n.after.status AS status, n.after.collect_type AS collect_type, n.after.user_id AS user_id, n.after.receiver_complex_id AS receiver_complex_id, n.after.receiver_province_id AS receiver_province_id, n.after.receiver_city_id AS receiver_city_id, n.after.receiver_district_id AS receiver_district_id, n.after.receiver_name AS receiver_name, n.after.sender_complex_id AS sender_complex_id, n.after.sender_province_id AS sender_province_id, n.after.sender_city_id AS sender_city_id, n.after.sender_district_id AS sender_district_id, n.after.sender_name AS sender_name, n.after.cargo_num AS cargo_num, n.after.amount AS amount, n.after.estimate_arrive_time AS estimate_arrive_time, n.after.distance AS distance, n.ts, n.after.create_time AS order_time, n.after.payment_type AS payment_type,
       substr(n.after.create_time, 1, 10) AS start_date, coalesce(substr(t.end_time, 1, 10), '9999-12-31') AS end_date
FROM cargo c JOIN newest n ON c.order_id = CAST(n.key AS VARCHAR) AND n.op <> 'd'
LEFT JOIN term t ON t.key = n.key
