-- Daily deliver summary per station and region.
WITH region AS (
  SELECT id, parent_id, name, dict_code, short_name FROM region_info
  WHERE dt = (SELECT max(dt) FROM region_info) AND is_deleted = 0
), live AS (
  SELECT DISTINCT id, org_name, org_level, region_id, org_parent_id FROM organ
  WHERE dt = (SELECT max(dt) FROM organ) AND is_deleted = '0'
), dim_organ AS (
  SELECT l.id, l.org_name, l.org_level, l.region_id, r.name AS region_name, r.dict_code AS region_code,
         l.org_parent_id, p.org_name AS org_parent_name
  FROM live l LEFT JOIN region r ON l.region_id = r.id LEFT JOIN live p ON l.org_parent_id = p.id
), station AS (
  SELECT region_id, arg_min(id, id) AS org_id, arg_min(org_name, id) AS org_name FROM dim_organ WHERE org_level = 2 GROUP BY 1
), place AS (
  SELECT d.id AS district_id, s.org_id, s.org_name, d.parent_id AS city_id, cn.name AS city_name,
         c.parent_id AS province_id, pn.name AS province_name
  FROM (SELECT DISTINCT id, parent_id FROM region_info WHERE dict_code = 'district') d
  LEFT JOIN (SELECT DISTINCT id, parent_id FROM region_info) c ON d.parent_id = c.id
  LEFT JOIN station s ON s.region_id = d.id
  LEFT JOIN region cn ON cn.id = d.parent_id
  LEFT JOIN region pn ON pn.id = c.parent_id
), wk AS (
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
), f_delivered AS (
  SELECT c.*, r.after.order_no AS order_no, r.after.status AS status, r.after.collect_type AS collect_type, r.after.user_id AS user_id, r.after.receiver_complex_id AS receiver_complex_id, r.after.receiver_province_id AS receiver_province_id, r.after.receiver_city_id AS receiver_city_id, r.after.receiver_district_id AS receiver_district_id, r.after.receiver_name AS receiver_name, r.after.sender_complex_id AS sender_complex_id, r.after.sender_province_id AS sender_province_id, r.after.sender_city_id AS sender_city_id, r.after.sender_district_id AS sender_district_id, r.after.sender_name AS sender_name, r.after.cargo_num AS cargo_num, r.after.amount AS amount, r.after.estimate_arrive_time AS estimate_arrive_time, r.after.distance AS distance, r.ts, r.after.update_time AS deliver_suc_time, r.after.payment_type AS payment_type
  FROM cargo c JOIN reach r ON c.order_id = CAST(r.key AS VARCHAR) AND r.value = '60060'
), d1_deliver AS (
  SELECT dt, org_id, org_name, city_id, city_name, province_id, province_name, count(*) AS order_count FROM (
    SELECT dt, org_id, org_name, city_id, city_name, province_id, province_name, f.order_id, max(f.amount) AS a
    FROM (SELECT *, substr(deliver_suc_time, 1, 10) AS dt FROM f_delivered) f LEFT JOIN place p ON try_cast(f.receiver_district_id AS BIGINT) = p.district_id
    GROUP BY ALL
  ) GROUP BY ALL
)
SELECT * FROM d1_deliver
