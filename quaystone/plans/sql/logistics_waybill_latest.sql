-- Current state of every live waybill.
WITH wk AS (
  SELECT DISTINCT op, after, before, ts, dt, coalesce(after.id, before.id) AS key FROM waybill_changes
), newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY ts DESC, after.update_time DESC NULLS LAST, op DESC) AS rn FROM wk)
  WHERE rn = 1
)
SELECT after.id AS id, after.order_no AS order_no, after.status AS status, after.collect_type AS collect_type, after.user_id AS user_id, after.receiver_complex_id AS receiver_complex_id, after.receiver_province_id AS receiver_province_id, after.receiver_city_id AS receiver_city_id, after.receiver_district_id AS receiver_district_id, after.receiver_address AS receiver_address, after.receiver_name AS receiver_name, after.sender_complex_id AS sender_complex_id, after.sender_province_id AS sender_province_id, after.sender_city_id AS sender_city_id, after.sender_district_id AS sender_district_id, after.sender_name AS sender_name, after.payment_type AS payment_type, after.cargo_num AS cargo_num, after.amount AS amount, after.estimate_arrive_time AS estimate_arrive_time, after.distance AS distance, after.create_time AS create_time, after.update_time AS update_time, after.is_deleted AS is_deleted FROM newest WHERE op <> 'd'
