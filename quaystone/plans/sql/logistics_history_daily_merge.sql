-- Versioned waybill history: one version per waybill and GMT+8 change day; deletes close the open version.
WITH wk AS (
  SELECT DISTINCT op, after, before, ts, dt, coalesce(after.id, before.id) AS key FROM waybill_changes
), d AS (
  SELECT *, CAST(make_timestamp(ts * 1000) + INTERVAL 8 HOUR AS DATE) AS day FROM wk
), lastrow AS (
  SELECT key, day, op AS last_op FROM (
    SELECT *, row_number() OVER (PARTITION BY key, day ORDER BY ts DESC, after.update_time DESC NULLS LAST, op DESC) AS rn FROM d)
  WHERE rn = 1
), lastlive AS (
  SELECT key, day, after AS image FROM (
    SELECT *, row_number() OVER (PARTITION BY key, day ORDER BY ts DESC, after.update_time DESC NULLS LAST, op DESC) AS rn
    FROM d WHERE op <> 'd')
  WHERE rn = 1
), days AS (
  SELECT l.key, l.day, l.last_op = 'd' AS ends_deleted, v.image FROM lastrow l LEFT JOIN lastlive v USING (key, day)
), w AS (
  SELECT a.*,
         (SELECT min(b.day) FROM days b WHERE b.key = a.key AND b.day > a.day AND b.ends_deleted) AS next_delete,
         (SELECT min(b.day) FROM days b WHERE b.key = a.key AND b.day > a.day AND b.image IS NOT NULL) AS next_version
  FROM days a
)
SELECT image.id AS id, image.order_no AS order_no, image.status AS status, image.collect_type AS collect_type, image.user_id AS user_id, image.receiver_complex_id AS receiver_complex_id, image.receiver_province_id AS receiver_province_id, image.receiver_city_id AS receiver_city_id, image.receiver_district_id AS receiver_district_id, image.receiver_address AS receiver_address, image.receiver_name AS receiver_name, image.sender_complex_id AS sender_complex_id, image.sender_province_id AS sender_province_id, image.sender_city_id AS sender_city_id, image.sender_district_id AS sender_district_id, image.sender_name AS sender_name, image.payment_type AS payment_type, image.cargo_num AS cargo_num, image.amount AS amount, image.estimate_arrive_time AS estimate_arrive_time, image.distance AS distance, image.create_time AS create_time, image.update_time AS update_time, image.is_deleted AS is_deleted, strftime(day, '%Y-%m-%d') AS start_date,
       coalesce(strftime(CASE WHEN ends_deleted THEN day
                              WHEN next_version IS NULL THEN next_delete - 1
                              WHEN next_delete IS NULL THEN next_version - 1
                              ELSE least(next_version, next_delete) - 1 END, '%Y-%m-%d'), '9999-12-31') AS end_date
FROM w WHERE image IS NOT NULL
