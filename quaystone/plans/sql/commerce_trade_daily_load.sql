-- Every order with each of its payments and completions; steps not reached are NULL, the amount paid is then 0.
WITH o AS (
  SELECT DISTINCT order_info AS r FROM snapshot_rows WHERE order_info IS NOT NULL
), p AS (
  SELECT DISTINCT payment_info AS r FROM snapshot_rows WHERE payment_info.payment_status = '1602'
), s AS (
  SELECT DISTINCT order_status_log AS r FROM snapshot_rows WHERE order_status_log.order_status = '1004'
)
SELECT o.r.id AS id, o.r.user_id AS user_id, o.r.province_id AS province_id, o.r.create_time AS create_time,
       p.r.callback_time AS callback_time, s.r.create_time AS finish_time, o.r.create_time[1:10] AS create_date,
       p.r.callback_time[1:10] AS callback_date, s.r.create_time[1:10] AS finish_date,
       o.r.original_total_amount AS original_total_amount, o.r.activity_reduce_amount AS activity_reduce_amount,
       o.r.coupon_reduce_amount AS coupon_reduce_amount, o.r.total_amount AS total_amount,
       coalesce(p.r.total_amount, 0) AS payment_amount
FROM o LEFT JOIN p ON o.r.id = p.r.order_id LEFT JOIN s ON o.r.id = s.r.order_id
