-- Orders placed and paid with each coupon, their discount and sales, for the last 1, 7 and 30 days.
WITH lines AS (
  SELECT DISTINCT order_detail AS l FROM snapshot_rows WHERE order_detail IS NOT NULL
), links AS (
  SELECT DISTINCT order_detail_coupon.order_detail_id AS line_id, order_detail_coupon.coupon_id AS coupon_id
  FROM snapshot_rows WHERE order_detail_coupon.coupon_id IS NOT NULL
), paid AS (
  SELECT DISTINCT payment_info.order_id AS order_id FROM snapshot_rows WHERE payment_info.payment_status = '1602'
), board AS (
  SELECT recent_days, coupon_id, count(DISTINCT l.order_id) AS n, count(DISTINCT paid.order_id) AS k,
         coalesce(sum(l.split_coupon_amount), 0) AS discount, coalesce(sum(l.split_total_amount), 0) AS sales
  FROM lines JOIN links ON l.id = line_id LEFT JOIN paid ON l.order_id = paid.order_id
  JOIN (SELECT unnest([1, 7, 30]) AS recent_days) ON
    try_cast(l.create_time[1:10] AS DATE) BETWEEN DATE '2025-04-01' - CAST(recent_days AS INTEGER) AND DATE '2025-03-31'
  GROUP BY ALL
)
SELECT recent_days, coupon_id, n AS order_count, k AS paid_count,
       CASE WHEN n > 0 THEN CAST((20000 * k + n) // (2 * n) AS DECIMAL(18,2)) / 100 END AS paid_rate,
       CAST(discount AS DECIMAL(16,2)) AS discount_amount, CAST(sales AS DECIMAL(16,2)) AS sale_amount
FROM board
