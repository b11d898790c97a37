-- Activities with codes recoded, times parsed and the shop name attached.
WITH shop AS (SELECT DISTINCT shop_id, substr(shop_id, 5, 10) || '店铺' AS shop_name FROM promo_product WHERE shop_id IS NOT NULL)
SELECT a.activity_id, a.activity_name,
       CASE a.activity_level WHEN '商品级' THEN 'product_level' WHEN 'SKU级' THEN 'sku_level' ELSE 'unknown' END AS activity_level,
       CASE a.promo_type WHEN '固定优惠' THEN 'fixed' WHEN '自定义优惠' THEN 'custom' ELSE 'unknown' END AS promo_type,
       a.custom_promo_max,
       CASE WHEN regexp_full_match(a.start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(a.start_time AS TIMESTAMP) END AS start_time,
       CASE WHEN regexp_full_match(a.end_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(a.end_time AS TIMESTAMP) END AS end_time,
       CASE a.status WHEN '未开始' THEN 'not_started' WHEN '进行中' THEN 'ongoing' WHEN '已结束' THEN 'ended' ELSE 'unknown' END AS status,
       a.shop_id, shop.shop_name,
       CASE WHEN regexp_full_match(a.create_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(a.create_time AS TIMESTAMP) END AS create_time
FROM promo_activity a LEFT JOIN shop USING (shop_id)
