-- Shops found on products, with display name and platform.
SELECT DISTINCT shop_id, substr(shop_id, 5, 10) || '店铺' AS shop_name,
       CASE WHEN contains(shop_id, 'tmall') THEN 'tmall' WHEN contains(shop_id, 'taobao') THEN 'taobao' ELSE 'unknown' END AS platform
FROM promo_product WHERE shop_id IS NOT NULL
