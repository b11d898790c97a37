-- Products with the sale status normalised.
SELECT product_id, product_name, price, shop_id,
       CASE WHEN status = '在售' THEN 'onsale' WHEN status = '下架' THEN 'offsale' ELSE 'unknown' END AS status
FROM promo_product
