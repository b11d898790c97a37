-- SKUs named on sends with their product and its name.
SELECT s.sku_id, s.product_id, p.product_name
FROM (SELECT DISTINCT sku_id, product_id FROM promo_send WHERE sku_id IS NOT NULL) s
LEFT JOIN promo_product p USING (product_id)
