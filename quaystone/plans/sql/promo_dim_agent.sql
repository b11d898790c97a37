-- Agents with names stripped to letters, digits and common CJK characters.
SELECT customer_service_id, regexp_replace(cs_name, '[^A-Za-z0-9一-龥]', '', 'g') AS cs_name, shop_id FROM promo_agent
