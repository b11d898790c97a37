-- The page list with fixed output types.
SELECT CAST(page_id AS INTEGER) AS page_id, page_name, page_type, page_url FROM page_info
