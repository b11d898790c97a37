-- Live hubs and stations with region and parent names.
WITH region AS (
  SELECT id, parent_id, name, dict_code, short_name FROM region_info
  WHERE dt = (SELECT max(dt) FROM region_info) AND is_deleted = 0
), live AS (
  SELECT DISTINCT id, org_name, org_level, region_id, org_parent_id FROM organ
  WHERE dt = (SELECT max(dt) FROM organ) AND is_deleted = '0'
), dim_organ AS (
  SELECT l.id, l.org_name, l.org_level, l.region_id, r.name AS region_name, r.dict_code AS region_code,
         l.org_parent_id, p.org_name AS org_parent_name
  FROM live l LEFT JOIN region r ON l.region_id = r.id LEFT JOIN live p ON l.org_parent_id = p.id
), station AS (
  SELECT region_id, arg_min(id, id) AS org_id, arg_min(org_name, id) AS org_name FROM dim_organ WHERE org_level = 2 GROUP BY 1
), place AS (
  SELECT d.id AS district_id, s.org_id, s.org_name, d.parent_id AS city_id, cn.name AS city_name,
         c.parent_id AS province_id, pn.name AS province_name
  FROM (SELECT DISTINCT id, parent_id FROM region_info WHERE dict_code = 'district') d
  LEFT JOIN (SELECT DISTINCT id, parent_id FROM region_info) c ON d.parent_id = c.id
  LEFT JOIN station s ON s.region_id = d.id
  LEFT JOIN region cn ON cn.id = d.parent_id
  LEFT JOIN region pn ON pn.id = c.parent_id
)
SELECT * FROM dim_organ
