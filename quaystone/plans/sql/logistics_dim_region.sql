-- Live regions of the newest snapshot.
SELECT id, parent_id, name, dict_code, short_name FROM region_info
WHERE dt = (SELECT max(dt) FROM region_info) AND is_deleted = 0
