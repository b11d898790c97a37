-- Waybills that first reached each status on each date.
WITH wk AS (
  SELECT DISTINCT op, after, before, ts, dt, coalesce(after.id, before.id) AS key FROM waybill_changes
), reach AS (
  SELECT * FROM (
    SELECT *, after.status AS value,
           row_number() OVER (PARTITION BY key, after.status ORDER BY ts, after.update_time NULLS FIRST, op) AS rn
    FROM wk
    WHERE op IN ('r', 'c', 'u') AND after.status IS NOT NULL
      AND (before IS NULL OR before.status IS DISTINCT FROM after.status)
  ) WHERE rn = 1
), t AS (
  SELECT key AS id, value AS status, CASE WHEN value = '60010' THEN after.create_time ELSE after.update_time END AS reached_time FROM reach
)
SELECT substr(reached_time, 1, 10) AS dt, status, CAST(count(*) AS BIGINT) AS waybill_count FROM t GROUP BY 1, 2
