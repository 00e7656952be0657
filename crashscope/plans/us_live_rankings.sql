-- A full count of the current rows: delivered rows stand for all rows under their id.
WITH current_rows AS (
  SELECT id, state, city FROM us_crash_delivery
  UNION ALL SELECT id, state, city FROM us_crashes c WHERE NOT EXISTS (SELECT 1 FROM us_crash_delivery d WHERE d.id = c.id)
), counts AS (
  SELECT 'state' AS section, state AS item, count(DISTINCT id) AS crash_count FROM current_rows WHERE state IS NOT NULL GROUP BY state
  UNION ALL SELECT 'city', city, count(DISTINCT id) FROM current_rows WHERE city IS NOT NULL GROUP BY city
)
SELECT section, item, crash_count, CAST(rank() OVER (PARTITION BY section ORDER BY crash_count DESC) AS INTEGER) AS rank FROM counts
