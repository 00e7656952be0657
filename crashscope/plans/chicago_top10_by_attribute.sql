-- Ten most frequent road-surface conditions and primary causes.
WITH counts AS (
  SELECT 'roadway_surface_cond' AS attribute, roadway_surface_cond AS value, count(*) AS crash_count
  FROM chicago_crashes WHERE roadway_surface_cond IS NOT NULL GROUP BY 1, 2
  UNION ALL SELECT 'prim_contributory_cause', prim_contributory_cause, count(*) FROM chicago_crashes
  WHERE prim_contributory_cause IS NOT NULL GROUP BY 1, 2
)
SELECT attribute, value, crash_count FROM (
  SELECT *, row_number() OVER (PARTITION BY attribute ORDER BY crash_count DESC, value) AS n FROM counts
) WHERE n <= 10
