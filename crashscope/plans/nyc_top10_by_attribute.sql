-- Ten most frequent first-vehicle factors and first vehicle types, as written.
WITH counts AS (
  SELECT 'contributing_factor_vehicle_1' AS attribute, contributing_factor_vehicle_1 AS value,
         count(*) AS crash_count
  FROM nyc_crashes WHERE contributing_factor_vehicle_1 IS NOT NULL GROUP BY 1, 2
  UNION ALL SELECT 'vehicle_type_code_1', vehicle_type_code_1, count(*) FROM nyc_crashes
  WHERE vehicle_type_code_1 IS NOT NULL GROUP BY 1, 2
)
SELECT attribute, value, crash_count FROM (
  SELECT *, row_number() OVER (PARTITION BY attribute ORDER BY crash_count DESC, value) AS n FROM counts
) WHERE n <= 10
