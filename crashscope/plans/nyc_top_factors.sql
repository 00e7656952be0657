-- The ten most frequent values of contributing_factor_vehicle_1, as written.
SELECT contributing_factor_vehicle_1, count(*) AS crash_count FROM nyc_crashes WHERE contributing_factor_vehicle_1 IS NOT NULL
GROUP BY 1 ORDER BY crash_count DESC, contributing_factor_vehicle_1 LIMIT 10
