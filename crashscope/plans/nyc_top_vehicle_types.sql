-- The ten most frequent values of vehicle_type_code_1, as written.
SELECT vehicle_type_code_1, count(*) AS crash_count FROM nyc_crashes WHERE vehicle_type_code_1 IS NOT NULL
GROUP BY 1 ORDER BY crash_count DESC, vehicle_type_code_1 LIMIT 10
