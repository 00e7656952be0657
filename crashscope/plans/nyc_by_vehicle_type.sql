-- NYC crash count per lower-cased first vehicle type, text years 2016-2023.
SELECT lower(vehicle_type_code_1) AS vehicle_type, count(*) AS crash_count FROM nyc_crashes
WHERE substr(crash_date, 7, 4) BETWEEN '2016' AND '2023' AND vehicle_type_code_1 IS NOT NULL GROUP BY 1
