-- Twenty weather conditions with the most crashes.
SELECT weather_condition, count(*) AS crash_count FROM us_crashes
WHERE weather_condition IS NOT NULL GROUP BY 1 ORDER BY crash_count DESC, weather_condition LIMIT 20
