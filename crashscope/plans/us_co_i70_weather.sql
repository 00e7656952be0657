-- Ten weather conditions with the most Colorado crashes on I-70.
SELECT weather_condition, count(*) AS crash_count FROM us_crashes
WHERE state = 'CO' AND contains(description, 'I-70') AND weather_condition IS NOT NULL GROUP BY 1
ORDER BY crash_count DESC, weather_condition LIMIT 10
