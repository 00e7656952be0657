-- Ten states with the most crashes in weather exactly 'Fair'.
SELECT state, count(*) AS crash_count FROM us_crashes
WHERE weather_condition = 'Fair'
GROUP BY 1 ORDER BY crash_count DESC, state NULLS FIRST LIMIT 10
