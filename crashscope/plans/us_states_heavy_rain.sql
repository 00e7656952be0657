-- Ten states with the most crashes in weather exactly 'Heavy Rain'.
SELECT state, count(*) AS crash_count FROM us_crashes
WHERE weather_condition = 'Heavy Rain'
GROUP BY 1 ORDER BY crash_count DESC, state NULLS FIRST LIMIT 10
