-- Ten states with the most crashes in weather exactly 'Mostly Cloudy'.
SELECT state, count(*) AS crash_count FROM us_crashes
WHERE weather_condition = 'Mostly Cloudy'
GROUP BY 1 ORDER BY crash_count DESC, state NULLS FIRST LIMIT 10
