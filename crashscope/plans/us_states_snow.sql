-- Ten states with the most crashes in weather containing 'Snow'.
SELECT state, count(*) AS crash_count FROM us_crashes
WHERE contains(weather_condition, 'Snow')
GROUP BY 1 ORDER BY crash_count DESC, state NULLS FIRST LIMIT 10
