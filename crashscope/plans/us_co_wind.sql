-- Ten wind directions, as written, with the most crashes in Colorado.
SELECT wind_direction, count(*) AS crash_count FROM us_crashes
WHERE state = 'CO' AND wind_direction IS NOT NULL GROUP BY 1
ORDER BY crash_count DESC, wind_direction LIMIT 10
