-- Ten states with the most crashes.
SELECT state, count(*) AS crash_count FROM us_crashes GROUP BY 1
ORDER BY crash_count DESC, state NULLS FIRST LIMIT 10
