-- Every state with a competition rank by crash count.
SELECT state, crash_count, CAST(rank() OVER (ORDER BY crash_count DESC) AS INTEGER) AS rank
FROM (SELECT state, count(*) AS crash_count FROM us_crashes GROUP BY state)
