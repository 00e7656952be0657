-- Twenty (state, street) pairs with the most crashes.
SELECT state, street, count(*) AS crash_count FROM us_crashes WHERE street IS NOT NULL
GROUP BY 1, 2 ORDER BY crash_count DESC, state NULLS FIRST, street LIMIT 20
