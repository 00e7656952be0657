-- Five states with the most crashes whose description contains 'I-10'.
SELECT state, count(*) AS crash_count FROM us_crashes
WHERE contains(description, 'I-10')
GROUP BY 1 ORDER BY crash_count DESC, state NULLS FIRST LIMIT 5
