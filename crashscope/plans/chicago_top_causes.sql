-- The ten most frequent values of prim_contributory_cause, as written.
SELECT prim_contributory_cause, count(*) AS crash_count FROM chicago_crashes WHERE prim_contributory_cause IS NOT NULL
GROUP BY 1 ORDER BY crash_count DESC, prim_contributory_cause LIMIT 10
