-- Chicago crash count per non-null prim_contributory_cause, all rows.
SELECT prim_contributory_cause, count(*) AS crash_count FROM chicago_crashes WHERE prim_contributory_cause IS NOT NULL GROUP BY 1
