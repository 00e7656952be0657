-- The ten most frequent values of roadway_surface_cond, as written.
SELECT roadway_surface_cond, count(*) AS crash_count FROM chicago_crashes WHERE roadway_surface_cond IS NOT NULL
GROUP BY 1 ORDER BY crash_count DESC, roadway_surface_cond LIMIT 10
