-- Crash count per severity level, NULL a level of its own.
SELECT severity, count(*) AS crash_count FROM us_crashes GROUP BY severity
