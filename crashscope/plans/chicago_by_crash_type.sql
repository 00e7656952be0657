-- Chicago crash count per non-null crash_type, all rows.
SELECT crash_type, count(*) AS crash_count FROM chicago_crashes WHERE crash_type IS NOT NULL GROUP BY 1
