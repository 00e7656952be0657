-- Chicago crash count per stored hour, all rows.
SELECT crash_hour AS hour_of_day, count(*) AS crash_count FROM chicago_crashes GROUP BY 1
