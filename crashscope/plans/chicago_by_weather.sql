-- Chicago crash count per non-null weather_condition, all rows.
SELECT weather_condition, count(*) AS crash_count FROM chicago_crashes WHERE weather_condition IS NOT NULL GROUP BY 1
