-- Crash count per (year, weather condition) in Colorado on I-70.
WITH us AS (
  SELECT *, CAST(year(CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                  AND substr(start_time, 12, 2) <= '23'
                 THEN TRY_CAST(substr(start_time, 1, 19) AS TIMESTAMP) END) AS INTEGER) AS year FROM us_crashes
)
SELECT year, weather_condition, count(*) AS crash_count FROM us
WHERE state = 'CO' AND contains(description, 'I-70') AND weather_condition IS NOT NULL
GROUP BY 1, 2
