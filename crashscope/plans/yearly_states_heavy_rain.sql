-- Crash count per (year, state) in weather exactly 'Heavy Rain'.
SELECT CAST(year(CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                  AND substr(start_time, 12, 2) <= '23'
                 THEN TRY_CAST(substr(start_time, 1, 19) AS TIMESTAMP) END) AS INTEGER) AS year, state, count(*) AS crash_count
FROM us_crashes WHERE weather_condition = 'Heavy Rain' GROUP BY 1, 2
