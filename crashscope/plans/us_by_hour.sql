-- Crash count per wall-clock start hour; unparseable starts give the NULL hour.
SELECT CAST(hour(start_ts) AS INTEGER) AS hour, count(*) AS crash_count
FROM (SELECT CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                  AND substr(start_time, 12, 2) <= '23'
                 THEN TRY_CAST(substr(start_time, 1, 19) AS TIMESTAMP) END AS start_ts FROM us_crashes) GROUP BY 1
