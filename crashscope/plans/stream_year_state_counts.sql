-- The running counts, once all files are processed, equal the batch count per (year, state).
SELECT CAST(year(CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                  AND substr(start_time, 12, 2) <= '23'
                 THEN TRY_CAST(start_time AS TIMESTAMP) END) AS INTEGER) AS year, state, count(*) AS crash_count
FROM us_crashes GROUP BY 1, 2
