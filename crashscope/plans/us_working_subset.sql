-- The first 500,000 crashes by start time (unparseable last), then id.
SELECT * EXCLUDE (start_ts) FROM (SELECT *, CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                  AND substr(start_time, 12, 2) <= '23'
                 THEN TRY_CAST(start_time AS TIMESTAMP) END AS start_ts FROM us_crashes)
ORDER BY start_ts NULLS LAST, id NULLS FIRST LIMIT 500000
