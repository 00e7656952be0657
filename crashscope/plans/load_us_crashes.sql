-- The US export with its wall-clock start and calendar year.
SELECT *, CAST(year(start_ts) AS INTEGER) AS year FROM (
  SELECT *, CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                  AND substr(start_time, 12, 2) <= '23'
                 THEN TRY_CAST(start_time AS TIMESTAMP) END AS start_ts FROM us_crashes
)
