-- Five start hours with the most crashes in each year.
WITH us AS (
  SELECT *, CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                  AND substr(start_time, 12, 2) <= '23'
                 THEN TRY_CAST(substr(start_time, 1, 19) AS TIMESTAMP) END AS start_ts FROM us_crashes
), dated AS (
  SELECT *, CAST(year(start_ts) AS INTEGER) AS year FROM us WHERE start_ts IS NOT NULL
)
SELECT year, hour, crash_count FROM (
  SELECT year, CAST(hour(start_ts) AS INTEGER) AS hour, count(*) AS crash_count,
         row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, hour) AS n
  FROM dated GROUP BY 1, 2
) WHERE n <= 5
