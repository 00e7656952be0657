-- Yearly counts of the fifteen states with the most crashes over all years.
WITH us AS (
  SELECT *, CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                  AND substr(start_time, 12, 2) <= '23'
                 THEN TRY_CAST(substr(start_time, 1, 19) AS TIMESTAMP) END AS start_ts FROM us_crashes
), dated AS (
  SELECT *, CAST(year(start_ts) AS INTEGER) AS year FROM us WHERE start_ts IS NOT NULL
), chosen AS (
  SELECT state FROM dated GROUP BY 1 ORDER BY count(*) DESC, state NULLS FIRST LIMIT 15
)
SELECT year, state, count(*) AS crash_count FROM dated
WHERE state IN (SELECT state FROM chosen) GROUP BY 1, 2
