-- Yearly counts of the fifteen states with the most crashes in weather exactly 'Heavy Rain'.
WITH dated AS (
  SELECT CAST(year(CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                  AND substr(start_time, 12, 2) <= '23'
                 THEN TRY_CAST(substr(start_time, 1, 19) AS TIMESTAMP) END) AS INTEGER) AS year, state FROM us_crashes
  WHERE weather_condition = 'Heavy Rain'
), kept AS (SELECT * FROM dated WHERE year IS NOT NULL),
chosen AS (SELECT state FROM kept GROUP BY 1 ORDER BY count(*) DESC, state NULLS FIRST LIMIT 15)
SELECT year, state, count(*) AS crash_count FROM kept WHERE state IN (SELECT state FROM chosen) GROUP BY 1, 2
