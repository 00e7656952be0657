-- Ten most repeated description texts per year in California.
WITH us AS (
  SELECT *, CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                  AND substr(start_time, 12, 2) <= '23'
                 THEN TRY_CAST(substr(start_time, 1, 19) AS TIMESTAMP) END AS start_ts FROM us_crashes
), dated AS (
  SELECT *, CAST(year(start_ts) AS INTEGER) AS year FROM us WHERE start_ts IS NOT NULL
)
SELECT year, description, crash_count FROM (
  SELECT year, description, count(*) AS crash_count,
         row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, description) AS n
  FROM dated WHERE state = 'CA' AND description IS NOT NULL GROUP BY 1, 2
) WHERE n <= 10
