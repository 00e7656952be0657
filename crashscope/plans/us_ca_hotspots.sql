-- Ten exact start coordinates with the most crashes per year in state 'CA'.
WITH dated AS (
  SELECT CAST(year(CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                  AND substr(start_time, 12, 2) <= '23'
                 THEN TRY_CAST(substr(start_time, 1, 19) AS TIMESTAMP) END) AS INTEGER) AS year, start_lat, start_lng FROM us_crashes WHERE state = 'CA'
)
SELECT year, start_lat, start_lng, crash_count FROM (
  SELECT year, start_lat, start_lng, count(*) AS crash_count,
         row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, start_lat, start_lng) AS n
  FROM dated WHERE year IS NOT NULL AND start_lat IS NOT NULL AND start_lng IS NOT NULL GROUP BY 1, 2, 3
) WHERE n <= 10
