-- Ten exact start coordinates with the most crashes per (city, year) in Fort Collins and Boulder.
WITH us AS (
  SELECT *, CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                  AND substr(start_time, 12, 2) <= '23'
                 THEN TRY_CAST(substr(start_time, 1, 19) AS TIMESTAMP) END AS start_ts FROM us_crashes
), dated AS (
  SELECT *, CAST(year(start_ts) AS INTEGER) AS year FROM us WHERE start_ts IS NOT NULL
)
SELECT city, year, start_lat, start_lng, crash_count FROM (
  SELECT city, year, start_lat, start_lng, count(*) AS crash_count,
         row_number() OVER (PARTITION BY city, year ORDER BY count(*) DESC, start_lat, start_lng) AS n
  FROM dated
  WHERE state = 'CO' AND city IN ('Fort Collins', 'Boulder')
    AND start_lat IS NOT NULL AND start_lng IS NOT NULL
  GROUP BY 1, 2, 3, 4
) WHERE n <= 10
