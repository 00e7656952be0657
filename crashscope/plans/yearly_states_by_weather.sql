-- Crash count per (weather filter, year, state) for three weather filters.
WITH us AS (
  SELECT *, CAST(year(CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                  AND substr(start_time, 12, 2) <= '23'
                 THEN TRY_CAST(substr(start_time, 1, 19) AS TIMESTAMP) END) AS INTEGER) AS year FROM us_crashes
)
SELECT 'heavy_rain' AS weather_filter, year, state, count(*) AS crash_count FROM us
WHERE weather_condition = 'Heavy Rain' GROUP BY 1, 2, 3
UNION ALL
SELECT 'snow', year, state, count(*) FROM us WHERE contains(weather_condition, 'Snow') GROUP BY 1, 2, 3
UNION ALL
SELECT 'mostly_cloudy', year, state, count(*) FROM us
WHERE weather_condition = 'Mostly Cloudy' GROUP BY 1, 2, 3
