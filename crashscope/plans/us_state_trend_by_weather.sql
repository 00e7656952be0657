-- For four exact conditions, yearly counts of the fifteen states with the most crashes in each.
WITH us AS (
  SELECT *, CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                  AND substr(start_time, 12, 2) <= '23'
                 THEN TRY_CAST(substr(start_time, 1, 19) AS TIMESTAMP) END AS start_ts FROM us_crashes
), dated AS (
  SELECT *, CAST(year(start_ts) AS INTEGER) AS year FROM us WHERE start_ts IS NOT NULL
), rows AS (
  SELECT * FROM dated WHERE weather_condition IN ('Heavy Rain', 'Light Snow', 'Snow', 'Mostly Cloudy')
), chosen AS (
  SELECT weather_condition, state FROM (
    SELECT weather_condition, state,
           row_number() OVER (PARTITION BY weather_condition ORDER BY count(*) DESC, state NULLS FIRST) AS n
    FROM rows GROUP BY 1, 2
  ) WHERE n <= 15
)
SELECT r.weather_condition, r.year, r.state, count(*) AS crash_count
FROM rows r JOIN chosen c ON r.weather_condition = c.weather_condition AND r.state = c.state
GROUP BY 1, 2, 3
