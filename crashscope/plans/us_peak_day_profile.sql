-- The day with the most crashes, by state and by California weather.
WITH days AS (
  SELECT CAST(CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                  AND substr(start_time, 12, 2) <= '23'
                 THEN TRY_CAST(substr(start_time, 1, 19) AS TIMESTAMP) END AS DATE) AS day, state, weather_condition FROM us_crashes
),
peak AS (
  SELECT day FROM days WHERE day IS NOT NULL GROUP BY day ORDER BY count(*) DESC, day LIMIT 1
)
SELECT 'states' AS section, d.day, d.state AS item, count(*) AS crash_count
FROM days d JOIN peak p ON d.day = p.day GROUP BY 1, 2, 3
UNION ALL
SELECT 'ca_weather', d.day, d.weather_condition, count(*)
FROM days d JOIN peak p ON d.day = p.day
WHERE d.state = 'CA' AND d.weather_condition IS NOT NULL GROUP BY 1, 2, 3
