-- For four weather filters, the ten states with the most crashes.
WITH tagged AS (
  SELECT 'heavy_rain' AS weather_filter, state FROM us_crashes WHERE weather_condition = 'Heavy Rain'
  UNION ALL SELECT 'snow', state FROM us_crashes WHERE contains(weather_condition, 'Snow')
  UNION ALL SELECT 'mostly_cloudy', state FROM us_crashes WHERE weather_condition = 'Mostly Cloudy'
  UNION ALL SELECT 'fair', state FROM us_crashes WHERE weather_condition = 'Fair'
)
SELECT weather_filter, state, crash_count FROM (
  SELECT weather_filter, state, count(*) AS crash_count,
         row_number() OVER (PARTITION BY weather_filter ORDER BY count(*) DESC, state NULLS FIRST) AS n
  FROM tagged GROUP BY 1, 2
) WHERE n <= 10
