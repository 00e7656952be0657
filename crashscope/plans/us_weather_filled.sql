-- The latest value so far of each reading, by airport and report time, joined to every crash.
WITH crashes AS (
  SELECT *, CASE WHEN regexp_full_match(weather_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?') AND substr(weather_timestamp, 12, 2) <= '23'
                 THEN TRY_CAST(substr(weather_timestamp, 1, 19) AS TIMESTAMP) END AS report_time FROM us_crashes
), merged AS (
  SELECT airport_code, report_time, min(temperature) AS temperature, min(wind_chill) AS wind_chill, min(humidity_percent) AS humidity_percent, min(pressure_in) AS pressure_in, min(visibility_mi) AS visibility_mi, min(wind_direction) AS wind_direction, min(wind_speed) AS wind_speed, min(precipitation) AS precipitation, min(weather_condition) AS weather_condition
  FROM crashes WHERE airport_code IS NOT NULL AND report_time IS NOT NULL GROUP BY ALL
), latest AS (
  SELECT airport_code, report_time,
    last_value(temperature IGNORE NULLS) OVER so_far AS temperature,
    last_value(CASE WHEN temperature IS NOT NULL THEN report_time END IGNORE NULLS) OVER so_far AS temperature_at,
    last_value(wind_chill IGNORE NULLS) OVER so_far AS wind_chill,
    last_value(CASE WHEN wind_chill IS NOT NULL THEN report_time END IGNORE NULLS) OVER so_far AS wind_chill_at,
    last_value(humidity_percent IGNORE NULLS) OVER so_far AS humidity_percent,
    last_value(CASE WHEN humidity_percent IS NOT NULL THEN report_time END IGNORE NULLS) OVER so_far AS humidity_percent_at,
    last_value(pressure_in IGNORE NULLS) OVER so_far AS pressure_in,
    last_value(CASE WHEN pressure_in IS NOT NULL THEN report_time END IGNORE NULLS) OVER so_far AS pressure_in_at,
    last_value(visibility_mi IGNORE NULLS) OVER so_far AS visibility_mi,
    last_value(CASE WHEN visibility_mi IS NOT NULL THEN report_time END IGNORE NULLS) OVER so_far AS visibility_mi_at,
    last_value(wind_direction IGNORE NULLS) OVER so_far AS wind_direction,
    last_value(CASE WHEN wind_direction IS NOT NULL THEN report_time END IGNORE NULLS) OVER so_far AS wind_direction_at,
    last_value(wind_speed IGNORE NULLS) OVER so_far AS wind_speed,
    last_value(CASE WHEN wind_speed IS NOT NULL THEN report_time END IGNORE NULLS) OVER so_far AS wind_speed_at,
    last_value(precipitation IGNORE NULLS) OVER so_far AS precipitation,
    last_value(CASE WHEN precipitation IS NOT NULL THEN report_time END IGNORE NULLS) OVER so_far AS precipitation_at,
    last_value(weather_condition IGNORE NULLS) OVER so_far AS weather_condition,
    last_value(CASE WHEN weather_condition IS NOT NULL THEN report_time END IGNORE NULLS) OVER so_far AS weather_condition_at
  FROM merged WINDOW so_far AS (PARTITION BY airport_code ORDER BY report_time)
)
SELECT c.id, c.airport_code, c.report_time,
  coalesce(c.temperature, l.temperature) AS temperature,
  coalesce(c.wind_chill, l.wind_chill) AS wind_chill,
  coalesce(c.humidity_percent, l.humidity_percent) AS humidity_percent,
  coalesce(c.pressure_in, l.pressure_in) AS pressure_in,
  coalesce(c.visibility_mi, l.visibility_mi) AS visibility_mi,
  coalesce(c.wind_direction, l.wind_direction) AS wind_direction,
  coalesce(c.wind_speed, l.wind_speed) AS wind_speed,
  coalesce(c.precipitation, l.precipitation) AS precipitation,
  coalesce(c.weather_condition, l.weather_condition) AS weather_condition,
  least(CASE WHEN c.temperature IS NULL THEN l.temperature_at END,
    CASE WHEN c.wind_chill IS NULL THEN l.wind_chill_at END,
    CASE WHEN c.humidity_percent IS NULL THEN l.humidity_percent_at END,
    CASE WHEN c.pressure_in IS NULL THEN l.pressure_in_at END,
    CASE WHEN c.visibility_mi IS NULL THEN l.visibility_mi_at END,
    CASE WHEN c.wind_direction IS NULL THEN l.wind_direction_at END,
    CASE WHEN c.wind_speed IS NULL THEN l.wind_speed_at END,
    CASE WHEN c.precipitation IS NULL THEN l.precipitation_at END,
    CASE WHEN c.weather_condition IS NULL THEN l.weather_condition_at END) AS oldest_used
FROM crashes c LEFT JOIN latest l ON c.airport_code = l.airport_code AND c.report_time = l.report_time
