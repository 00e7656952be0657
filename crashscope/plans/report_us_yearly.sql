-- The per-year US report: nine rankings, each limit applied within every year.
WITH u AS (
  SELECT *, CAST(year(CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                  AND substr(start_time, 12, 2) <= '23'
                 THEN TRY_CAST(start_time AS TIMESTAMP) END) AS INTEGER) AS year, CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                  AND substr(start_time, 12, 2) <= '23'
                 THEN TRY_CAST(start_time AS TIMESTAMP) END AS start_ts FROM us_crashes
), temps AS (
  SELECT year, CASE
    WHEN temperature < 0 THEN 'Below Zero F'
    WHEN temperature < 6 THEN '0 to 6'
    WHEN temperature < 111 THEN
      CAST(CAST(6 + 5 * floor((temperature - 6) / 5) AS BIGINT) AS VARCHAR) || ' to ' ||
      CAST(CAST(11 + 5 * floor((temperature - 6) / 5) AS BIGINT) AS VARCHAR)
    ELSE 'Above 110 (Too Hot)' END AS item, count(*) AS c FROM u GROUP BY 1, 2
), weather AS (
  SELECT year, weather_condition AS item, count(*) AS c FROM u WHERE weather_condition IS NOT NULL GROUP BY 1, 2
), states AS (
  SELECT year, state AS item, count(*) AS c FROM u GROUP BY 1, 2
), heavy AS (
  SELECT year, state AS item, count(*) AS c FROM u WHERE weather_condition = 'Heavy Rain' GROUP BY 1, 2
), snow AS (
  SELECT year, state AS item, count(*) AS c FROM u WHERE contains(weather_condition, 'Snow') GROUP BY 1, 2
), cloudy AS (
  SELECT year, state AS item, count(*) AS c FROM u WHERE weather_condition = 'Mostly Cloudy' GROUP BY 1, 2
), sev AS (
  SELECT year, severity, state AS item, count(*) AS c,
         row_number() OVER (PARTITION BY year, severity ORDER BY count(*) DESC, state NULLS FIRST) AS n
  FROM u GROUP BY 1, 2, 3
), ranked AS (
  SELECT 'us_top_temp_ranges' AS section, year, item, c,
         row_number() OVER (PARTITION BY year ORDER BY c DESC, item NULLS FIRST) AS n, 20 AS k FROM temps
  UNION ALL SELECT 'us_top_weather', year, item, c,
         row_number() OVER (PARTITION BY year ORDER BY c DESC, item NULLS FIRST), 20 FROM weather
  UNION ALL SELECT 'us_top_states', year, item, c,
         row_number() OVER (PARTITION BY year ORDER BY c DESC, item NULLS FIRST), 10 FROM states
  UNION ALL SELECT 'us_states_heavy_rain', year, item, c,
         row_number() OVER (PARTITION BY year ORDER BY c DESC, item NULLS FIRST), 10 FROM heavy
  UNION ALL SELECT 'us_states_snow', year, item, c,
         row_number() OVER (PARTITION BY year ORDER BY c DESC, item NULLS FIRST), 10 FROM snow
  UNION ALL SELECT 'us_states_mostly_cloudy', year, item, c,
         row_number() OVER (PARTITION BY year ORDER BY c DESC, item NULLS FIRST), 10 FROM cloudy
)
SELECT section, year, CAST(NULL AS VARCHAR) AS grp, item, c AS value FROM ranked WHERE n <= k
UNION ALL SELECT 'us_top_states_per_severity', year, CAST(severity AS VARCHAR), item, c FROM sev WHERE n <= 5
UNION ALL SELECT 'us_by_hour', year, NULL, CAST(hour(start_ts) AS VARCHAR), count(*) FROM u GROUP BY 2, 4
UNION ALL SELECT 'us_by_weekday', year, NULL, dayname(start_ts), count(*) FROM u GROUP BY 2, 4
