-- The US report: shape, severity counts and the seven headline rankings.
WITH u AS (
  SELECT *, CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                  AND substr(start_time, 12, 2) <= '23'
                 THEN TRY_CAST(start_time AS TIMESTAMP) END AS start_ts FROM us_crashes
), sev_state AS (
  SELECT severity, state, count(*) AS c,
         row_number() OVER (PARTITION BY severity ORDER BY count(*) DESC, state NULLS FIRST) AS n
  FROM u GROUP BY 1, 2
), cities AS (
  SELECT city, count(*) AS c FROM u WHERE city IS NOT NULL GROUP BY 1
), states AS (
  SELECT state, count(*) AS c FROM u GROUP BY 1
), temps AS (
  SELECT CASE
    WHEN temperature < 0 THEN 'Below Zero F'
    WHEN temperature < 6 THEN '0 to 6'
    WHEN temperature < 111 THEN
      CAST(CAST(6 + 5 * floor((temperature - 6) / 5) AS BIGINT) AS VARCHAR) || ' to ' ||
      CAST(CAST(11 + 5 * floor((temperature - 6) / 5) AS BIGINT) AS VARCHAR)
    ELSE 'Above 110 (Too Hot)' END AS temp_range, count(*) AS c FROM u GROUP BY 1 ORDER BY c DESC, temp_range LIMIT 20
)
SELECT 'shape' AS section, NULL AS grp, 'rows' AS item, count(*) AS value, CAST(NULL AS INTEGER) AS rank FROM u
UNION ALL SELECT 'shape', NULL, 'columns', 47, NULL
UNION ALL SELECT 'us_by_severity', NULL, CAST(severity AS VARCHAR), count(*), NULL FROM u GROUP BY 3
UNION ALL SELECT 'us_top_states_per_severity', CAST(severity AS VARCHAR), state, c, NULL FROM sev_state WHERE n <= 5
UNION ALL SELECT 'us_by_hour', NULL, CAST(hour(start_ts) AS VARCHAR), count(*), NULL FROM u GROUP BY 3
UNION ALL SELECT 'us_by_weekday', NULL, dayname(start_ts), count(*), NULL FROM u GROUP BY 3
UNION ALL SELECT 'us_city_ranking', NULL, city, c, CAST(rank() OVER (ORDER BY c DESC) AS INTEGER) FROM cities
UNION ALL SELECT 'us_state_ranking', NULL, state, c, CAST(rank() OVER (ORDER BY c DESC) AS INTEGER) FROM states
UNION ALL SELECT 'us_year_ranking', NULL, CAST(year(start_ts) AS VARCHAR), count(*), NULL FROM u GROUP BY 3
UNION ALL SELECT 'us_top_temp_ranges', NULL, temp_range, c, NULL FROM temps
