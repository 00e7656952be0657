-- Crash count per (year, five-degree range from -20 to 110).
WITH us AS (
  SELECT *, CAST(year(CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                  AND substr(start_time, 12, 2) <= '23'
                 THEN TRY_CAST(substr(start_time, 1, 19) AS TIMESTAMP) END) AS INTEGER) AS year FROM us_crashes
)
SELECT year,
       CASE WHEN temperature >= -20 AND temperature < 110 THEN
         CAST(CAST(-20 + 5 * floor((temperature + 20) / 5) AS BIGINT) AS VARCHAR) || ' to ' ||
         CAST(CAST(-15 + 5 * floor((temperature + 20) / 5) AS BIGINT) AS VARCHAR)
       ELSE 'Above 110 (Too Hot)' END AS temp_range,
       count(*) AS crash_count
FROM us GROUP BY 1, 2
