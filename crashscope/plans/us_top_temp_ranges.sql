-- Twenty fixed temperature ranges with the most crashes.
WITH labelled AS (
  SELECT CASE
    WHEN temperature < 0 THEN 'Below Zero F'
    WHEN temperature < 6 THEN '0 to 6'
    WHEN temperature < 111 THEN
      CAST(CAST(6 + 5 * floor((temperature - 6) / 5) AS BIGINT) AS VARCHAR) || ' to ' ||
      CAST(CAST(11 + 5 * floor((temperature - 6) / 5) AS BIGINT) AS VARCHAR)
    ELSE 'Above 110 (Too Hot)' END AS temp_range
  FROM us_crashes
)
SELECT temp_range, count(*) AS crash_count FROM labelled GROUP BY 1
ORDER BY crash_count DESC, temp_range LIMIT 20
