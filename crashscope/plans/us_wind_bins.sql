-- Crash counts in five-unit bins of wind chill and wind speed, cut from each measure's range.
WITH long AS (
  SELECT 'wind_chill' AS measure, wind_chill AS v FROM us_crashes WHERE wind_chill IS NOT NULL
  UNION ALL SELECT 'wind_speed', wind_speed FROM us_crashes WHERE wind_speed IS NOT NULL
), bounds AS (
  SELECT measure, min(v) AS lo FROM long GROUP BY measure
), binned AS (
  SELECT l.measure, b.lo, CAST(ceil((l.v - b.lo) / 5.0) AS BIGINT) AS guess, l.v
  FROM long l JOIN bounds b USING (measure) WHERE l.v > b.lo
), fixed AS (
  SELECT measure, lo,
         CASE WHEN v > lo + 5.0 * guess THEN guess + 1
              WHEN v <= lo + 5.0 * (guess - 1) THEN guess - 1 ELSE guess END AS bin
  FROM binned
)
SELECT measure, printf('(%.1f, %.1f]', lo + 5.0 * (bin - 1), lo + 5.0 * bin) AS value_range,
       count(*) AS crash_count
FROM fixed GROUP BY measure, lo, bin
