-- Twenty data-driven bins with the most crashes over the whole table (empty bins count 0).
WITH bounds AS (
  SELECT min(temperature) AS lo, CAST(ceil((max(temperature) - min(temperature)) / 5.0) AS BIGINT) AS nb
  FROM us_crashes
), bins AS (
  SELECT i AS bin FROM bounds, range(1, nb + 1) AS r(i) WHERE nb >= 1
), counted AS (
  SELECT b.bin, count(u.temperature) AS crash_count
  FROM bins b CROSS JOIN bounds
  LEFT JOIN us_crashes u
    ON u.temperature > bounds.lo + 5.0 * (b.bin - 1) AND u.temperature <= bounds.lo + 5.0 * b.bin
  GROUP BY b.bin
)
SELECT printf('(%.1f, %.1f]', bounds.lo + 5.0 * (bin - 1), bounds.lo + 5.0 * bin) AS temp_range,
       crash_count
FROM counted, bounds ORDER BY crash_count DESC, bin LIMIT 20
