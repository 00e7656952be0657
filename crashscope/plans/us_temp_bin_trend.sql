-- Yearly counts of the fifteen data-driven bins with the most crashes over all years.
WITH us AS (
  SELECT *, CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                  AND substr(start_time, 12, 2) <= '23'
                 THEN TRY_CAST(substr(start_time, 1, 19) AS TIMESTAMP) END AS start_ts FROM us_crashes
), dated AS (
  SELECT *, CAST(year(start_ts) AS INTEGER) AS year FROM us WHERE start_ts IS NOT NULL
), bounds AS (
  SELECT min(temperature) AS lo, max(temperature) AS hi,
         CAST(ceil((max(temperature) - min(temperature)) / 5.0) AS BIGINT) AS nb
  FROM us_crashes
), bins AS (
  SELECT i AS bin FROM bounds, range(1, nb + 1) AS r(i) WHERE nb >= 1
), binned AS (
  SELECT d.year, b.bin FROM dated d, bounds, bins b
  WHERE d.temperature > bounds.lo + 5.0 * (b.bin - 1) AND d.temperature <= bounds.lo + 5.0 * b.bin
), grid AS (
  SELECT y.year, b.bin FROM (SELECT DISTINCT year FROM dated) y, bins b
), filled AS (
  SELECT g.year, g.bin, count(x.bin) AS crash_count
  FROM grid g LEFT JOIN binned x ON g.year = x.year AND g.bin = x.bin GROUP BY 1, 2
), labelled AS (
  SELECT f.year, f.bin,
         printf('(%.1f, %.1f]', bounds.lo + 5.0 * (f.bin - 1), bounds.lo + 5.0 * f.bin) AS temp_range,
         f.crash_count
  FROM filled f, bounds
), chosen AS (
  SELECT bin FROM labelled GROUP BY bin ORDER BY sum(crash_count) DESC, bin LIMIT 15
)
SELECT year, temp_range, crash_count FROM labelled WHERE bin IN (SELECT bin FROM chosen)
