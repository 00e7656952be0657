-- Five of six named bands with the most crashes in each year (empty bands count 0).
WITH us AS (
  SELECT *, CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                  AND substr(start_time, 12, 2) <= '23'
                 THEN TRY_CAST(substr(start_time, 1, 19) AS TIMESTAMP) END AS start_ts FROM us_crashes
), dated AS (
  SELECT *, CAST(year(start_ts) AS INTEGER) AS year FROM us WHERE start_ts IS NOT NULL
), bands(band, pos) AS (VALUES
  ('Below Freezing (<32°F)', 1), ('Cold (32-50°F)', 2), ('Mild (50-68°F)', 3),
  ('Warm (68-86°F)', 4), ('Hot (86-104°F)', 5), ('Extreme Heat (>104°F)', 6)
), labelled AS (
  SELECT year, CASE WHEN temperature <= 32 THEN 'Below Freezing (<32°F)'
                    WHEN temperature <= 50 THEN 'Cold (32-50°F)'
                    WHEN temperature <= 68 THEN 'Mild (50-68°F)'
                    WHEN temperature <= 86 THEN 'Warm (68-86°F)'
                    WHEN temperature <= 104 THEN 'Hot (86-104°F)'
                    WHEN temperature > 104 THEN 'Extreme Heat (>104°F)' END AS band
  FROM dated
), filled AS (
  SELECT y.year, b.band, b.pos, count(l.band) AS crash_count
  FROM (SELECT DISTINCT year FROM dated) y CROSS JOIN bands b
  LEFT JOIN labelled l ON l.year = y.year AND l.band = b.band GROUP BY 1, 2, 3
)
SELECT year, band AS temperature_range, crash_count FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY crash_count DESC, pos) AS n FROM filled
) WHERE n <= 5
