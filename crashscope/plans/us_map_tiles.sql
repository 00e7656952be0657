-- Each crash placed anew at every zoom.
WITH placed AS (
  SELECT z AS zoom, floor(2 ** z * (start_lng + 180) / 360) AS x,
         floor(2 ** z * (1 - ln(tan(radians(start_lat)) + 1 / cos(radians(start_lat))) / pi()) / 2) AS y
  FROM us_crashes CROSS JOIN range(0, 15) AS zooms(z)
  WHERE isfinite(start_lat) AND isfinite(start_lng) AND abs(start_lat) < 90
)
SELECT CAST(zoom AS INTEGER) AS zoom, CAST(x AS INTEGER) AS x, CAST(y AS INTEGER) AS y, count(*) AS crash_count
FROM placed WHERE x BETWEEN 0 AND 2 ** zoom - 1 AND y BETWEEN 0 AND 2 ** zoom - 1 GROUP BY ALL
