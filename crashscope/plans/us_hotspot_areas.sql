-- Busy map cells of a tenth of a degree, joined with all busy cells reachable through neighbours.
WITH RECURSIVE cells AS MATERIALIZED (
  SELECT CAST(floor(10 * start_lat) AS INTEGER) AS lat, CAST(floor(10 * start_lng) AS INTEGER) AS lng, count(*) AS n
  FROM us_crashes WHERE isfinite(start_lat) AND isfinite(start_lng)
  GROUP BY ALL HAVING count(*) >= 5
), reached AS (
  SELECT lat, lng, lat AS to_lat, lng AS to_lng FROM cells
  UNION
  SELECT r.lat, r.lng, c.lat, c.lng FROM reached r JOIN cells c
    ON c.lat BETWEEN r.to_lat - 1 AND r.to_lat + 1 AND c.lng BETWEEN r.to_lng - 1 AND r.to_lng + 1
), least AS (
  SELECT lat, lng, min((to_lat, to_lng)) AS area FROM reached GROUP BY ALL
)
SELECT area[1] AS cell_lat, area[2] AS cell_lng, count(*) AS cell_count, CAST(sum(n) AS BIGINT) AS crash_count
FROM cells JOIN least USING (lat, lng) GROUP BY ALL
