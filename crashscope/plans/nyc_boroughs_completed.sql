WITH crashes AS (
  SELECT collision_id, nullif(upper(trim(borough)), '') AS own, nullif(trim(zip_code), '') AS zip,
         CASE WHEN isfinite(latitude) AND isfinite(longitude) AND latitude <> 0 AND longitude <> 0 THEN latitude END AS lat,
         longitude AS lng
  FROM (SELECT DISTINCT collision_id, borough, zip_code, latitude, longitude FROM nyc_crashes)
), by_zip AS (
  SELECT zip, own AS zip_borough FROM crashes WHERE zip IS NOT NULL AND own IS NOT NULL GROUP BY zip, own
  QUALIFY row_number() OVER (PARTITION BY zip ORDER BY count(*) DESC, own) = 1
), near AS (
  SELECT c.collision_id, arg_min(k.own, (pow(c.lat - k.lat, 2) + 0.575 * pow(c.lng - k.lng, 2), k.collision_id)) AS near_borough
  FROM crashes c LEFT JOIN by_zip USING (zip), crashes k
  WHERE c.own IS NULL AND zip_borough IS NULL AND c.lat IS NOT NULL AND k.own IS NOT NULL AND k.lat IS NOT NULL
  GROUP BY c.collision_id
)
SELECT collision_id, coalesce(own, zip_borough, near_borough) AS borough,
       CASE WHEN own IS NOT NULL THEN 'given' WHEN zip_borough IS NOT NULL THEN 'zip' WHEN near_borough IS NOT NULL THEN 'nearest' END AS filled_by
FROM crashes LEFT JOIN by_zip USING (zip) LEFT JOIN near USING (collision_id)
