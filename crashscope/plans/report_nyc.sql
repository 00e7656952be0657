-- The NYC report: shape plus the six sections over text years 2016-2023.
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(crash_date, '\d{1,2}/\d{1,2}/\d{4}')
            THEN CAST(try_strptime(crash_date, '%m/%d/%Y') AS DATE) END AS crash_day, CASE WHEN regexp_full_match(crash_time, '\d{1,2}:[0-5]\d(:[0-5]\d)?')
                AND CAST(split_part(crash_time, ':', 1) AS INTEGER) <= 23
           THEN CAST(split_part(crash_time, ':', 1) AS INTEGER) END AS hour_of_day FROM nyc_crashes WHERE substr(crash_date, 7, 4) BETWEEN '2016' AND '2023'
)
SELECT 'shape' AS section, 'rows' AS item, count(*) AS value FROM nyc_crashes
UNION ALL SELECT 'shape', 'columns', 29
UNION ALL SELECT 'nyc_by_year', substr(crash_date, 7, 4), count(*) FROM t GROUP BY 2
UNION ALL SELECT 'nyc_by_weekday', dayname(crash_day), count(*) FROM t GROUP BY 2
UNION ALL SELECT 'nyc_by_hour', CAST(hour_of_day AS VARCHAR), count(*) FROM t GROUP BY 2
UNION ALL SELECT 'nyc_pedestrian_casualties', substr(crash_date, 7, 4),
  CAST(sum(number_of_pedestrians_injured + number_of_pedestrians_killed) AS BIGINT) FROM t GROUP BY 2
UNION ALL SELECT 'nyc_by_borough', lower(borough), crash_count FROM (
  SELECT borough, count(*) AS crash_count FROM t WHERE borough IS NOT NULL GROUP BY 1)
UNION ALL SELECT 'nyc_by_vehicle_type', lower(vehicle_type_code_1), count(*) FROM t
  WHERE vehicle_type_code_1 IS NOT NULL GROUP BY 2
