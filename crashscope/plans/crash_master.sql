-- All crashes of the four deliveries: delivered, amended and first-numbered rows stand for the others.
WITH us AS (
  SELECT * FROM us_crash_delivery
  UNION ALL SELECT * FROM us_crashes c WHERE NOT EXISTS (SELECT 1 FROM us_crash_delivery d WHERE d.id = c.id)
), started AS (
  SELECT *, CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                      AND substr(start_time, 12, 2) <= '23'
                 THEN TRY_CAST(start_time AS TIMESTAMP) END AS ts FROM us
), nyc AS (
  SELECT min(collision_id) AS first_id, * EXCLUDE (collision_id) FROM nyc_crashes GROUP BY ALL
)
SELECT 'us' AS source, id AS crash_id, CAST(ts AS DATE) AS crash_day, CAST(hour(ts) AS INTEGER) AS crash_hour,
       start_lat AS latitude, start_lng AS longitude, CAST(NULL AS DOUBLE) AS casualties FROM started
UNION
SELECT 'chicago', crash_record_id,
       CAST(CASE WHEN regexp_full_match(crash_date, '\d{2}/\d{2}/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d (AM|PM)')
                 THEN try_strptime(crash_date, '%m/%d/%Y %I:%M:%S %p') END AS DATE),
       crash_hour, latitude, longitude, injuries_total FROM chicago_crashes c
WHERE report_type IS NOT DISTINCT FROM 'AMENDED' OR NOT EXISTS (
  SELECT 1 FROM chicago_crashes a WHERE a.crash_record_id = c.crash_record_id AND a.report_type = 'AMENDED')
UNION
SELECT 'nyc', CAST(first_id AS VARCHAR),
       CASE WHEN regexp_full_match(crash_date, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(crash_date, '%m/%d/%Y') AS DATE) END,
       CASE WHEN regexp_full_match(crash_time, '\d{1,2}:[0-5]\d(:[0-5]\d)?') AND CAST(split_part(crash_time, ':', 1) AS INTEGER) <= 23
            THEN CAST(split_part(crash_time, ':', 1) AS INTEGER) END,
       latitude, longitude, number_of_persons_injured + number_of_persons_killed FROM nyc
