-- NYC crash count per hour of crash_time, text years 2016-2023.
WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(crash_date, '\d{1,2}/\d{1,2}/\d{4}')
            THEN CAST(try_strptime(crash_date, '%m/%d/%Y') AS DATE) END AS crash_day, CASE WHEN regexp_full_match(crash_time, '\d{1,2}:[0-5]\d(:[0-5]\d)?')
                AND CAST(split_part(crash_time, ':', 1) AS INTEGER) <= 23
           THEN CAST(split_part(crash_time, ':', 1) AS INTEGER) END AS hour_of_day FROM nyc_crashes
), dated AS (
  SELECT *, CAST(year(crash_day) AS INTEGER) AS year FROM parsed
), ranged AS (
  SELECT * FROM dated WHERE year BETWEEN 2016 AND 2023
), texted AS (
  SELECT * FROM dated WHERE substr(crash_date, 7, 4) BETWEEN '2016' AND '2023'
)
SELECT hour_of_day, count(*) AS crash_count FROM texted GROUP BY 1
