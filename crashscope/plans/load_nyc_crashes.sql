-- The NYC log with its parsed crash day, hour and year.
SELECT *, CAST(year(crash_day) AS INTEGER) AS year FROM (
  SELECT *, CASE WHEN regexp_full_match(crash_date, '\d{1,2}/\d{1,2}/\d{4}')
            THEN CAST(try_strptime(crash_date, '%m/%d/%Y') AS DATE) END AS crash_day, CASE WHEN regexp_full_match(crash_time, '\d{1,2}:[0-5]\d(:[0-5]\d)?')
                AND CAST(split_part(crash_time, ':', 1) AS INTEGER) <= 23
           THEN CAST(split_part(crash_time, ':', 1) AS INTEGER) END AS hour_of_day FROM nyc_crashes
)
