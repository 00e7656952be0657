-- Chicago crash count per stored hour, parsed years 2016-2023.
WITH c AS (
  SELECT *, CASE WHEN regexp_full_match(crash_date, '\d{2}/\d{2}/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d (AM|PM)')
            THEN try_strptime(crash_date, '%m/%d/%Y %I:%M:%S %p') END AS crash_ts FROM chicago_crashes
), parsed AS (
  SELECT *, CAST(year(crash_ts) AS INTEGER) AS year FROM c
), ranged AS (
  SELECT * FROM parsed WHERE year BETWEEN 2016 AND 2023
)
SELECT crash_hour AS hour_of_day, count(*) AS crash_count FROM ranged GROUP BY 1
