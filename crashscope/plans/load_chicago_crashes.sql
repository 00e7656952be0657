-- The Chicago log with its parsed crash time and year.
SELECT *, CAST(year(crash_ts) AS INTEGER) AS year FROM (
  SELECT *, CASE WHEN regexp_full_match(crash_date, '\d{2}/\d{2}/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d (AM|PM)')
            THEN try_strptime(crash_date, '%m/%d/%Y %I:%M:%S %p') END AS crash_ts FROM chicago_crashes
)
