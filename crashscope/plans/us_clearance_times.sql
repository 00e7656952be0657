-- Durations in seconds between readable start and end times, with exact quantiles that occur in the data.
WITH times AS (
  SELECT state, severity, date_diff('second',
    CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?') AND substr(start_time, 12, 2) <= '23'
         THEN TRY_CAST(substr(start_time, 1, 19) AS TIMESTAMP) END,
    CASE WHEN regexp_full_match(end_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?') AND substr(end_time, 12, 2) <= '23'
         THEN TRY_CAST(substr(end_time, 1, 19) AS TIMESTAMP) END) AS seconds
  FROM us_crashes
)
SELECT state, severity, count(*) AS crash_count, quantile_disc(seconds, 0.5) / 60 AS median_minutes,
       quantile_disc(seconds, 0.9) / 60 AS p90_minutes
FROM times WHERE seconds > 0 GROUP BY state, severity
