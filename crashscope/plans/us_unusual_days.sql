-- Every state and day beside the same weekday in the six weeks before and after it.
WITH crashes AS (
  SELECT DISTINCT state, id, CAST(CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                                        AND substr(start_time, 12, 2) <= '23' THEN TRY_CAST(start_time AS TIMESTAMP) END AS DATE) AS day
  FROM us_crashes
), counts AS (
  SELECT state, day, count(*) AS crash_count FROM crashes WHERE day IS NOT NULL GROUP BY state, day
), span AS (SELECT min(day) AS first_day, max(day) AS last_day FROM counts), around AS (
  SELECT c.state, c.day, c.crash_count, coalesce(o.crash_count, 0) AS other
  FROM counts c CROSS JOIN range(-6, 7) AS w(week) CROSS JOIN span
  LEFT JOIN counts o ON o.state = c.state AND o.day = c.day + CAST(7 * week AS INTEGER)
  WHERE week <> 0 AND c.day + CAST(7 * week AS INTEGER) BETWEEN first_day AND last_day
), middle AS (
  SELECT *, median(other) OVER (PARTITION BY state, day) AS expected FROM around
), judged AS (
  SELECT state, day, crash_count, expected, greatest(1, sqrt(expected), 1.4826 * median(abs(other - expected))) AS spread
  FROM middle GROUP BY state, day, crash_count, expected
)
SELECT state, day, crash_count, expected, spread FROM judged WHERE crash_count > expected + 3 * spread
