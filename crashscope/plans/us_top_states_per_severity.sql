-- Top five states per severity level; ties by state ascending, NULL first.
SELECT severity, state, crash_count FROM (
  SELECT severity, state, count(*) AS crash_count,
         row_number() OVER (PARTITION BY severity ORDER BY count(*) DESC, state ASC NULLS FIRST) AS n
  FROM us_crashes GROUP BY severity, state
) WHERE n <= 5
