-- The first five (year, state) counts on I-95: earliest year, then busiest state.
WITH us AS (
  SELECT *, CAST(year(CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                  AND substr(start_time, 12, 2) <= '23'
                 THEN TRY_CAST(substr(start_time, 1, 19) AS TIMESTAMP) END) AS INTEGER) AS year FROM us_crashes
)
SELECT year, state, count(*) AS crash_count FROM us WHERE contains(description, 'I-95')
GROUP BY 1, 2 ORDER BY year NULLS FIRST, crash_count DESC, state NULLS FIRST LIMIT 5
