-- Every state numbered within its year by crash count, ties by state.
WITH us AS (
  SELECT *, CAST(year(CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                  AND substr(start_time, 12, 2) <= '23'
                 THEN TRY_CAST(substr(start_time, 1, 19) AS TIMESTAMP) END) AS INTEGER) AS year FROM us_crashes
)
SELECT year, state,
       CAST(row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, state NULLS FIRST) AS INTEGER) AS rank,
       count(*) AS crash_count
FROM us GROUP BY 1, 2
