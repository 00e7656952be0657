-- Crash count per (year, interstate token as written).
WITH us AS (
  SELECT *, CAST(year(CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                  AND substr(start_time, 12, 2) <= '23'
                 THEN TRY_CAST(substr(start_time, 1, 19) AS TIMESTAMP) END) AS INTEGER) AS year FROM us_crashes
)
SELECT year, CASE WHEN contains(description, 'I-') THEN
      CASE WHEN strpos(substr(description, strpos(description, 'I-')), ' ') > 0
           THEN substr(description, strpos(description, 'I-'),
                       strpos(substr(description, strpos(description, 'I-')), ' ') - 1)
           ELSE '' END
    ELSE
      CASE WHEN strpos(substr(description, strpos(description, 'Interstate')), ' ') > 0
           THEN substr(description, strpos(description, 'Interstate'),
                       strpos(substr(description, strpos(description, 'Interstate')), ' ') - 1)
           ELSE '' END
    END AS interstate, count(*) AS crash_count
FROM us WHERE contains(description, 'I-') OR contains(description, 'Interstate') GROUP BY 1, 2
