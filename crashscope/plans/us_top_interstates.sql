-- Ten interstate tokens, as written, with the most crashes.
SELECT interstate, count(*) AS crash_count FROM (
  SELECT CASE WHEN contains(description, 'I-') THEN
      CASE WHEN strpos(substr(description, strpos(description, 'I-')), ' ') > 0
           THEN substr(description, strpos(description, 'I-'),
                       strpos(substr(description, strpos(description, 'I-')), ' ') - 1)
           ELSE '' END
    ELSE
      CASE WHEN strpos(substr(description, strpos(description, 'Interstate')), ' ') > 0
           THEN substr(description, strpos(description, 'Interstate'),
                       strpos(substr(description, strpos(description, 'Interstate')), ' ') - 1)
           ELSE '' END
    END AS interstate
  FROM us_crashes WHERE contains(description, 'I-') OR contains(description, 'Interstate')
) GROUP BY 1 ORDER BY crash_count DESC, interstate LIMIT 10
