-- For each hazard word, every state with crashes whose description mentions it as a whole word.
WITH terms(term) AS (VALUES ('substance'), ('alcohol'), ('black ice'), ('ice'), ('rain')),
counts AS (
  SELECT t.term, u.state, count(*) AS crash_count
  FROM us_crashes u JOIN terms t
    ON regexp_matches(lower(u.description), '(^|[^\p{L}\p{Nd}])' || t.term || '([^\p{L}\p{Nd}]|$)')
  GROUP BY 1, 2
)
SELECT term, state, crash_count,
       CAST(rank() OVER (PARTITION BY term ORDER BY crash_count DESC) AS INTEGER) AS rank
FROM counts
