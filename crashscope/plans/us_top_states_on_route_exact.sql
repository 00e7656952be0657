-- For five interstates, the five states with the most crashes naming exactly that route.
WITH numbered AS (
  SELECT row_number() OVER () AS r, state, description FROM us_crashes
),
mentions AS (
  SELECT DISTINCT r, state, route FROM (
    SELECT r, state,
           'I-' || unnest(regexp_extract_all(description, '(^|[^\p{L}\p{Nd}_])(?:I-|Interstate[ -])(\d+)', 2)) AS route
    FROM numbered
  )
)
SELECT route, state, crash_count FROM (
  SELECT route, state, count(*) AS crash_count,
         row_number() OVER (PARTITION BY route ORDER BY count(*) DESC, state NULLS FIRST) AS n
  FROM mentions WHERE route IN ('I-95', 'I-10', 'I-5', 'I-75', 'I-80') GROUP BY 1, 2
) WHERE n <= 5
