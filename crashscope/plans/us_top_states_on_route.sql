-- For five interstates, the five states with the most crashes whose description contains it.
WITH routes(route) AS (VALUES ('I-95'), ('I-10'), ('I-5'), ('I-75'), ('I-80'))
SELECT route, state, crash_count FROM (
  SELECT r.route, u.state, count(*) AS crash_count,
         row_number() OVER (PARTITION BY r.route ORDER BY count(*) DESC, u.state NULLS FIRST) AS n
  FROM us_crashes u JOIN routes r ON contains(u.description, r.route)
  GROUP BY 1, 2
) WHERE n <= 5
