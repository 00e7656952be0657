-- For five northern interstates, the five states with the most snowy crashes mentioning it.
WITH routes(route) AS (VALUES ('I-90'), ('I-94'), ('I-80'), ('I-35'), ('I-70'))
SELECT route, state, crash_count FROM (
  SELECT r.route, u.state, count(*) AS crash_count,
         row_number() OVER (PARTITION BY r.route ORDER BY count(*) DESC, u.state NULLS FIRST) AS n
  FROM us_crashes u JOIN routes r ON contains(u.description, r.route)
  WHERE contains(u.weather_condition, 'Snow') OR contains(u.weather_condition, 'Blizzard')
  GROUP BY 1, 2
) WHERE n <= 5
