-- Ten routes with the most crashes, each crash under its first properly written route number.
SELECT route, count(*) AS crash_count FROM (
  SELECT 'I-' || regexp_extract(description, '(^|[^\p{L}\p{Nd}_])(?:I-|Interstate[ -])(\d+)', 2) AS route
  FROM us_crashes
  WHERE regexp_matches(description, '(^|[^\p{L}\p{Nd}_])(?:I-|Interstate[ -])(\d+)')
) GROUP BY 1 ORDER BY crash_count DESC, route LIMIT 10
