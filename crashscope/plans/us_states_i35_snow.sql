-- Five states with the most snowy or blizzard crashes whose description contains 'I-35'.
SELECT state, count(*) AS crash_count FROM us_crashes
WHERE (contains(weather_condition, 'Snow') OR contains(weather_condition, 'Blizzard')) AND contains(description, 'I-35')
GROUP BY 1 ORDER BY crash_count DESC, state NULLS FIRST LIMIT 5
