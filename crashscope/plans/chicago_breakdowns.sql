-- Chicago crash counts per non-null value of five attributes.
SELECT 'weather_condition' AS attribute, weather_condition AS value, count(*) AS crash_count
FROM chicago_crashes WHERE weather_condition IS NOT NULL GROUP BY 1, 2
UNION ALL SELECT 'crash_type', crash_type, count(*) FROM chicago_crashes
WHERE crash_type IS NOT NULL GROUP BY 1, 2
UNION ALL SELECT 'road_defect', road_defect, count(*) FROM chicago_crashes
WHERE road_defect IS NOT NULL GROUP BY 1, 2
UNION ALL SELECT 'most_severe_injury', most_severe_injury, count(*) FROM chicago_crashes
WHERE most_severe_injury IS NOT NULL GROUP BY 1, 2
UNION ALL SELECT 'prim_contributory_cause', prim_contributory_cause, count(*) FROM chicago_crashes
WHERE prim_contributory_cause IS NOT NULL GROUP BY 1, 2
