-- The Chicago report: shape plus year, weekday-number, hour and attribute sections.
SELECT 'shape' AS section, NULL AS grp, 'rows' AS item, count(*) AS value FROM chicago_crashes
UNION ALL SELECT 'shape', NULL, 'columns', 48
UNION ALL SELECT 'chicago_by_year', NULL, substr(crash_date, 7, 4), count(*) FROM chicago_crashes
  WHERE substr(crash_date, 7, 4) BETWEEN '2016' AND '2023' GROUP BY 3
UNION ALL SELECT 'chicago_by_weekday_number', NULL, CAST(crash_day_of_week AS VARCHAR), count(*)
  FROM chicago_crashes WHERE substr(crash_date, 7, 4) BETWEEN '2016' AND '2023' GROUP BY 3
UNION ALL SELECT 'chicago_by_hour', NULL, CAST(crash_hour AS VARCHAR), count(*) FROM chicago_crashes GROUP BY 3
UNION ALL SELECT 'chicago_breakdowns', 'weather_condition', weather_condition, count(*) FROM chicago_crashes
  WHERE weather_condition IS NOT NULL GROUP BY 3
UNION ALL SELECT 'chicago_breakdowns', 'crash_type', crash_type, count(*) FROM chicago_crashes
  WHERE crash_type IS NOT NULL GROUP BY 3
UNION ALL SELECT 'chicago_breakdowns', 'road_defect', road_defect, count(*) FROM chicago_crashes
  WHERE road_defect IS NOT NULL GROUP BY 3
UNION ALL SELECT 'chicago_breakdowns', 'most_severe_injury', most_severe_injury, count(*) FROM chicago_crashes
  WHERE most_severe_injury IS NOT NULL GROUP BY 3
UNION ALL SELECT 'chicago_breakdowns', 'prim_contributory_cause', prim_contributory_cause, count(*)
  FROM chicago_crashes WHERE prim_contributory_cause IS NOT NULL GROUP BY 3
