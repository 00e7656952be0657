-- Chicago crash count per non-null road_defect, all rows.
SELECT road_defect, count(*) AS crash_count FROM chicago_crashes WHERE road_defect IS NOT NULL GROUP BY 1
