-- Chicago crash count per year text, text years 2016-2023.
SELECT substr(crash_date, 7, 4) AS year, count(*) AS crash_count FROM chicago_crashes
WHERE substr(crash_date, 7, 4) BETWEEN '2016' AND '2023' GROUP BY 1
