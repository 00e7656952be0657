-- Chicago crash count per stored weekday number, text years 2016-2023.
SELECT crash_day_of_week AS day_of_week, count(*) AS crash_count FROM chicago_crashes
WHERE substr(crash_date, 7, 4) BETWEEN '2016' AND '2023' GROUP BY 1
