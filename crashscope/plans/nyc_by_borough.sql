-- NYC crash count per borough as written, labelled in lower case, text years 2016-2023.
SELECT lower(borough) AS borough, crash_count FROM (
  SELECT borough, count(*) AS crash_count FROM nyc_crashes
  WHERE substr(crash_date, 7, 4) BETWEEN '2016' AND '2023' AND borough IS NOT NULL GROUP BY 1
)
