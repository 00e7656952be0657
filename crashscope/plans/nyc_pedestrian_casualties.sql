-- Pedestrians injured plus killed per year text, text years 2016-2023.
SELECT substr(crash_date, 7, 4) AS year,
       CAST(sum(number_of_pedestrians_injured + number_of_pedestrians_killed) AS BIGINT) AS pedestrian_casualties
FROM nyc_crashes WHERE substr(crash_date, 7, 4) BETWEEN '2016' AND '2023' GROUP BY 1
