-- States ranked by crashes under westerly and under easterly winds.
WITH counts AS (
  SELECT CASE WHEN wind_direction IN ('W', 'WNW', 'WSW', 'West') THEN 'westerly'
              WHEN wind_direction IN ('E', 'ENE', 'ESE', 'East') THEN 'easterly' END AS side,
         state, count(*) AS crash_count
  FROM us_crashes GROUP BY 1, 2
)
SELECT side, state, crash_count,
       CAST(rank() OVER (PARTITION BY side ORDER BY crash_count DESC) AS INTEGER) AS rank
FROM counts WHERE side IS NOT NULL
