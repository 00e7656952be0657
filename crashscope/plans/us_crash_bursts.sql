-- Crashes of a city in order of their start; a run ends where the next crash is over half an hour away.
WITH crashes AS (
  SELECT DISTINCT state, city, id,
    CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?') AND substr(start_time, 12, 2) <= '23'
         THEN TRY_CAST(substr(start_time, 1, 19) AS TIMESTAMP) END AS moment
  FROM us_crashes WHERE city IS NOT NULL
), begun AS (
  SELECT *, coalesce(moment - lag(moment) OVER place > INTERVAL 30 MINUTE, true)::INT AS begins
  FROM crashes WHERE moment IS NOT NULL WINDOW place AS (PARTITION BY state, city ORDER BY moment, id)
), runs AS (
  SELECT *, sum(begins) OVER (PARTITION BY state, city ORDER BY moment, id ROWS UNBOUNDED PRECEDING) AS run FROM begun
)
SELECT state, city, min(moment) AS first_start, max(moment) AS last_start, count(*) AS crash_count
FROM runs GROUP BY state, city, run HAVING count(*) > 1
