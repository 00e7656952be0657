-- Crashes per state, and those with a crash of another id within 0.01 degrees in the hour before.
WITH parsed AS MATERIALIZED (
  SELECT row_number() OVER () AS n, id, state, start_lat, start_lng,
         CASE WHEN regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
                   AND substr(start_time, 12, 2) <= '23'
              THEN TRY_CAST(start_time AS TIMESTAMP) END AS ts FROM us_crashes
), crashes AS (
  SELECT * FROM parsed WHERE ts IS NOT NULL AND start_lat IS NOT NULL AND start_lng IS NOT NULL
), followers AS (
  SELECT DISTINCT a.n FROM crashes a JOIN crashes b
    ON b.ts < a.ts AND a.ts <= b.ts + INTERVAL 60 MINUTE AND a.id <> b.id
   AND abs(a.start_lat - b.start_lat) <= 0.01 AND abs(a.start_lng - b.start_lng) <= 0.01
)
SELECT state, count(*) AS crash_count, count(followers.n) AS secondary_count
FROM crashes LEFT JOIN followers USING (n) GROUP BY state
