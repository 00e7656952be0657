-- Every non-null city with a competition rank by crash count.
SELECT city, crash_count, CAST(rank() OVER (ORDER BY crash_count DESC) AS INTEGER) AS rank
FROM (SELECT city, count(*) AS crash_count FROM us_crashes WHERE city IS NOT NULL GROUP BY city)
