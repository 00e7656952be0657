-- Chicago crash count per non-null most_severe_injury, all rows.
SELECT most_severe_injury, count(*) AS crash_count FROM chicago_crashes WHERE most_severe_injury IS NOT NULL GROUP BY 1
