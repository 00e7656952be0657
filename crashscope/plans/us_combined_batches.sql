-- Every row of the export and of its later delivery.
SELECT * FROM us_crashes UNION ALL SELECT * FROM us_crash_delivery
