-- Crashes near each road feature and their share of all crashes.
WITH t AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE amenity) AS amenity, count(*) FILTER (WHERE bump) AS bump,
         count(*) FILTER (WHERE crossing) AS crossing, count(*) FILTER (WHERE give_way) AS give_way,
         count(*) FILTER (WHERE junction) AS junction, count(*) FILTER (WHERE no_exit) AS no_exit,
         count(*) FILTER (WHERE railway) AS railway, count(*) FILTER (WHERE roundabout) AS roundabout,
         count(*) FILTER (WHERE station) AS station, count(*) FILTER (WHERE stop) AS stop,
         count(*) FILTER (WHERE traffic_calming) AS traffic_calming,
         count(*) FILTER (WHERE traffic_signal) AS traffic_signal,
         count(*) FILTER (WHERE turning_loop) AS turning_loop
  FROM us_crashes
), long AS (
  UNPIVOT t ON amenity, bump, crossing, give_way, junction, no_exit, railway, roundabout, station,
              stop, traffic_calming, traffic_signal, turning_loop
  INTO NAME feature VALUE crash_count
)
SELECT feature, crash_count, crash_count / total AS share FROM long
