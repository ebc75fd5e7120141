-- Per race, driver and current lap: the lap time and the running total over laps 1..lap,
-- null from the first missing lap number onward.
WITH laps AS (
    SELECT raceId, driverId, lap,
           ((arg_max(milliseconds, loaded_at) % 86400000) + 86400000) % 86400000 AS l_time
    FROM lap_times GROUP BY raceId, driverId, lap
)
SELECT raceId, driverId, lap, l_time,
       CASE WHEN row_number() OVER (PARTITION BY raceId, driverId ORDER BY lap) = lap
            THEN sum(l_time) OVER (PARTITION BY raceId, driverId ORDER BY lap
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS running_total_ms
FROM laps
