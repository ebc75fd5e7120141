-- Per current pit stop: in-lap and out-lap times against the driver's median lap.
WITH laps AS (
    SELECT raceId, driverId, lap, arg_max(milliseconds, loaded_at) AS ms
    FROM lap_times GROUP BY raceId, driverId, lap
), medians AS (
    SELECT raceId, driverId, median(ms) AS median_lap_ms FROM laps GROUP BY raceId, driverId
), stops AS (
    SELECT raceId, driverId, stop, arg_max(lap, loaded_at) AS lap FROM pit_stops GROUP BY raceId, driverId, stop
)
SELECT s.raceId, s.driverId, s.stop, s.lap, i.ms AS in_lap_ms, o.ms AS out_lap_ms,
       CAST(m.median_lap_ms AS DOUBLE) AS median_lap_ms,
       i.ms + o.ms - 2 * m.median_lap_ms AS time_lost_ms
FROM stops s
LEFT JOIN laps i ON i.raceId = s.raceId AND i.driverId = s.driverId AND i.lap = s.lap
LEFT JOIN laps o ON o.raceId = s.raceId AND o.driverId = s.driverId AND o.lap = s.lap + 1
LEFT JOIN medians m ON m.raceId = s.raceId AND m.driverId = s.driverId
