-- Each driver's fastest current lap(s) per race, its position and the race's best time.
WITH laps AS (
    SELECT raceId, driverId, lap, arg_max(position, loaded_at) AS position,
           arg_max(milliseconds, loaded_at) AS milliseconds
    FROM lap_times GROUP BY raceId, driverId, lap
)
SELECT raceId, driverId, position AS fl_position, milliseconds AS fastestLapTime, fastestDriverTime
FROM (SELECT *, min(milliseconds) OVER (PARTITION BY raceId, driverId) AS driver_best,
                min(milliseconds) OVER (PARTITION BY raceId) AS fastestDriverTime
      FROM laps)
WHERE milliseconds = driver_best
