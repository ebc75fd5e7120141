-- The lap table after the whole feed: the latest delivered row of each lap.
SELECT raceId, driverId, lap, arg_max(position, loaded_at) AS position, arg_max(time, loaded_at) AS time,
       arg_max(milliseconds, loaded_at) AS milliseconds, max(loaded_at) AS loaded_at
FROM lap_times GROUP BY raceId, driverId, lap
