-- Current laps (latest delivery per lap) with the lap time as a clock value in ms.
SELECT raceId, driverId, lap, arg_max(position, loaded_at) AS position,
       ((arg_max(milliseconds, loaded_at) % 86400000) + 86400000) % 86400000 AS l_time
FROM lap_times GROUP BY raceId, driverId, lap
