-- Current pit stops (latest delivery per stop) with the duration text as seconds.
SELECT raceId, driverId, stop, lap, time,
       CASE WHEN regexp_full_match(trim(duration), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN CAST(trim(duration) AS DOUBLE) END AS ps_duration
FROM (SELECT raceId, driverId, stop, arg_max(lap, loaded_at) AS lap, arg_max(time, loaded_at) AS time,
             arg_max(duration, loaded_at) AS duration
      FROM pit_stops GROUP BY raceId, driverId, stop)
