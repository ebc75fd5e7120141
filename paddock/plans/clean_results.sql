-- Cleaned results: text duplicates dropped, race time and coarse fastest lap in ms.
SELECT resultId, raceId, driverId, constructorId, number, grid, position, positionOrder, points,
       laps, fastestLap, rank,
       CASE WHEN regexp_matches(substr(fastestLapTime, 1, 5), '^[0-9]+:[0-9]+')
            THEN (CAST(regexp_extract(substr(fastestLapTime, 1, 5), '^([0-9]+):([0-9]+)', 1) AS BIGINT) * 60
                + CAST(regexp_extract(substr(fastestLapTime, 1, 5), '^([0-9]+):([0-9]+)', 2) AS BIGINT)) * 1000
       END AS fastestLapTime,
       fastestLapSpeed, statusId,
       ((milliseconds % 86400000) + 86400000) % 86400000 AS f_time
FROM results
