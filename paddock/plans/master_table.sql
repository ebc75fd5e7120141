-- Master race-results table: the star join without its coarse fastest lap, plus each
-- driver's fastest current lap(s) and pit-stop roll-up per race (DuckDB dialect).
-- needs: results_star_join
WITH laps AS (
    SELECT raceId, driverId, lap,
           arg_max(position, loaded_at) AS position,
           arg_max(milliseconds, loaded_at) AS milliseconds
    FROM lap_times GROUP BY raceId, driverId, lap
), fastest AS (
    SELECT raceId, driverId, position AS fl_position, milliseconds AS fastestLapTime, fastestDriverTime
    FROM (SELECT *, min(milliseconds) OVER (PARTITION BY raceId, driverId) AS driver_best,
                    min(milliseconds) OVER (PARTITION BY raceId) AS fastestDriverTime
          FROM laps)
    WHERE milliseconds = driver_best
), stops AS (
    SELECT raceId, driverId, stop, arg_max(duration, loaded_at) AS duration
    FROM pit_stops GROUP BY raceId, driverId, stop
), pits AS (
    SELECT raceId, driverId, CAST(sum(stop) AS BIGINT) AS total_stops, count(*) AS stop_count,
           CASE WHEN count(d) = count(*) THEN sum(d) END AS total_p_duration, avg(d) AS avg_p_duration
    FROM (SELECT *, CASE WHEN regexp_full_match(trim(duration), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                         THEN CAST(trim(duration) AS DOUBLE) END AS d
          FROM stops)
    GROUP BY raceId, driverId
)
SELECT s.raceId, s.driverId, constructorId, grid, position, positionOrder, points, laps,
       fastestLap, rank, fastestLapSpeed, statusId, f_time, forename, surname, dob, nationality,
       race_year, race_round, circuitId, race_name, race_date, race_time, c_name, c_nationality,
       name, location, country, lat, lng, status, race_d_rank,
       f.fl_position, f.fastestLapTime, f.fastestDriverTime,
       p.total_stops, p.stop_count, p.total_p_duration, p.avg_p_duration
FROM results_star_join s
LEFT JOIN fastest f ON s.raceId = f.raceId AND s.driverId = f.driverId
LEFT JOIN pits p ON s.raceId = p.raceId AND s.driverId = p.driverId
